"""Write a corpus as coded token ids, and read it back.

Documents are sorted by id across the whole table.  Each task encodes one
stretch of that order and writes blocks of whole documents: their ids and
lengths, and the token ids under the adaptive range coder.  The files are
Parquet files with one row per block, written by Spark's own committer, so a
lost task leaves nothing behind and any store that Spark reaches will do.

Tokenizing is cached by word.  A space or line end that follows a visible
character always starts a new piece of a byte-level vocabulary, so a text may
be cut there and its words encoded alone.  Texts with other runs of white space
are encoded whole, and so are all texts if the vocabulary splits them another
way.
"""

from __future__ import annotations

import json
import os
import sys
import types

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.range_coder import decode_block, encode_block

ship_by_value(__name__)

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 21
CACHED_WORDS = 1_000_000
MARKS = ".,!?;:"


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def plainly_spaced(text: str) -> bool:
    """Whether all white space is single spaces, line ends and empty lines between visible characters."""
    return " ".join(text.split()) == text.removesuffix("\n").replace("\n\n", "\n").replace("\n", " ")


class KnownWords(dict):
    """Coded words; asking for others lists them in ``missing`` and gives nothing."""

    def __init__(self, *known):
        super().__init__(*known)
        self.missing: list[str] = []

    def __missing__(self, word: str) -> bytes:
        self.missing.append(word)
        return b""


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, by way of a cache of words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size()
        splitter = json.loads(self.tokenizer.pre_tokenizer.__getstate__()) if self.tokenizer.pre_tokenizer else {}
        self.by_word = self.tokenizer.normalizer is None and splitter == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.line_end = self.whole(["\n"])[0]
        self.known = KnownWords({"\n": self.line_end})

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, words: set[str]) -> None:
        """Encode new words; marks after a letter start a new piece and are encoded apart."""
        stems = {word: word.rstrip(MARKS) for word in words if word[-1] in MARKS}
        stems = {word: stem for word, stem in stems.items() if stem[-1:].isalpha()}
        self.learn_lines({word for word in words.difference(stems).union(stems.values()) if word not in self.known})
        tails = {word[len(stem):] for word, stem in stems.items()}
        tails = dict(zip(tails, self.whole(list(tails))))
        known = self.known
        known.update({word: known[stem] + tails[word[len(stem):]] for word, stem in stems.items()})

    def learn_lines(self, words: set[str]) -> None:
        """Encode words as the lines of one text, which its line ends part again."""
        after_space = [w for w in words if w[0] != "\n"]
        after_line = [w for w in words if w[0] == "\n"]
        coded, = self.whole(["".join(["\n " + w for w in after_space] + after_line)])
        starts = (4 * np.flatnonzero(np.frombuffer(coded, "<u4") == np.frombuffer(self.line_end, "<u4"))).tolist()
        ends = [*starts[1:], len(coded)]
        split = len(after_space)
        self.known.update(zip(after_space, [coded[a + 4:b] for a, b in zip(starts[:split], ends)]))
        self.known.update(zip(after_line, [coded[a:b] for a, b in zip(starts[split:], ends[split:])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        if len(self.known) > CACHED_WORDS:
            self.known = KnownWords({"\n": self.line_end})
        known, skip, coded, again, others = self.known, len(self.line_end), [b""] * len(texts), [], []
        for n, text in enumerate(texts):
            # A special token is one id wherever it stands, also within a word.
            if not plainly_spaced(text) or any(token in text for token in self.special):
                others.append(n)
                continue
            # Words after a line end keep it; a line end before the text makes its first word one of them.
            words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
            missing = len(known.missing)
            coded[n] = b"".join(map(known.__getitem__, words))[skip:]
            if len(known.missing) > missing:
                again.append((n, words))
        if known.missing:
            self.learn(set(known.missing))
            known.missing = []
            for n, words in again:
                coded[n] = b"".join(map(known.__getitem__, words))[skip:]
        for n, ids in zip(others, self.whole([texts[n] for n in others])):
            coded[n] = ids
        return coded


def shared_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder; its cache outlives the task, as workers are reused."""
    home = sys.modules.setdefault("reelhouse_word_encoders", types.ModuleType("reelhouse_word_encoders"))
    if getattr(home, "definition", None) != definition:
        home.definition, home.encoder = definition, WordEncoder(definition)
    return home.encoder


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to the new folder ``path``.

    Order is by id, NULL first; rows with equal ids follow a hash of their
    text.  NULL and empty texts are just ``end_id``.
    """
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        definition = file.read()
    definition = docs.sparkSession.sparkContext.broadcast(definition)
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"), text)
    id_type = rows.schema["id"].dataType.simpleString()
    arrow_id = rows.select("id").limit(0).toArrow().schema.field("id").type

    def run(batches):
        encoder, part = shared_encoder(definition.value), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        names, held, size, before, number = [], [], 0, 0, 0

        def block():
            ids = np.frombuffer(b"".join(held), "<u4")
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64()),
                       pa.array([names], pa.list_(arrow_id)),
                       pa.array([[len(h) // 4 for h in held]], pa.list_(pa.int32())),
                       pa.array([encode_block(ids, max(encoder.vocabulary, end_id + 1))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "block", "before", "ids", "sizes", "coded"])

        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, 256):
                for name, coded in zip(batch.column("id")[at:at + 256].to_pylist(),
                                       encoder.encode(texts[at:at + 256].to_pylist())):
                    names.append(name)
                    held.append(coded + end)
                    size += len(coded) // 4 + 1
                    if size >= block_ids:
                        yield block()
                        before, number, names, held, size = before + size, number + 1, [], [], 0
        if names:
            yield block()

    (rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
     .mapInArrow(run, f"part int, block int, before long, ids array<{id_type}>, sizes array<int>, coded binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, tokens) per document of ``path``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the end
    id included; ``start`` counts the ids of all documents before this one.
    """
    blocks = spark.read.parquet(path)
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row per written part, summed over the parts before it.
    parts = blocks.groupBy("part").agg(F.sum(sizes).alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode_block(batch.column("coded")[row].as_py())
                names = batch.column("ids")[row].values
                sizes = np.asarray(batch.column("sizes")[row].values).astype(np.int64)
                ends = np.cumsum(sizes)
                start = ends - sizes + batch.column("first")[row].as_py()
                offsets = pa.array(np.concatenate([[0], ends]) * 4, pa.int64())
                tokens = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(names), [None, offsets.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(start), pa.array(sizes), tokens.cast(pa.binary())],
                    [id_col, "start", "n_tokens", "tokens"])

    return (blocks.join(F.broadcast(parts), "part")
            .select("ids", "sizes", "coded", (F.col("before") + F.col("part_start")).alias("first"))
            .mapInArrow(run, f"`{id_col}` {id_type}, start long, n_tokens long, tokens binary"))
