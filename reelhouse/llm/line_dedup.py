"""Drop lines that many documents share, through a sharded minimal perfect hash.

A line's key ignores outer white space and the case of A-Z.  The distinct keys
are hashed to 128 bits, counted by document and split into shards of bounded
size.  A shard is one row: a minimal perfect hash that numbers its keys
without gaps, and two compact arrays under these numbers, a 32-bit fingerprint
and a document count.  Documents send the hashes of their lines, never the
lines, to the shards and read the counts there.

The perfect hash is a cascade of bit arrays.  Keys that are alone at their
position set the bit there, the others go on to the next array.  A key's
number is the number of bits set before its own.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.rows import KEY, join_verdicts, row_key
from reelhouse.session import materialize

ship_by_value(__name__)

MIN_DOCS = 10
SHARD_KEYS = 250_000
# Copies of each shard, so that the probes of one very common line are split.
SALTS = 8
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(text: str | None) -> np.ndarray:
    """(lines, 2) 64-bit hashes of each line's key; zeros for an empty key."""
    keys = [line.strip(WHITE_SPACE).lower() for line in (text or "").encode().split(b"\n")]
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) if k else bytes(16) for k in keys), "<i8").reshape(-1, 2)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level * 0x9E3779B97F4A7C15 + 1) % (1 << 64))
    mixed = (keys[:, 0] ^ (keys[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F))) * (seed | np.uint64(1)) + seed
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[tuple[int, bytes]]:
    """Bit arrays (size, packed bits) for distinct ``keys`` of shape (n, 2)."""
    levels = []
    while len(keys):
        size = 2 * len(keys) + 8
        at = _places(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append((size, np.packbits(alone).tobytes()))
        keys = keys[~alone[at]]
    return levels


def key_numbers(levels: list[tuple[int, bytes]], keys: np.ndarray) -> np.ndarray:
    """The number of each key, from 0 without gaps; -1 where the cascade has no bit."""
    numbers, open_keys, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, (size, packed) in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=size)
        rank = np.cumsum(bits)
        at = _places(keys[open_keys], level, size)
        here = bits[at] == 1
        numbers[open_keys[here]] = before + rank[at[here]] - 1
        open_keys, before = open_keys[~here], before + int(rank[-1])
    return numbers


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One index row of a shard's (hash_a, hash_b, n_docs) rows."""
    keys = rows[["hash_a", "hash_b"]].to_numpy(np.int64).view(np.uint64)
    levels = perfect_hash(keys)
    numbers = key_numbers(levels, keys)
    marks, counts = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
    marks[numbers] = keys[:, 1].astype(np.uint32)
    counts[numbers] = np.minimum(rows["n_docs"], 2**32 - 1)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "arrays": [pickle.dumps((levels, marks, counts))]})


def frequent_lines(lines: DataFrame, min_docs: int = MIN_DOCS, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Rows of ``lines`` (hash_a, hash_b, row key) whose line stands in ``min_docs`` documents or more."""
    counts = materialize(lines.groupBy("hash_a", "hash_b").agg(F.count("*").alias("n_docs")), "line-counts")
    shards = counts.count() // shard_keys + 1
    shard = F.pmod("hash_a", F.lit(shards)).cast("int").alias("shard")
    index = counts.select("*", shard).groupBy("shard").applyInPandas(build_shard, "shard int, arrays binary")

    probes = lines.select(shard, F.pmod(KEY[0], F.lit(SALTS)).cast("int").alias("salt"),
                          F.lit(None).cast("binary").alias("arrays"), "hash_a", "hash_b", *KEY)
    none = [F.lit(0).cast("long").alias(c) for c in ("hash_a", "hash_b", *KEY)]
    arrays = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "arrays", *none)

    def run(batches):
        levels = marks = counts = None
        for batch in batches:
            held = batch.column("arrays")
            heads = np.flatnonzero(np.asarray(held.is_valid()))
            ends = [*heads.tolist(), batch.num_rows]
            columns = [np.asarray(batch.column(c)) for c in ("hash_a", "hash_b", *KEY)]
            keys = np.stack(columns[:2], axis=1).astype(np.int64).view(np.uint64)
            for at, end in zip([-1, *heads.tolist()], ends):
                if at >= 0:
                    levels, marks, counts = pickle.loads(held[at].as_py())
                if end > at + 1:
                    part = slice(at + 1, end)
                    numbers = key_numbers(levels, keys[part])
                    often = ((numbers >= 0) & (counts[numbers] >= min_docs)
                             & (marks[numbers] == keys[part][:, 1].astype(np.uint32)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c[part][often]) for c in (columns[0], *columns[2:])], ["hash_a", *KEY])

    # Each shard's arrays come first in its partition; its probes stream past them.
    return (arrays.unionByName(probes).repartition("shard", "salt")
            .sortWithinPartitions("shard", "salt", F.col("arrays").isNull())
            .mapInArrow(run, f"hash_a long, {KEY[0]} long, {KEY[1]} long"))


def drop_frequent_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                        min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more have, plus n_lines and n_dropped.

    Every occurrence of such a line goes, in every document.  Lines with an
    empty key stay.  NULL and empty texts are one empty line and come back as
    empty text.  Each row counts as a document, so repeated rows count again.
    Input columns called n_lines or n_dropped are replaced.
    """
    def hashes(batches):
        for batch in batches:
            found = [np.unique(line_hashes(t.as_py()), axis=0) for t in batch.column("text")]
            found = [h[(h != 0).any(axis=1)] for h in found]
            sizes = [len(h) for h in found]
            lines = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            keys = [pa.array(np.repeat(np.asarray(batch.column(c)), sizes)) for c in KEY]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines[:, 0]), pa.array(lines[:, 1]), *keys], ["hash_a", "hash_b", *KEY])

    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    lines = materialize(texts.mapInArrow(
        hashes, f"hash_a long, hash_b long, {KEY[0]} long, {KEY[1]} long"), "lines")
    frequent = materialize(frequent_lines(lines, min_docs).groupBy(*KEY).agg(
        F.collect_set("hash_a").alias("frequent")), "frequent-lines")

    @F.pandas_udf("text string, n_dropped long")
    def cut(texts: pd.Series, frequent: pd.Series) -> pd.DataFrame:
        kept, dropped = [], []
        for text, hashes in zip(texts, frequent):
            if text is None:
                kept.append(None)
                dropped.append(0)
                continue
            stay = ~np.isin(line_hashes(text)[:, 0], hashes)
            kept.append("\n".join(line for line, s in zip(text.split("\n"), stay) if s))
            dropped.append(int((~stay).sum()))
        return pd.DataFrame({"text": kept, "n_dropped": dropped})

    rows = join_verdicts(docs, frequent, "left", id_col, text_col)
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    # Only texts that lose lines visit Python.
    rows = rows.select("doc", text.alias("text"), cut(F.when(F.col("frequent").isNotNull(), text), "frequent").alias("cut"))
    n_lines = (F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1).cast("long")
    kept = F.coalesce("cut.text", "text").alias(text_col)
    return rows.select(
        *[kept if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"), F.coalesce("cut.n_dropped", F.lit(0).cast("long")).alias("n_dropped"))
