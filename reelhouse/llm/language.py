"""Language identification by unigram pieces, summed over all segmentations.

Each language is a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
by the forward algorithm; a text's is the product over its words.  Pieces never
cross words, so each distinct word is computed once and remembered.

Piece probabilities are learnt by expectation maximisation over the same
segmentations, from a bounded sample of labelled texts.
"""

from __future__ import annotations

import os
import sys
import types
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.plain_words import spaced_letters

ship_by_value(__name__)

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
# Texts per language that the probabilities are learnt from, about; enough for stable shares of 32,000 pieces.
SAMPLE_TEXTS = 800
ROUNDS = 3
LONGEST_PIECE = 12
LONGEST_WORD = 40
CACHED_WORDS = 400_000
# New words computed at once; their sums hold a number for every position and language.
NEW_WORDS = 2_000
# Below every learnt probability: a character that the vocabulary lacks.
STRANGE = 1e-7
# Words that count as one piece of evidence: neighbouring words are not independent.
SOFTEN = 4.0
FACTOR = np.uint64(0x9E3779B97F4A7C15)
START = "▁"


def vocabulary_pieces(path: str | None = None) -> list[str]:
    """The pieces of a public sentencepiece vocabulary that hold letters; its start mark begins a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = {model.id_to_piece(n).lower() for n in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and p and all(map(in_word, p.removeprefix(START))))


def in_word(character: str) -> bool:
    """Letters and the marks that combine with them, such as vowel signs."""
    return character.isalpha() or unicodedata.category(character)[0] == "M"


def words_of(text: str | None) -> list[str]:
    """Lower-case words, in stretches of at most 40 characters; none if the text has no letter."""
    text = text or ""
    found = spaced_letters(text.lower()).split()
    if found and max(map(len, found)) > LONGEST_WORD:
        found = [w[n:n + LONGEST_WORD] for w in found for n in range(0, len(w), LONGEST_WORD)]
    return found if any(map(str.isalpha, text)) else []


class Vocabulary:
    """Finds pieces by a rolling hash, for many substrings at once."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        for n, piece in enumerate(pieces):
            value = 0
            for code in map(ord, piece):
                value = (value * int(FACTOR) + code) % (1 << 64)
            hashes[n] = value
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.slots(self.hashes)] = True

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * FACTOR >> np.uint64(44)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, -1 where there is none."""
        found = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.seen[self.slots(hashes)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), self.size - 1)
        found[likely] = np.where(self.hashes[at] == hashes[likely], self.order[at], -1)
        return found


class Pieces:
    """All segmentations of a set of words at once, as arcs between positions."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)
        self.longest = int(self.lengths.max(initial=0))
        codes = np.frombuffer("".join(START + w for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
        word = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        room = self.lengths[word] - place
        at, hashes, arcs = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for length in range(1, LONGEST_PIECE + 1):
            stay = room[at] >= length
            at = at[stay]
            hashes = hashes[stay] * FACTOR + codes[at + length - 1]
            piece = vocabulary.find(hashes)
            if length == 1:
                piece[piece < 0] = vocabulary.size
            hit = np.flatnonzero(piece >= 0)
            arcs.append((word[at[hit]], place[at[hit]], place[at[hit]] + length, piece[hit]))
        self.word, self.begin, self.end, self.piece = (np.concatenate(x) for x in zip(*arcs))

    def sums(self, chances: np.ndarray, backward: bool = False) -> np.ndarray:
        """(words, positions, languages): the summed probability of all ways to reach, or to leave, a position."""
        to, source = (self.begin, self.end) if backward else (self.end, self.begin)
        total = np.zeros((len(self.lengths), self.longest + 1, chances.shape[1]))
        total[np.arange(len(self.lengths)), self.lengths if backward else 0] = 1
        order = np.argsort(to.astype(np.int16), kind="stable")
        steps = np.split(order, np.cumsum(np.bincount(to, minlength=self.longest + 1))[:-1])
        for arcs in reversed(steps) if backward else steps:
            if len(arcs):
                words = self.word[arcs]
                values = total[words, source[arcs]] * chances[self.piece[arcs]]
                for language in range(chances.shape[1]):
                    total[:, to[arcs[0]], language] += np.bincount(words, values[:, language], len(self.lengths))
        return total

    def log_chances(self, chances: np.ndarray) -> np.ndarray:
        return np.log(self.sums(chances)[np.arange(len(self.lengths)), self.lengths])


def learn_pieces(pieces: list[str], words: list[Counter]) -> np.ndarray:
    """(pieces + 1, languages): piece probabilities of each language from its word counts."""
    vocabulary = Vocabulary(pieces)
    known = sorted(set().union(*words))
    counts = np.array([[c[w] for c in words] for w in known], float).reshape(len(known), len(words))
    shares = np.full((len(pieces) + 1, len(words)), 1 / len(pieces))
    blocks = [(Pieces(vocabulary, known[n:n + 20_000]), counts[n:n + 20_000]) for n in range(0, len(known), 20_000)]
    for _ in range(ROUNDS):
        expected = np.full_like(shares, 0.1)
        for arcs, seen in blocks:
            ahead, behind = arcs.sums(shares), arcs.sums(shares, backward=True)
            whole = ahead[np.arange(len(seen)), arcs.lengths]
            part = (ahead[arcs.word, arcs.begin] * shares[arcs.piece] * behind[arcs.word, arcs.end]
                    * (seen / whole)[arcs.word])
            for n in range(len(words)):
                expected[:, n] += np.bincount(arcs.piece, part[:, n], len(pieces) + 1)
        # No share falls so low that a word's probability vanishes, however much else a language holds.
        shares = np.maximum(expected / expected.sum(axis=0), STRANGE)
        shares[-1] = STRANGE
    return shares


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  vocabulary: str | None = None, sample_texts: int = SAMPLE_TEXTS) -> dict:
    """Learn from rows with a text and a language; about ``sample_texts`` distinct texts per language, chosen by hash."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    # One row per language.
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(sizes)
    counts = {lang: Counter() for lang in languages}
    if languages:
        share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(sample_texts / n))])
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
        # All copies of a text are drawn together, and count once.
        for row in rows.where(place < share[F.col("lang")]).distinct().toLocalIterator():
            counts[row["lang"]].update(words_of(row["text"]))
    pieces = vocabulary_pieces(vocabulary)
    return {"languages": languages, "pieces": pieces, "shares": learn_pieces(pieces, list(counts.values()))}


def _scorer(model: dict):
    """Log probabilities by word, remembered for the worker process's next tasks."""
    home = sys.modules.setdefault("reelhouse_word_chances", types.ModuleType("reelhouse_word_chances"))
    mark = hash((tuple(model["languages"]), model["shares"].tobytes()))
    if getattr(home, "mark", None) != mark:
        home.mark, home.rows = mark, {}
        home.vocabulary = Vocabulary(model["pieces"])
        home.table = np.zeros((CACHED_WORDS, len(model["languages"])), np.float32)
    rows, table, vocabulary = home.rows, home.table, home.vocabulary

    def score(texts: list[str | None]) -> np.ndarray:
        split = [words_of(t) for t in texts]
        new = list({w for words in split for w in words} - rows.keys())
        fresh = np.concatenate([table[:0], *[
            Pieces(vocabulary, new[n:n + NEW_WORDS]).log_chances(model["shares"]).astype(np.float32)
            for n in range(0, len(new), NEW_WORDS)]])
        room = min(len(new), CACHED_WORDS - len(rows))
        table[len(rows):len(rows) + room] = fresh[:room]
        known = len(rows)
        rows.update(zip(new[:room], range(known, known + room)))
        extra = {w: CACHED_WORDS + n for n, w in enumerate(new[room:])}
        both = np.concatenate([table, fresh[room:]]) if extra else table
        sums = np.full((len(texts), both.shape[1]), np.nan)
        for n, words in enumerate(split):
            if words:
                at = [rows[w] if w in rows else extra[w] for w in words]
                sums[n] = both[at].sum(axis=0, dtype=np.float64)
        return sums

    return score


def predict_language(docs: DataFrame, model: dict, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns plus ``lang_pred`` and ``score``, the chance of that language from 0 to 1.

    Only the text decides.  NULL texts, texts without a letter and all texts
    under a model without languages are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))

    def run(batches):
        languages = np.array([*shared.value["languages"], UNKNOWN], object)
        score = _scorer(shared.value) if len(languages) > 1 else None
        for batch in batches:
            best, sure = np.full(batch.num_rows, len(languages) - 1), np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows if score else 0, 500):
                sums = score(batch.column("text")[at:at + 500].to_pylist())
                read = np.flatnonzero(~np.isnan(sums[:, 0]))
                sums = sums[read] / SOFTEN
                chance = np.exp(sums - sums.max(axis=1, keepdims=True))
                best[at + read] = sums.argmax(axis=1)
                sure[at + read] = 1 / chance.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.array(languages[best], pa.string()), pa.array(sure)],
                ["kept", "lang_pred", "score"])

    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kept}, lang_pred string, score double").select("kept.*", "lang_pred", "score")


def keep_identified(docs: DataFrame, model: dict, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts that have no letter, and with the language found where ``lang_col`` is NULL.

    Short texts stay however close their likeliest languages are.  A model
    without languages cannot tell, and changes nothing.
    """
    if not model["languages"]:
        return docs
    judged = predict_language(docs, model, [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")], text_col)
    lang = F.coalesce(F.col("doc")[lang_col], F.col("lang_pred"))
    return judged.where(F.col("lang_pred") != UNKNOWN).select(
        *[(lang if c == lang_col else F.col("doc")[c]).alias(c) for c in docs.columns])
