"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, letters of other scripts that look Latin, and
digits or signs written for letters inside a word.  An Aho-Corasick automaton
then finds all terms in one pass.  A term is a whole word or the start of one.
Hits inside an exception phrase do not count.  The weights found are summed,
set against the text's length, and turned into a chance.

The lexicon, the exceptions and the last step are learnt from a bounded sample
of labelled texts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.plain_words import spaced_letters

ship_by_value(__name__)

# Labelled texts to learn from, about, for each of the two labels.
SAMPLE_TEXTS = 3000
# A term stands in this many toxic sample texts, and in this share of them; groups of copies also repeat
# harmless words.  It is TERM_RATIO times as frequent there as in clean texts.
TERM_TEXTS = 5
TERM_SHARE = 0.01
TERM_RATIO = 20.0
EXCEPTION_TEXTS = 3
STEM_LENGTHS = range(4, 11)
# The weights of a model that saw no toxic text.
NEVER = np.array([-30.0, 0.0, 0.0])

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("аеорсхуіѕјһԁԛԝвкмнтαοερντυκι", "aeopcxyisjhdqwbkmhtaoepvtuki")
# Digits and signs written for letters; l, i and 1 are one letter after folding.
WRITTEN_FOR = str.maketrans("01345789@$!|l", "oieastbgasiii")
IN_WORD = re.compile(r"(?<=[^\W\d_])[0-9@$!|]+(?=[^\W\d_])|(?<![^\W_])[0-9@$|]+(?=[^\W\d_]{2})|(?<=[^\W\d_]{2})[0-9@$|]+(?!\w)")
SIGNS = b"01345789@$!|"
# First bytes of Greek and Cyrillic letters.
OTHER_SCRIPTS = (b"\xce", b"\xcf", b"\xd0", b"\xd1", b"\xd2", b"\xd4")


def fold(text: str | None) -> str:
    """The folded words, each between spaces."""
    text = (text or "").lower()
    data = text.encode()
    if any(first in data for first in OTHER_SCRIPTS):
        text = text.translate(LOOKALIKES)
    if len(data.translate(None, SIGNS)) < len(data):
        text = IN_WORD.sub(lambda m: m.group().translate(WRITTEN_FOR), text)
    return f" {spaced_letters(text)} ".replace("l", "i")


def terms_of(words: set[str]) -> set[str]:
    """Whole words with a space at both ends, and word starts with a space in front."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) > n}


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Terms with the log of their ratio; a longer term stays only if it says more than its start."""
    often = Counter(t for text in toxic for t in terms_of(set(text.split())))
    often = {t: n for t, n in often.items() if n >= max(TERM_TEXTS, TERM_SHARE * len(toxic))}
    other = Counter(t for text in clean for t in terms_of(set(text.split())) if t in often)
    found: dict[str, float] = {}
    for term in sorted(often, key=lambda t: (len(t), t)):
        weight = np.log((often[term] + 0.5) / (len(toxic) + 1) * (len(clean) + 1) / (other[term] + 0.5))
        starts = [found[term[:n]] for n in range(2, len(term)) if term[:n] in found]
        if weight >= np.log(TERM_RATIO) and weight > max(starts, default=0) + 0.7:
            found[term] = float(weight)
    return found


def learn_exceptions(terms: dict[str, float], toxic: list[str], clean: list[str]) -> list[str]:
    """Pairs of words around a term that clean texts have and toxic ones never do."""
    def pairs(text: str) -> set[str]:
        words = text.split()
        hit = [any(t in terms for t in terms_of({w})) for w in words]
        return {f" {a} {b} " for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}

    matcher = build_matcher(terms, [])
    harmless = Counter(p for text in clean if measure(matcher, text)[0] for p in pairs(text))
    harmless = {p for p, n in harmless.items() if n >= EXCEPTION_TEXTS}
    return sorted(harmless - {p for text in toxic for p in pairs(text)}) if harmless else []


def build_matcher(terms: dict[str, float], exceptions: list[str]):
    import ahocorasick

    matcher = ahocorasick.Automaton()
    for term, weight in terms.items():
        matcher.add_word(term, (len(term), weight))
    for phrase in exceptions:
        matcher.add_word(phrase, (len(phrase), None))
    if len(matcher):
        matcher.make_automaton()
    return matcher


def measure(matcher, folded: str) -> tuple[float, int]:
    """(summed weights outside exception phrases, length) of a folded text."""
    hits = list(matcher.iter(folded)) if len(matcher) else []
    excused = sorted((end - size, end) for end, (size, weight) in hits if weight is None)
    starts, reach = [start for start, _ in excused], list(accumulate((end for _, end in excused), max))

    def is_excused(start: int, end: int) -> bool:
        """Whether one of the phrases that begin by ``start`` lasts until ``end``."""
        before = bisect_right(starts, start)
        return before > 0 and reach[before - 1] >= end

    total = sum(weight for end, (size, weight) in hits if weight is not None and not is_excused(end - size, end))
    return total, len(folded) - 2


def signals(found: np.ndarray) -> np.ndarray:
    """A constant, the weights found, and the weights for every 500 characters, both damped."""
    weight, length = found[:, 0], np.maximum(found[:, 1], 1)
    return np.stack([np.ones(len(found)), np.log1p(weight), np.log1p(500 * weight / length)], axis=1)


def fit_chance(x: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps separable data finite."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (chance - toxic)) + 0.1 * weights
        curve = (x * (importance * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> dict:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1, about ``sample_texts`` of each."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("label") == 1, sample_texts / sizes.get(1, 1)).otherwise(sample_texts / sizes.get(0, 1))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    folded: dict[int, set[str]] = {0: set(), 1: set()}
    for row in texts.toLocalIterator():
        folded[row["label"]].add(fold(row["text"]))
    clean, toxic = sorted(folded[0]), sorted(folded[1])
    terms = learn_terms(toxic, clean)
    exceptions = learn_exceptions(terms, toxic, clean)
    matcher = build_matcher(terms, exceptions)
    found = np.array([measure(matcher, t) for t in clean + toxic], float).reshape(-1, 2)
    importance = np.repeat([sizes.get(0, 1) / max(len(clean), 1), sizes.get(1, 1) / max(len(toxic), 1)],
                           [len(clean), len(toxic)])
    if not toxic:
        return {"terms": {}, "exceptions": [], "weights": NEVER}
    weights = fit_chance(signals(found), np.repeat([0.0, 1.0], [len(clean), len(toxic)]), importance)
    return {"terms": terms, "exceptions": exceptions, "weights": weights}


def score_toxicity(docs: DataFrame, model: dict, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns plus ``score`` from 0 to 1.

    Only the text decides.  NULL and empty texts get the score of a text
    without any term.  A model that saw no toxic text calls nothing toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))

    def run(batches):
        matcher = build_matcher(shared.value["terms"], shared.value["exceptions"])
        for batch in batches:
            found = np.array([measure(matcher, fold(t.as_py())) for t in batch.column("text")], float).reshape(-1, 2)
            chance = 1 / (1 + np.exp(-np.clip(signals(found) @ shared.value["weights"], -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.array(chance)], ["kept", "score"])

    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kept}, score double").select("kept.*", "score")
