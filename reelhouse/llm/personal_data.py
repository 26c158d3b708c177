"""Find personal data: strict formats, widened by boosted trees over loose candidates.

Four strict formats (e-mail addresses, IPv4 addresses, card numbers and
international phone numbers) are always redacted.  They miss data written
another way, such as ``ann (at) mail.example`` or ``(555) 010-7788``.  Loose
generators therefore propose many overlapping spans: in a list of numbers, every
run of neighbouring digit groups that is long enough.  Boosted trees judge them
by format and context, and a threshold per kind, calibrated on texts that the
trees have not seen, picks what to add.

The trees learn from the strict finds of all texts.  What makes a find strict (a
leading plus sign with its country code, the at sign) is hidden from them, so
that they learn what the rest looks like.  Descriptions are coarse, so however
many texts there are, few different ones have to be counted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.boosting import chances, fit_trees

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
LEAST_EXAMPLES = 20
# Candidates judged at a time, which bounds the memory for texts full of numbers.
JUDGED = 20_000
# Descriptions count no further; the longest number has 19 digits.
COUNTED = 20

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind saves retries inside a run of digits, which fail like the run's start.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

LOOSE_NUMBERS = re.compile(r"\+?\(?[0-9](?:[ ().,/-]{0,2}[0-9]){3,}")
GROUP = re.compile(r"\+?\(?([0-9]+)")
# Fewest and most digits of each kind of number.
LENGTHS = {1: (4, 12), 2: (13, 19), 3: (7, 15)}
GAP_BEFORE, GAP_AFTER = re.compile(r"[0-9]([ ().,/-]{1,2})$"), re.compile(r"[ ().,/-]{1,2}(?=[0-9])")
LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]{1,63}){1,6}",
    re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right is doubled."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses: from each at sign back over the local part, no further than the last address."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            last = match.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all strict finds, in this order."""
    found = [(a, 0, b) for a, b in strict_emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(
            len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 10 <= len(DIGIT.findall(m.group())) <= 15]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind's number, end) of loose candidates; they may overlap."""
    if "@" in text or "at" in text and re.search(r"\(at\)|\[at\]| at \S+ ?(?:\.|\(dot\)|\[dot\]| dot )", text, re.I):
        yield from ((m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text))
    if DIGIT.search(text):
        for m in LOOSE_NUMBERS.finditer(text):
            yield from numbers(text, [(g.start(), g.end(), g.group(1)) for g in GROUP.finditer(text, *m.span())])


def numbers(text: str, groups: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int]]:
    """Every run of neighbouring digit groups (start, end, digits), as each kind of number that it could be."""
    for first, (start, _, _) in enumerate(groups):
        digits = ""
        for last in range(first, len(groups)):
            end = groups[last][1]
            digits += groups[last][2]
            if len(digits) > LENGTHS[2][1]:
                break
            for kind, (least, most) in LENGTHS.items():
                if least <= len(digits) <= most and (
                        kind == 3 or kind == 2 and passes_luhn(digits)
                        or kind == 1 and last - first == 3 and text.count(".", start, end) == 3):
                    yield start, kind, end


def breaks(text: str, start: int, end: int) -> int:
    """Signs that a span cuts or joins numbers.

    These are half a pair of brackets, list separators among others, and digits
    that go on outside as they do inside.
    """
    halved = text.count("(", start, end) != text.count(")", start, end)
    start = end - len(text[start:end].lstrip("+("))
    inside = re.findall(r"[^0-9]+", text[start:end])
    before, after = GAP_BEFORE.search(text[max(0, start - 3):start]), GAP_AFTER.match(text, end)
    joined = sum(gap == ", " or len(set(inside)) > 1 and ("," in gap or "/" in gap) for gap in inside)
    return halved + joined + bool(before and before.group(1) in inside) + bool(after and after.group() in inside)


def examples(text: str) -> Iterator[list[float]]:
    """Description, whether it is personal data, and fold of each candidate.

    Numbers count as found if they are a whole strict find, or a phone number
    without its country code.  Other parts of strict finds teach nothing.
    """
    strict = strict_spans(text)
    taken = marked(len(text), strict)
    whole = {(kind, b - len(text[a:b].lstrip("+")), b) for a, kind, b in strict}
    whole |= {(3, GROUP.search(text, g.end(), b).start(), b) for a, kind, b in strict if kind == 3
              for g in [GROUP.match(text, a)] if GROUP.search(text, g.end(), b)}
    for a, kind, b in candidates(text):
        found = 1 in taken[a:b]
        if not found or kind == 0 or (kind, b - len(text[a:b].lstrip("+")), b) in whole:
            yield [*describe(text, a, kind, b), found, len(text) % 3 == 0]


def marked(length: int, spans: list[tuple[int, int, int]]) -> bytearray:
    """A one for each character inside a span."""
    taken = bytearray(length)
    for a, _, b in spans:
        taken[a:b] = b"\1" * (b - a)
    return taken


def describe(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a candidate, without the signs that make a find strict."""
    body = text[start:end].lstrip("+")
    digits = "".join(DIGIT.findall(body))
    groups = re.findall(r"[0-9]+", body)
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    counts = (len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
              body.count("."), body.count("-"), body.count(" "), body.count("("), body.count(",") + body.count("/"))
    return [kind, *[min(n, COUNTED) for n in counts], round(len(digits) / len(body), 1),
            float(len(digits) > 12 and passes_luhn(digits)),
            float(kind == 1 and any(int(g) > 255 for g in groups)),
            float(before.isalnum()), float(after.isalnum()), float(before in ("=", "\"", "/", "#", ".")),
            float(any(c.isupper() for c in body))]


def fit_personal_data(docs: DataFrame, text_col: str = "text") -> dict:
    """Trees and a threshold per kind, learnt from all texts of ``docs``."""
    def run(batches):
        def counted():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(map(list, seen)), pa.list_(pa.float64())), pa.array(seen.values(), pa.int64())], ["example", "n"])

        seen = Counter()
        for batch in batches:
            for text in filter(None, batch.column("text").to_pylist()):
                seen.update(map(tuple, examples(text)))
                if len(seen) >= JUDGED:
                    yield counted()
                    seen.clear()
        yield counted()

    # Most candidates look alike, so equal ones travel as one row with their number.
    seen = (docs.select(F.col(text_col).alias("text")).mapInArrow(run, "example array<double>, n long")
            .groupBy("example").agg(F.sum("n").alias("n")).orderBy("example").toArrow())
    if not seen.num_rows:
        return {"trees": [], "thresholds": [2.0] * len(KINDS)}
    table = seen.column("example").combine_chunks().flatten().to_numpy().reshape(seen.num_rows, -1)
    times = seen.column("n").to_numpy().astype(float)
    x, y, apart = table[:, :-2], table[:, -2], table[:, -1] == 1
    trees = fit_trees(x[~apart], y[~apart], times[~apart])
    x, y, times = x[apart], y[apart], times[apart]
    sure, thresholds = chances(trees, x), []
    for kind in range(len(KINDS)):
        of_kind = np.flatnonzero(x[:, 0] == kind)
        order = of_kind[np.argsort(-sure[of_kind], kind="stable")]
        so_far = np.cumsum(times[order])
        # Equally likely candidates are picked together or not at all.
        last = np.diff(sure[order], append=-1.0) != 0
        good = np.flatnonzero(last & (np.cumsum((times * y)[order]) >= PRECISION * so_far))
        enough = len(good) and so_far[good[-1]] >= LEAST_EXAMPLES
        thresholds.append(max(0.5, float(sure[order[good[-1]]])) if enough else 2.0)
    return {"trees": trees, "thresholds": thresholds}


def find_personal_data(docs: DataFrame, model: dict, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns plus ``strict`` and ``added``: arrays of (start, end, kind) in characters, end exclusive.

    ``added`` holds the trees' picks that touch no strict find and no better
    pick.  Better are picks that seem to be one whole number, then likelier and
    longer ones.  NULL and empty texts have empty arrays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def added(text: str, strict: list) -> list:
        taken, likely, picked = marked(len(text), strict), [], []
        for loose in batched((c for c in candidates(text) if 1 not in taken[c[0]:c[2]]), JUDGED):
            sure = chances(shared.value["trees"], np.array([describe(text, *c) for c in loose], float))
            likely += [(breaks(text, a, b) if kind else 0, -chance, a - b, a, kind, b)
                       for chance, (a, kind, b) in zip(sure.tolist(), loose)
                       if chance >= shared.value["thresholds"][kind]]
        for *_, a, kind, b in sorted(likely):
            if 1 not in taken[a:b]:
                picked.append((a, kind, b))
                taken[a:b] = b"\1" * (b - a)
        return sorted(picked)

    def run(batches):
        for batch in batches:
            columns = [[], []]
            for text in batch.column("text").to_pylist():
                strict = strict_spans(text or "")
                for column, found in zip(columns, (strict, added(text or "", strict))):
                    column.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), *[pa.array(c, pa.list_(span)) for c in columns]], ["kept", "strict", "added"])

    kept, spans = rows.schema["kept"].dataType.simpleString(), "array<struct<start: int, end: int, kind: string>>"
    return rows.mapInArrow(run, f"kept {kept}, strict {spans}, added {spans}").select("kept.*", "strict", "added")


def redact(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in square brackets; NULL texts stay NULL."""
    rows = find_personal_data(docs, model, [F.struct("*").alias("doc")], text_col)
    text = F.col(f"doc.`{text_col}`")
    spans = F.array_sort(F.concat("strict", "added"))
    # Strict finds of different kinds may overlap: the first one covers what follows inside it.
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    done = F.aggregate(spans, state, lambda s, x: F.when(x.start < s.at, F.struct(
        s.text.alias("text"), F.greatest(s.at, x.end).alias("at"))).otherwise(F.struct(
            F.concat(s.text, F.substring(text, s.at + 1, x.start - s.at), F.lit("["), x.kind, F.lit("]")).alias("text"),
            x.end.alias("at"))), lambda s: F.concat(s.text, F.substring(text, s.at + 1, F.length(text))))
    return rows.select(*[done.alias(text_col) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns])
