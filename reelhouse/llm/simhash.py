"""SimHash near-duplicates by covering locality-sensitive hashing.

A text's fingerprint has 64 bits; each is the majority vote of its shingles'
hashes.  Texts link when their fingerprints differ in at most ``radius`` bits.

Bit masks find all links.  Bit positions take turns at the non-zero vectors of
``radius + 1`` binary dimensions, and there is one mask per non-zero vector v:
it keeps the positions whose vector has an odd product with v.  For any
``radius`` positions some v has even products with all of them, so that mask
keeps none of them.  Hence every pair within the radius agrees under at least
one mask.  For radius 2 that takes seven masks of about 36 bits.

Where more distinct fingerprints than BUCKET agree under a mask, the same
construction is applied to the bits it left free.  Each level leaves fewer
than half of them free, so buckets end up small whatever the data.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.rows import KEY, join_verdicts, row_key
from reelhouse.operators.components import connected_components
from reelhouse.session import materialize

ship_by_value(__name__)

WORDS = 3
RADIUS = 2
BUCKET = 1024
VOTES = 65_536


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no word."""
    parts = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(parts) - span + 1].tolist(), ends[span - 1:].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES):
        bits = np.unpackbits(hashes[at:at + VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """(id, row key, fingerprint) per row; texts are read once and go no further."""
    named = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            marks = pa.array((fingerprint(t.as_py(), words) for t in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], marks], ["id", *KEY, "fingerprint"])

    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(run, f"id {kind}, {KEY[0]} long, {KEY[1]} long, fingerprint long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks over 64 bits, each keeping ``fixed`` and a part of the other bits."""
    vectors = 2 ** (radius + 1) - 1
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for n, bit in enumerate(free) if (n % vectors + 1 & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links_within(bucket: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``radius`` connect: each element to its group's first."""
    close = np.bitwise_count(bucket[:, None] ^ bucket[None, :]) <= radius
    root = np.arange(len(bucket))
    while True:
        lower = np.where(close, root[None, :], len(bucket)).min(axis=1)
        if (lower == root).all():
            return [(int(bucket[n]), int(bucket[r])) for n, r in enumerate(root) if n != r]
        root = lower


def fingerprint_links(marks: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """(a, b): links that connect all distinct ``fingerprint`` values within the radius of each other."""
    def run(batches):
        for batch in batches:
            pairs = [p for b in batch.column("members") for p in
                     links_within(np.array(b.as_py(), np.int64).view(np.uint64), radius)]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    bucket = max(bucket, 64)  # below that, a level may leave a bucket as it was
    found = []
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    rows = marks.select("fingerprint").distinct().select("fingerprint", F.explode(masks).alias("mask"))
    while True:
        rows = materialize(rows.withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("mask"))), "masked")
        shared = materialize(rows.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        small = rows.join(shared.where(F.col("n") <= bucket), ["mask", "kept"])
        found.append(small.groupBy("mask", "kept").agg(F.collect_list("fingerprint").alias("members"))
                     .select("members").mapInArrow(run, "a long, b long"))
        full = shared.where(F.col("n") > bucket)
        # At most as many masks as this level has: 7, 49, 343.
        crowded = [r["mask"] for r in full.select("mask").distinct().collect()]
        if not crowded:
            return reduce(DataFrame.union, found)
        finer = F.create_map(*[x for m in crowded for x in (F.lit(m), F.array(*[
            F.lit(_signed(f)) for f in covering_masks(radius, m % (1 << 64))]))])
        rows = rows.join(full.select("mask", "kept"), ["mask", "kept"], "left_semi").select(
            "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """One row per input row: id, fingerprint, component, component_id and the row key.

    Rows belong to one component when links within ``radius`` bits lead from
    one to the other, over any number of steps.  ``component_id`` is its
    smallest id, NULL only if no member has an id.  Texts without words have
    fingerprint 0 and link like any other.  Equal fingerprints are reduced to
    one before the search, so groups of copies cost no more than one text.
    """
    marks = materialize(fingerprints(docs, id_col, text_col, words), "fingerprints")
    components = connected_components(fingerprint_links(marks, radius))
    firsts = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    placed = materialize(firsts.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "placed")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marks.join(placed, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component", "component_id", *KEY)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` per component: the one with the smallest id, NULL last."""
    rows = near_duplicates(docs, id_col, text_col, **options)
    copies = rows.groupBy("component", id_col, *KEY).agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), id_col, *KEY, "copies")).alias("first")
    stay = materialize(copies.groupBy("component").agg(first).select(
        *[F.col(f"first.{c}").alias(c) for c in (*KEY, "copies")]), "stay")
    kept = join_verdicts(docs, stay, "inner", id_col, text_col)
    if not stay.where("copies > 1").isEmpty():  # rows equal in id and text share their key
        kept = kept.where("copies = 1").unionByName(kept.where("copies > 1").dropDuplicates(KEY))
    return kept.select("doc.*")
