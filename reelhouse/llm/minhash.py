"""Near-duplicates by the similarity of word shingles, with sketches and bands.

Texts with the same set of shingles are one set from then on.  Each set's
sketch is cut into BANDS bands of ROWS coordinates, and sets that agree in a
band share a bucket.  Two sets with 85% of their shingles in common miss each
other in all bands less than once in a million times.  Buckets that hold the
same sets are searched once.

Sets in a bucket are compared on all their shingles, in blocks of bounded
size.  The bucket's first set stands in every block, so that a tight group
becomes one component whatever its size.  Only the sets outside this component
then meet the other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.llm.rows import KEY, join_verdicts, row_key
from reelhouse.llm.sketches import SIZE, shared_members, shingle_set, sketch
from reelhouse.operators.components import connected_components
from reelhouse.session import materialize

ship_by_value(__name__)

WORDS = 5
PERCENT = 85
ROWS = 5
BANDS = SIZE // ROWS
# Sets, and shingles of all its sets, that a block holds on average at most.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1_000_000


def sketched(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, row key, n_shingles, mark, bands) per row; the mark identifies the set, NULL for an empty one."""
    named = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            sizes, marks, bands = [], [], []
            for text in batch.column("text"):
                members = shingle_set(text.as_py(), words)
                sizes.append(len(members))
                marks.append(xxhash.xxh3_128_digest(members) if len(members) else None)
                rows = sketch(members).reshape(BANDS, ROWS) if len(members) else ()
                bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), n) - 2**63 for n, row in enumerate(rows)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", *KEY, "n_shingles", "mark", "bands"])

    return named.mapInArrow(
        run, f"id {kind}, {KEY[0]} long, {KEY[1]} long, n_shingles long, mark binary, bands array<long>")


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links of at least ``percent`` lead to."""
    sizes = np.array([len(s) for s in sets])
    shared = shared_members(sets)
    close = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    root = np.arange(len(sets))
    while True:
        lower = np.where(close, root[None, :], len(sets)).min(axis=1)
        if (lower == root).all():
            return root
        root = lower


def block_links(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(a, b): links that connect the similar sets of each block of (node, shingles)."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        root = similar_groups([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    return blocks.groupBy(*keys).applyInArrow(run, "a long, b long")


def shingles_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(node, shingles): all shingles of the ``wanted`` sets (row key, node), read again from their texts."""
    texts = join_verdicts(docs.select(id_col, text_col), wanted, "inner", id_col, text_col)
    texts = texts.select("node", F.col(f"doc.{text_col}").alias("text"))

    def run(batches):
        for batch in batches:
            sets = pa.array((shingle_set(t.as_py(), words).tobytes() for t in batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "shingles"])

    # Rows that repeat an id and its text share a key.
    return texts.mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def similar_links(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """(node, component) of all ``sets`` (node, row key, n_shingles, bands) that link to another."""
    banded = sets.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("node").alias("leader"),
        F.bit_xor(F.xxhash64("node")).alias("content")).where("n > 1")
    buckets = materialize(buckets.groupBy("n", "shingles", "leader", "content").agg(F.min("bucket").alias("bucket")).select(
        "bucket", "leader", F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks")), "buckets")
    members = materialize(banded.join(buckets, "bucket").select(
        "bucket", "leader", "blocks", "node", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")), "members")
    wanted = sets.join(members.select("node").distinct(), "node").select(*KEY, "node")
    shingles = materialize(shingles_of(docs, wanted, id_col, text_col, words), "shingles")

    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    at = F.when(F.col("node") == F.col("leader"), every_block).otherwise(F.array("block"))
    blocks = members.select("bucket", "node", F.explode(at).alias("block")).join(shingles, "node")
    links = materialize(block_links(blocks, ["bucket", "block"], percent), "block-links")
    components = connected_components(links)
    split = members.where("blocks > 1")
    if split.isEmpty():
        return components

    components = materialize(components, "components")
    split = split.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    led = split.where("node = leader").select("bucket", F.col("component").alias("led"))
    split = split.join(led, "bucket")
    outside = F.count_if(F.col("component") != F.col("led"))
    split = materialize(split.join(split.groupBy("bucket").agg(
        F.ceil(outside / BLOCK_SETS).cast("int").alias("parts")).where("parts > 0"), "bucket"), "split")
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int")
    base = split.select("bucket", "node", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    visitors = split.where("component <> led").select("bucket", "node", F.explode(every_block).alias("block"), part.alias("part"))
    across = base.union(visitors).distinct().join(shingles, "node")
    return connected_components(links.union(block_links(across, ["bucket", "block", "part"], percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """One row per input row: id, n_shingles, component_id, kept and the row key.

    Rows link when they share at least ``percent`` of the distinct shingles
    that either has, and belong to one component when links lead from one to
    the other.  ``component_id`` is its smallest id, and the row with this id
    is kept.  A NULL id counts only where no member has another.  A text with
    fewer than ``words`` words is one shingle.  Texts without words, empty or
    NULL, link with nothing and are kept.
    """
    rows = materialize(sketched(docs, id_col, text_col, words), "sketches")
    one = F.first(F.struct(*KEY, "n_shingles", "bands")).alias("one")
    sets = rows.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").alias("first_id"), one)
    sets = materialize(sets.select("mark", "first_id", "one.*", F.monotonically_increasing_id().alias("node")), "sets")
    linked = materialize(similar_links(docs, sets, id_col, text_col, words, percent), "linked")
    placed = sets.join(linked, "node").select("mark", "first_id", "component")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Sets without a link keep the smallest id of their equal texts.
    found = placed.join(smallest, "component").select("mark", "component_id")
    found = sets.join(found, "mark", "left").select("mark", F.coalesce("component_id", "first_id").alias("component_id"))
    placed = rows.drop("bands").join(found, "mark", "left").withColumn(
        "component_id", F.when(F.col("mark").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return placed.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), *KEY)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are kept; rows equal in id and text stay or go together."""
    stay = near_duplicates(docs, id_col, text_col, **options).where("kept").select(*KEY).distinct()
    return join_verdicts(docs, stay, "inner", id_col, text_col).select("doc.*")
