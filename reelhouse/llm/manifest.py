"""A Merkle manifest of a dataset: one root digest, and a short proof per row.

Each row is a leaf, the digest of its columns.  The rows of a source form a
tree in which every FANOUT nodes in a row have a parent, and the roots of the
sources form the tree of the dataset.

Trees are written as append logs in postorder: a node follows its children as
soon as the last of them is known.  Builders work on aligned blocks of leaves,
each a whole subtree, so they need nothing from each other; the block roots
are the leaves of the next tier.  A node's position in the log follows from
the sizes of the subtrees before it, which is how proofs find the siblings on
the way up.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.operators.keys import dense_ids
from reelhouse.session import materialize

ship_by_value(__name__)

FANOUT = 3
HEIGHT = 7
BLOCK = FANOUT ** HEIGHT
# Stands for a node's own digest in a step of its proof.
OWN = "*"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def parent(children: list[str]) -> str:
    """The digest of a node from its children's digests."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def height_of(leaves: int) -> int:
    """How many levels above the leaves it takes to come down to one node."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in postorder; the last one is its root, ``height`` levels up."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for level in range(height):
            waiting[level].append(node)
            if len(waiting[level]) < FANOUT and count < len(leaves):
                break
            node = parent(waiting[level])
            waiting[level] = []
            log.append(node)
    return log


def position(level: int, place: int, leaves: int) -> int:
    """Where the log of ``leaves`` leaves holds node ``place`` of a level."""
    last = min((place + 1) * FANOUT ** level, leaves) - 1
    before = 0
    whole = last  # complete subtrees of each size among the leaves before the node's last one
    while whole:
        before += whole
        whole //= FANOUT
    return before + level


def steps_up(log: list[str], leaves: int, height: int) -> list[tuple[str, ...]]:
    """For each leaf the steps of its proof: the digests under each parent, OWN in its own place."""
    above: list[tuple[str, ...]] = [()]
    for level in range(height - 1, -1, -1):
        width = -(-leaves // FANOUT ** level)
        nodes = [log[position(level, place, leaves)] for place in range(width)]
        above = [("".join(nodes[place // FANOUT * FANOUT:place]) + OWN
                  + "".join(nodes[place + 1:place // FANOUT * FANOUT + FANOUT]), *above[place // FANOUT])
                 for place in range(width)]
    return above


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """A row's leaf: every value behind its length in bytes, so that no two rows read alike; '-' for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def in_block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees in ``nodes`` (tree, place, size, digest), one table per tier.

    A row is the log of one block.  Trees of up to BLOCK nodes end in their
    tier; the block roots of larger ones are the nodes of the next.
    """
    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        leaves = table.sort_by("place").column("digest").to_pylist()
        size = table.column("size")[0].as_py()
        height = HEIGHT if size > BLOCK else height_of(size)
        log = append_log(leaves, height)
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "leaves": [len(leaves)],
                         "height": [height], "log": [log], "root": [log[-1]]})

    tiers = []
    while True:
        tiers.append(materialize(nodes.groupBy("tree", in_block()).applyInArrow(
            build, "tree long, block long, size long, leaves long, height long, log array<string>, root string"), "log"))
        nodes = tiers[-1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest"))
        if nodes.isEmpty():
            return tiers


def add_proofs(nodes: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, ...) with their ``proof``, given the proofs ``above`` of their trees' roots (tree, proof)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return left.drop_columns("block").append_column("proof", pa.array([], pa.list_(pa.string())))
        logged = right.to_pylist()[0]
        steps = steps_up(logged["log"], logged["leaves"], logged["height"])
        proofs = [[*steps[place % BLOCK], *logged["proof"]] for place in left.column("place").to_pylist()]
        return left.drop_columns("block").append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    proven = None
    for tier in range(len(tiers) - 1, -1, -1):
        logs = tiers[tier].where(F.col("size") <= BLOCK).join(above, "tree")
        if proven is not None:
            logs = logs.unionByName(tiers[tier].join(proven.withColumnRenamed("place", "block"), ["tree", "block"]))
        wanted = nodes if tier == 0 else tiers[tier - 1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
        proven = wanted.withColumn("block", in_block()).groupBy("tree", "block").cogroup(
            logs.groupBy("tree", "block")).applyInArrow(run, f"{fields}, proof array<string>")
    return proven


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root) of all trees in ``tiers``."""
    ends = [tier.where(F.col("size") <= BLOCK).select("tree", "root") for tier in tiers]
    for end in ends[1:]:
        ends[0] = ends[0].unionByName(end)
    return ends[0]


@dataclass(frozen=True)
class Manifest:
    """leaves: (id, leaf, tree, place, size); subroots: (tree, source, subroot); the logs, and the root (None without rows)."""

    columns: tuple[str, ...]
    leaves: DataFrame
    subroots: DataFrame
    source_logs: list[DataFrame]
    top_logs: list[DataFrame]
    root: str | None


def build_manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                   columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """Log the trees of all rows, by source and id, NULL first; rows equal in both go by their digest."""
    leaves = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                     row_digest(columns).alias("leaf")), "leaves")
    by_source = F.asc_nulls_first("source")
    numbered = materialize(dense_ids(leaves, [by_source, F.asc_nulls_first("id"), F.asc("leaf")], "number", 0), "numbered")
    sources = dense_ids(numbered.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size")),
                        [by_source], "tree", 0)
    sources = materialize(sources, "sources")
    named = sources.withColumnRenamed("source", "of")
    placed = numbered.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "leaf", "tree", (F.col("number") - F.col("first")).alias("place"), "size")
    source_logs = grow(placed.withColumnRenamed("leaf", "digest"))
    subroots = materialize(sources.join(roots(source_logs), "tree").select(
        "tree", "source", F.col("root").alias("subroot")), "subroots")
    top_logs = grow(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                    F.lit(subroots.count()).cast("long").alias("size"), F.col("subroot").alias("digest")))
    top = roots(top_logs).first()
    return Manifest(columns, placed, subroots, source_logs, top_logs, top and top["root"])


def verify(manifest: Manifest, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per leaf of the manifest: whether ``copies`` still holds its row, unchanged.

    Returns id, leaf, subroot, root, the proof from the leaf to the root,
    folded_root, where the copy's digest leads along this proof, and verified.
    Where an id repeats, a row counts as unchanged if any copy equals it.
    Without a copy folded_root is NULL.
    """
    found = materialize(copies.select(F.col(id_col).alias("copy_id"), row_digest(manifest.columns).alias("copy")), "copies")
    same = found.select(F.col("copy_id").alias("same_id"), F.col("copy").alias("same")).distinct()
    other = found.groupBy("copy_id").agg(F.min("copy").alias("other"))
    current = (manifest.leaves.join(same, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("leaf") == F.col("same")), "left")
               .join(other, F.col("id").eqNullSafe(F.col("copy_id")), "left")
               .select("id", "leaf", "tree", "place", F.coalesce("same", "other").alias("current")))
    no_steps = copies.sparkSession.createDataFrame([(0, [])], "tree long, proof array<string>")
    top = add_proofs(manifest.subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "subroot"),
                     manifest.top_logs, no_steps)
    top = materialize(top.select(F.col("place").alias("tree"), "proof", "subroot"), "top-proofs")
    proven = add_proofs(current, manifest.source_logs, top.drop("subroot")).join(top.select("tree", "subroot"), "tree")
    folded = fold(F.col("current"), F.col("proof"))
    return proven.select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(manifest.root).alias("root"), "proof",
                         folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
