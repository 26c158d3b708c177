"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones.  Chains halve
    with each round.  A node with very many neighbours is only ever reduced to
    a minimum, never collected.  Each round is written to shared storage, so
    lost executors cost no more than the current round.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        down = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = down.groupBy("a").agg(F.min("b").alias("root"))
        links = down.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = materialize(links.where("a <> b").distinct(), "links")
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
