"""Exact order statistics of many groups, however large a group is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

# A round splits a range of values into at most 2 ** BITS parts.
BITS = 12


def values_at_ranks(rows: DataFrame, keys: list[str], value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """For each group the integer values that stand at given places of its sorted values.

    ``ranks`` names the results and gives each its place, from 1, as an
    expression of the group's number of rows; keys must not be NULL.  The first
    round counts each group's rows by wide ranges of values and finds the range
    that holds the wanted place; the next ones split that range until it is one
    value.  So a group is only ever counted, and no task sees more than
    2 ** BITS counts of one group and rank.
    """
    ends = rows.agg(F.min(value), F.max(value)).first()
    low = ends[0] or 0
    width = max((ends[1] or 0) - low, 1).bit_length()
    offset = (F.col(value) - F.lit(low)).alias("_offset")
    counts = materialize(rows.groupBy(*keys, offset).agg(F.count("*").alias("_n")), "value-counts")

    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    names = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), place(F.col("_total")).cast("long").alias("place"))
                                for name, place in ranks.items()]))
    wanted = totals.select(*keys, names.alias("_r")).select(
        *keys, F.col("_r.name").alias("_name"), F.col("_r.place").alias("_place"), F.lit(0).cast("long").alias("_range"))
    shift = width
    while shift > 0:
        finer = max(shift - BITS, 0)
        within = counts.select(*keys, F.shiftright("_offset", shift).alias("_range"),
                               F.shiftright("_offset", finer).alias("_part"), "_n") \
            .groupBy(*keys, "_range", "_part").agg(F.sum("_n").alias("_n"))
        by_group = Window.partitionBy(*keys, "_name").orderBy("_part")
        reached = wanted.join(within, [*keys, "_range"]).withColumn("_upto", F.sum("_n").over(by_group))
        wanted = reached.where("_upto >= _place AND _upto - _n < _place").select(
            *keys, "_name", (F.col("_place") - F.col("_upto") + F.col("_n")).alias("_place"), F.col("_part").alias("_range"))
        shift = finer
    found = [F.max(F.when(F.col("_name") == name, F.col("_range") + low)).alias(name) for name in ranks]
    return wanted.groupBy(*keys).agg(*found)
