"""Totals of everything earlier, for keys with histories of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Histories are cut at these times, so that a key with very many rows is many tasks' work.
RANGE_SECONDS = 30 * 86_400


def in_ranges(rows: DataFrame, key: str, at: str, tasks: int) -> DataFrame:
    """``rows`` with the range of time that ``at`` lies in, a key's range in one of ``tasks`` tasks.

    Given to ``with_earlier``, or grouped by key and range first, they stay where they are.
    """
    return rows.withColumn("_range", F.floor(F.col(at) / RANGE_SECONDS)).repartition(tasks, key, "_range")


def with_earlier(rows: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """``rows`` plus ``earlier_<value>`` and ``all_<value>``: sums over the key's rows.

    The first counts all rows whose ``at`` is strictly smaller, the second all
    rows.  Each range of time is summed up once.  A row takes the ranges before
    its own from these sums and adds what precedes it within the range.
    Without an earlier row the sums are 0.
    """
    if "_range" not in rows.columns:
        rows = rows.withColumn("_range", F.floor(F.col(at) / RANGE_SECONDS))
    ranges = rows.groupBy(key, "_range").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    whole = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(key, "_range", *[F.sum(f"_{v}").over(before).alias(f"_{v}") for v in values],
                           *[F.sum(f"_{v}").over(whole).alias(f"all_{v}") for v in values])
    within = Window.partitionBy(key, "_range").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumns({f"earlier_{v}": F.sum(v).over(within) for v in values}).join(ranges, [key, "_range"])
    return summed.withColumns({f"earlier_{v}": F.coalesce(f"earlier_{v}", F.lit(0)) + F.coalesce(f"_{v}", F.lit(0))
                               for v in values}).drop("_range", *[f"_{v}" for v in values])
