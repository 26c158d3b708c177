"""Delivered rating batches: which version of a row counts, and how late rows come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.quantiles import values_at_ranks

ROW = ("batch_id", "row_no")
# A row delivered again replaces its earlier version in this order, NULL lowest.
VERSION = ("arrived_at", "rated_at", "rating", "user_id", "movie_id")


def newest_rows(deliveries: DataFrame) -> DataFrame:
    """Each delivered row once, in its newest version."""
    newest = deliveries.groupBy(*ROW).agg(F.max(F.struct(*VERSION)).alias("newest"))
    return newest.select(*ROW, *[F.col(f"newest.{c}") for c in VERSION])


def arrival_lateness(deliveries: DataFrame) -> DataFrame:
    """Seconds from rating to first arrival: mean, median, 99th percentile and greatest, per day and per user.

    A row counts once, by its first delivery.  Lateness is negative where a
    device's clock ran ahead.  Percentiles are exact: the smallest lateness
    that so many rows do not exceed.
    """
    first = deliveries.groupBy(*ROW).agg(F.min(F.struct("arrived_at", "rated_at", "user_id")).alias("first"))
    late = (F.col("first.arrived_at") - F.col("first.rated_at")).alias("seconds")
    day = F.floor(F.col("first.rated_at") / 86_400)
    groups = F.inline(F.array(F.struct(F.lit("day").alias("scope"), day.alias("id")),
                              F.struct(F.lit("user").alias("scope"), F.col("first.user_id").alias("id"))))
    rows = first.select(late, groups)
    totals = rows.groupBy("scope", "id").agg(
        F.count("*").alias("ratings"), (F.sum("seconds") / F.count("*")).alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"), F.count_if(F.col("seconds") < 0).alias("clock_ahead"))
    places = values_at_ranks(rows, ["scope", "id"], "seconds", {
        "median_seconds": lambda n: F.floor((n + 1) / 2), "p99_seconds": lambda n: F.floor((n * 99 + 99) / 100)})
    by_day = F.col("scope") == "day"
    return totals.join(places, ["scope", "id"]).select(
        "scope", F.when(by_day, F.date_from_unix_date(F.col("id").cast("int"))).alias("day"),
        F.when(~by_day, F.col("id")).alias("user_id"), "ratings", "avg_seconds", "median_seconds", "p99_seconds",
        "max_seconds", "clock_ahead")
