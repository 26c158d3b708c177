"""Bring delivered rating batches into a published ratings table and keep its totals per movie.

A delivered row is identified by its batch and its place in it, and of its
versions the newest counts.  So deliveries may come in any order, again or cut
short, and the table ends up the same.  Each take-in is one merge, which is
visible whole or not at all and remembers what it replaced.  The totals follow
from these differences: they name the last merge and the last appended row
they cover, and catch up from there, also after a stop between the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.deliveries import ROW, VERSION, newest_rows
from reelhouse.operators.keys import dense_ids
from reelhouse.plans.load import ts_literal
from reelhouse.session import materialize
from reelhouse.sources.published import BatchedTable, VersionedTable, delivered_rows, read_ratings_table

DELIVERED = ("rating_id long, user_id long, movie_id long, rating double, timestamp long, created_at timestamp, "
             "batch_id long, row_no long, arrived_at long")
TOTALS = ("movie_id long, ratings long, delivered long, stars double, last_rated_at long, "
          "through_merge long, through_id long")


def take_deliveries(spark: SparkSession, ratings_path: str, deliveries: DataFrame, load_ts=None) -> bool:
    """Merge ``deliveries`` into the ratings table; returns whether any row was new or newer.

    New rows get the table's next rating ids, a replaced row keeps its own.
    """
    table = delivered_rows(spark, ratings_path)
    held = table.read(DELIVERED).select(F.struct("*").alias("before"))
    rows = newest_rows(deliveries).join(held, [F.col(c) == F.col(f"before.{c}") for c in ROW], "left")
    stored = {c: c for c in VERSION} | {"rated_at": "timestamp"}
    version_before = F.struct(*[F.col(f"before.{stored[c]}").alias(c) for c in VERSION])
    changed = materialize(rows.where(F.col("before").isNull() | (F.struct(*VERSION) > version_before)), "changed-rows")
    new = changed.where("before IS NULL")
    count = new.count()
    numbered = changed.where("before IS NOT NULL").withColumn("rating_id", F.col("before.rating_id"))
    if count:
        first_id = BatchedTable(spark, ratings_path).reserve_ids("delivered", count)
        numbered = numbered.unionByName(dense_ids(new, [F.asc(c) for c in ROW], "rating_id", first_id))
    created = F.coalesce("before.created_at", ts_literal(load_ts))
    return table.merge(numbered.select(
        "rating_id", "user_id", "movie_id", "rating", F.col("rated_at").alias("timestamp"), created.alias("created_at"),
        *ROW, "arrived_at", "before"), list(ROW), "before")


def totals_table(spark: SparkSession, ratings_path: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(ratings_path, "movie_totals"))


def refresh_totals(spark: SparkSession, ratings_path: str) -> bool:
    """Bring the totals per movie up to date with the ratings table; returns whether any changed.

    Stars come in halves, so their sums are exact in any order.  Only where the
    latest rating of a movie was itself replaced are that movie's rows read
    again.
    """
    table, rows = totals_table(spark, ratings_path), BatchedTable(spark, ratings_path)
    held = table.read(TOTALS)
    covered = held.agg(F.max("through_merge"), F.max("through_id")).first()
    through_merge, through_id = covered[0] or 0, covered[1] or 0
    last_merge, last_id = delivered_rows(spark, ratings_path).last_merge(), rows.last_id()

    def entries(rows: DataFrame, row: str, sign: int, delivered: int) -> DataFrame:
        return rows.where(f"{row}movie_id IS NOT NULL").select(
            F.col(f"{row}movie_id").alias("movie_id"), F.lit(sign).alias("sign"), F.lit(sign * delivered).alias("delivered"),
            (sign * F.col(f"{row}rating")).alias("stars"), F.col(f"{row}timestamp").alias("at"))

    moves = entries(rows.read().where(F.col("rating_id") > through_id), "", 1, 0)
    changes = delivered_rows(spark, ratings_path).changes(through_merge)
    if changes is not None:
        moves = moves.union(entries(changes, "row.", 1, 1)).union(entries(changes, "before.", -1, 1))
    moved = moves.groupBy("movie_id").agg(
        F.sum("sign").alias("more"), F.sum("delivered").alias("more_delivered"), F.sum("stars").alias("more_stars"),
        F.max(F.when(F.col("sign") > 0, F.col("at"))).alias("newest"), F.max(F.when(F.col("sign") < 0, F.col("at"))).alias("gone"))

    def plus(total: str, more: str) -> Column:
        return (F.coalesce(total, F.lit(0)) + F.col(more)).alias(total)

    totals = materialize(moved.join(held, "movie_id", "left").select(
        "movie_id", plus("ratings", "more"), plus("delivered", "more_delivered"), plus("stars", "more_stars"),
        F.greatest("last_rated_at", "newest").alias("last_rated_at"), "gone"), "movie-totals")
    unsure = totals.where("gone = last_rated_at").select("movie_id")
    if not unsure.isEmpty():
        latest = read_ratings_table(spark, ratings_path).join(unsure, "movie_id", "left_semi").groupBy("movie_id").agg(
            F.max("timestamp").alias("latest"))
        totals = totals.join(latest, "movie_id", "left").withColumn(
            "last_rated_at", F.when(F.col("gone") == F.col("last_rated_at"), F.col("latest")).otherwise(F.col("last_rated_at")))
    return table.merge(totals.select(
        "movie_id", "ratings", "delivered", "stars", "last_rated_at", F.lit(last_merge).cast("long").alias("through_merge"),
        F.lit(last_id).cast("long").alias("through_id")), ["movie_id"])


def movie_totals(spark: SparkSession, ratings_path: str) -> DataFrame:
    """movie_id, ratings, delivered, avg_rating, last_rated_at of every movie with ratings, as last refreshed."""
    return totals_table(spark, ratings_path).read(TOTALS).where("ratings > 0").select(
        "movie_id", "ratings", "delivered", (F.col("stars") / F.col("ratings")).alias("avg_rating"), "last_rated_at")
