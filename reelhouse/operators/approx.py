"""Approximate aggregates and sampling for the skewed full feed.

Each is a single pass over the feed whose per-task output is pre-aggregated
before the shuffle, so the hot movie and the power users cost no more than
any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.catalog import parse_titles
from reelhouse.operators.joins import hot_keys
from reelhouse.operators.ratings import only_known
from reelhouse.session import materialize

# Movies whose raters one task estimates, about; each takes a few kilobytes.
MOVIES_PER_TASK = 20_000


def approx_distinct_raters(catalog: DataFrame, ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """movie_id, ratings (exact), approx_users (HyperLogLog++ with relative error ``rsd``).

    ``rsd`` 0.02 selects 4,096 registers: a standard error of 1.6%, so about
    99% of estimates fall within 5%; small sets are counted almost exactly
    by the sketch's linear-counting range.

    The few movies with a large share of the ratings are reduced where they
    are read.  All others are first brought together, so that each has one
    sketch and not one in every task that reads some of its ratings.
    """
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "user_id")
    hot = F.broadcast(materialize(hot_keys(rated, "movie_id"), "hot-movies"))
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-catalog.count() // MOVIES_PER_TASK))

    def estimate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("movie_id").agg(F.count("*").alias("ratings"),
                                            F.approx_count_distinct("user_id", rsd).alias("approx_users"))

    others = estimate(rated.join(hot, "movie_id", "left_anti").repartition(tasks, "movie_id"))
    return only_known(estimate(rated.join(hot, "movie_id", "left_semi")).unionByName(others), catalog)


def _weighted_median(value: Column, weight: Column) -> Column:
    """The value at rank ceil(n / 2) of a group given as (value, count) pairs.

    A group's pairs are its distinct star values (about a dozen), so sorting
    that list inside the aggregate is cheap.
    """
    pairs = F.array_sort(F.collect_list(F.struct(value.alias("v"), weight.alias("w"))))
    total = F.aggregate(pairs, F.lit(0).cast("long"), lambda acc, p: acc + p["w"])
    running = F.transform(pairs, lambda p, i: F.struct(
        p["v"].alias("v"),
        F.aggregate(F.slice(pairs, 1, i + 1), F.lit(0).cast("long"), lambda acc, q: acc + q["w"]).alias("c")))
    return F.filter(running, lambda p: p["c"] >= F.ceil(total / 2))[0]["v"]


def approx_median_by_genre(catalog: DataFrame, ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """genre_name, ratings, approx_median for genres with at least one rating.

    Ratings are counted per (movie, value) first, so the genre fan-out
    multiplies a few rows per movie, never rating rows; the median is then
    read off each genre's value histogram and is exact (rank ceil(n / 2)).
    """
    per_value = only_known(ratings.where(F.col("movie_id").isNotNull())
                           .groupBy("movie_id", "rating").agg(F.count("*").alias("w")), catalog)
    per_genre_value = (per_value.join(pairs, "movie_id")
                       .groupBy("genre_name", "rating").agg(F.sum("w").alias("w")))
    return (per_genre_value.groupBy("genre_name")
            .agg(F.sum("w").alias("ratings"), _weighted_median(F.col("rating"), F.col("w")).alias("approx_median")))


def approx_frequent_movies(ratings: DataFrame, support: float = 0.01) -> DataFrame:
    """movie_id, est_ratings for movies holding at least ``support`` of the rated rows.

    One pass over the feed: per-movie counts (partial aggregation emits at
    most one row per movie and task) are checkpointed, the total is summed
    from that reduced table, and the threshold filter reads it back.  The
    counts are exact, which is within any error budget.
    """
    per_movie = materialize(ratings.where(F.col("movie_id").isNotNull())
                            .groupBy("movie_id").agg(F.count("*").alias("est_ratings")), "movie-counts")
    total = per_movie.agg(F.sum("est_ratings")).first()[0] or 0
    return per_movie.where(F.col("est_ratings") >= F.lit(support * total))


def stratified_rating_sample(catalog: DataFrame, ratings: DataFrame, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """decade, user_id, movie_id, rating, rated_at: each rating kept with probability ``fraction``.

    The keep decision hashes the row's file name and position in that file (the
    scan's ``_metadata``) with the seed: exact repeats are decided
    independently, and a rerun over the same files keeps the same rows
    however the work is partitioned.  The cut happens in the scan's stage,
    so only the sampled rows meet the catalogue.
    """
    decades = parse_titles(catalog).where(F.col("decade").isNotNull()).select("movie_id", "decade")
    position = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    uniform = F.pmod(position, F.lit(1 << 30)) / F.lit(float(1 << 30))
    kept = ratings.where(F.col("movie_id").isNotNull() & (uniform < fraction))
    return (kept.join(decades, "movie_id")
            .select("decade", "user_id", "movie_id", "rating", "rated_at"))
