"""Rating aggregates.

Every aggregate that is joined to the catalogue is reduced first: ratings are
grouped by movie (or by user and movie) with partial aggregation before the
shuffle, so the hot movie and the power users collapse to a few rows per task
before any join, and joins then see one row per movie instead of one per
rating.  A group's mean is always sum / count over ratings, never a mean of
means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize

ROWS_PER_TASK = 1_000_000


def tasks_for(ratings: DataFrame) -> int:
    """The number of tasks for grouping ``ratings`` by keys that hardly repeat.

    Grouped where they are read, such rows don't get fewer, and a task holds
    one group for nearly every row of its file split.  Dealt out by their keys
    first, over this many tasks, each holds about ``ROWS_PER_TASK``.
    """
    return max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // ROWS_PER_TASK))


def known_movies(catalog: DataFrame) -> DataFrame:
    """The catalogue's movie ids (unique: the catalogue promises it and the load checks it)."""
    return catalog.select("movie_id")


def only_known(df: DataFrame, catalog: DataFrame, key: str = "movie_id") -> DataFrame:
    """Rows of a (usually aggregated) frame whose ``key`` is a catalogue movie.

    This is an inner join on the unique catalogue ids rather than a
    semi-join: Catalyst pushes a semi-join below the aggregate that produced
    ``df``, so raw ratings would meet (and, for a catalogue too big to
    broadcast, be shuffled to) the catalogue; the inner join stays above the
    aggregate and joins one row per movie.
    """
    return df.join(catalog.select(F.col("movie_id").alias(key)), key)


def only_unknown(df: DataFrame, catalog: DataFrame, key: str = "movie_id") -> DataFrame:
    """Rows whose ``key`` is not a catalogue movie, kept above the aggregate (see ``only_known``)."""
    known = catalog.select(F.col("movie_id").alias(key), F.lit(True).alias("_known"))
    return df.join(known, key, "left").where(F.col("_known").isNull()).drop("_known")


def movie_aggregates(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """movie_id, rating_count, rating_sum, min_rating, max_rating for rated catalogue movies."""
    per_movie = (ratings.where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id")
                 .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"),
                      F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))
    return only_known(per_movie, catalog)


def movie_rating_stats(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated catalogue movie: count, sum, mean, extremes and distinct raters.

    Ratings are first reduced per (movie, user); the per-movie step then sees
    one row per rater, and its partial aggregation absorbs the hot movie.
    """
    per_pair = (ratings.where(F.col("movie_id").isNotNull())
                .groupBy("movie_id", "user_id")
                .agg(F.count("*").alias("n"), F.sum("rating").alias("s"),
                     F.min("rating").alias("lo"), F.max("rating").alias("hi")))
    per_movie = (per_pair.groupBy("movie_id")
                 .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("rating_sum"),
                      F.min("lo").alias("min_rating"), F.max("hi").alias("max_rating"),
                      F.count("*").alias("distinct_users")))
    return (only_known(per_movie, catalog)
            .select("movie_id", "rating_count", "rating_sum",
                    (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
                    "min_rating", "max_rating", "distinct_users"))


def latest_rating_per_user_movie(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, rated_at, versions: the newest rating per pair.

    Newest is the greatest rated_at, ties to the greatest rating, whatever the
    arrival order.  Ratings are first reduced per (user, movie, time) to the
    greatest value, so the times of a pair are distinct and ``max_by`` picks
    exactly; both steps are hash aggregations sharing one shuffle on (user,
    movie).
    """
    per_time = (ratings.where(F.col("movie_id").isNotNull())
                .groupBy("user_id", "movie_id", "rated_at")
                .agg(F.max("rating").alias("rating"), F.count("*").alias("n")))
    return (per_time.groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at"),
                 F.sum("n").alias("versions")))


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """Distinct feed rows that occur more than once, with their number of copies."""
    return (ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def orphan_ratings_report(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per non-NULL movie_id absent from the catalogue: rows, users, first and last time."""
    per_movie = (ratings.where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id")
                 .agg(F.count("*").alias("ratings"), F.count_distinct("user_id").alias("users"),
                      F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at")))
    return only_unknown(per_movie, catalog)


def unrated_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, title of catalogue movies no feed row names."""
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return catalog.select("movie_id", "title").join(rated, "movie_id", "left_anti")


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean, first and last time and active UTC days."""
    tasks = tasks_for(ratings)
    movies = ratings.repartition(tasks, "user_id", "movie_id").groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    days = ratings.select("user_id", F.floor(F.col("rated_at") / 86400).alias("day"))
    days = days.repartition(tasks, "user_id", "day").distinct()
    return (movies.unionByName(days, allowMissingColumns=True).groupBy("user_id")
            .agg(F.sum("n").alias("ratings"), F.count("movie_id").alias("movies"),
                 (F.sum("stars") / F.sum("rated")).alias("avg_rating"),
                 F.timestamp_seconds(F.min("first_at")).alias("first_rated"),
                 F.timestamp_seconds(F.max("last_at")).alias("last_rated"),
                 F.count("day").alias("active_days")))


def movie_rating_histogram(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie and star value: rows with that value and their share."""
    per_value = only_known(ratings.where(F.col("movie_id").isNotNull())
                           .groupBy("movie_id", "rating").agg(F.count("*").alias("ratings")), catalog)
    totals = per_value.groupBy("movie_id").agg(F.sum("ratings").alias("_total"))
    return (per_value.join(totals, "movie_id")
            .select("movie_id", "rating", "ratings", (F.col("ratings") / F.col("_total")).alias("share")))


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """Per distinct star value over the whole feed: rows, share and whether it is whole.

    The per-value counts are written once to the checkpoint folder; the total
    is summed from them, so the feed is read once and no window spans all
    values.
    """
    per_value = materialize(ratings.groupBy("rating").agg(F.count("*").alias("ratings")), "rating-values")
    total = per_value.agg(F.sum("ratings")).first()[0] or 0
    return per_value.select("rating", "ratings", (F.col("ratings") / F.lit(float(total or 1))).alias("share"),
                            (F.col("rating") == F.floor("rating")).alias("whole_star"))


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of the event: rows, distinct users, mean rating."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")), "month")
    per_user = (ratings.select(month.alias("month"), "user_id", "rating").repartition(tasks_for(ratings), "month", "user_id")
                .groupBy("month", "user_id")
                .agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars")))
    return (per_user.groupBy("month")
            .agg(F.sum("n").alias("ratings"), F.count("user_id").alias("users"),
                 (F.sum("stars") / F.sum("rated")).alias("avg_rating")))


# The feed allowed whole stars only before this day (UTC); later ratings use half steps.
HALF_STARS_FROM = "2003-02-18"


def rating_scale_check(ratings: DataFrame) -> DataFrame:
    """Per UTC year of the event: ratings that break the star scale.

    half_stars_early counts non-whole ratings before half stars existed;
    out_of_range counts values outside 0.5 to 5.0 (0.0 included); off_grid
    counts values that are not a multiple of 0.5.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    whole = F.col("rating") == F.floor("rating")
    return (ratings.groupBy(F.year(day).alias("year"))
            .agg(F.count("*").alias("ratings"),
                 F.count_if((day < F.lit(HALF_STARS_FROM).cast("date")) & ~whole).alias("half_stars_early"),
                 F.count_if((F.col("rating") < 0.5) | (F.col("rating") > 5.0)).alias("out_of_range"),
                 F.count_if(F.col("rating") * 2 != F.floor(F.col("rating") * 2)).alias("off_grid")))


def rerating_changes(ratings: DataFrame) -> DataFrame:
    """Per (user, movie) rated with more than one distinct value: first, latest and the change.

    First is the earliest event (ties to the lowest value), latest the newest
    (ties to the highest), whatever the arrival order; as in
    ``latest_rating_per_user_movie``, values are first reduced per time.
    """
    per_time = (ratings.where(F.col("movie_id").isNotNull())
                .groupBy("user_id", "movie_id", "rated_at")
                .agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"), F.count("*").alias("n")))
    per_pair = (per_time.groupBy("user_id", "movie_id")
                .agg(F.sum("n").alias("versions"),
                     F.min("lo").alias("_lowest"), F.max("hi").alias("_highest"),
                     F.min_by("lo", "rated_at").alias("first_rating"), F.min("rated_at").alias("first_rated_at"),
                     F.max_by("hi", "rated_at").alias("latest_rating"), F.max("rated_at").alias("latest_rated_at")))
    return (per_pair.where(F.col("_lowest") < F.col("_highest"))
            .select("user_id", "movie_id", "versions", "first_rating", "latest_rating",
                    (F.col("latest_rating") - F.col("first_rating")).alias("change"),
                    "first_rated_at", "latest_rated_at"))
