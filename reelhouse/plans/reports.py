"""Reports over the four load tables.

Every report starts from ``movie_stats``: ratings reduced to one row per
rated movie (count, sum, extremes) before any join.  A group's mean is then
sum(sum) / sum(count), equal to the mean over individual ratings, and a
movie's fan-out to its genres multiplies movie rows, never rating rows.  This
is valid because movie ids and (movie, genre) pairs are unique, which the
load validates.  Top-k results rank on the unrounded mean with explicit
tie-breaks and round half up to two decimals only for output.  Top-1 per
group uses a max over a struct (partial aggregation) instead of a window, so
a large group never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import preview, round_half_up
from reelhouse.operators.joins import hot_keys, salted_join
from reelhouse.operators.ratings import only_known
from reelhouse.plans.load import ReportTables

# Values treated as "no director" by the director reports (compared exactly).
DIRECTOR_PLACEHOLDERS = ("", "N/A")


def stats_by_movie_id(t: ReportTables) -> DataFrame:
    """movie_id, rating_count, rating_sum, min_rating, max_rating, mean for every rated id, known or not."""
    return (t.ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
            .withColumn("mean", F.col("rating_sum") / F.col("rating_count")))


def movie_stats(t: ReportTables) -> DataFrame:
    """The statistics of rated movies that are in the catalogue."""
    return only_known(stats_by_movie_id(t), t.movie_ids())


def rated_movies(t: ReportTables, *movie_cols: str) -> DataFrame:
    """The same statistics with the named movie columns."""
    return stats_by_movie_id(t).join(t.movies.select("movie_id", *movie_cols), "movie_id")


def genre_names(t: ReportTables) -> DataFrame:
    """movie_id, genre_name: the given pairs, or the bridge joined to the (small) dimension."""
    if t.genre_names is not None:
        return t.genre_names.select("movie_id", "genre_name")
    return t.movie_genres.join(t.genres, "genre_id").select("movie_id", "genre_name")


def _mean(sum_col: str = "rating_sum", count_col: str = "rating_count"):
    return F.sum(sum_col) / F.sum(count_col)


def top_movie(t: ReportTables, min_ratings: int = 10, k: int = 1) -> DataFrame:
    """The k movies with the highest mean among those with >= min_ratings ratings."""
    best = (movie_stats(t).where(F.col("rating_count") >= min_ratings)
            .orderBy(F.desc("mean"), F.asc("movie_id")).limit(k))
    return (best.join(t.movies.select("movie_id", "title"), "movie_id")
            .orderBy(F.desc("mean"), F.asc("movie_id"))
            .select("title", round_half_up("mean").alias("average_rating"), "rating_count"))


def top_genres(t: ReportTables, min_ratings: int = 100, k: int = 5) -> DataFrame:
    """The k genres with the highest mean among those with >= min_ratings ratings."""
    per_genre = (movie_stats(t).join(genre_names(t), "movie_id")
                 .groupBy("genre_name")
                 .agg(_mean().alias("mean"), F.count_distinct("movie_id").alias("movie_count"),
                      F.sum("rating_count").alias("total_ratings")))
    return (per_genre.where(F.col("total_ratings") >= min_ratings)
            .orderBy(F.desc("mean"), F.asc("genre_name")).limit(k)
            .select("genre_name", round_half_up("mean").alias("average_rating"), "movie_count",
                    "total_ratings"))


def credited_directors(t: ReportTables) -> DataFrame:
    """movie_id, director for movies whose director is set and not a placeholder."""
    d = F.col("director")
    return t.movies.where(d.isNotNull() & ~d.isin(*DIRECTOR_PLACEHOLDERS)).select("movie_id", "director")


def top_director(t: ReportTables, k: int = 1) -> DataFrame:
    """The k director values credited on the most movies, rated or not."""
    return (credited_directors(t).groupBy("director").agg(F.count("*").alias("movie_count"))
            .orderBy(F.desc("movie_count"), F.asc("director")).limit(k))


def ratings_by_year(t: ReportTables) -> DataFrame:
    """Per release year: rounded mean over ratings, rated movies, ratings; newest first."""
    return (rated_movies(t, "release_year").where(F.col("release_year").isNotNull())
            .groupBy("release_year")
            .agg(round_half_up(_mean()).alias("average_rating"), F.count_distinct("movie_id").alias("movie_count"),
                 F.sum("rating_count").alias("total_ratings"))
            .orderBy(F.desc("release_year")))


def movie_genre_lists(t: ReportTables, movies: DataFrame, sep: str = ", ") -> DataFrame:
    """movie_id, genres for the given movies: sorted names joined by ``sep``."""
    pairs = movies.select("movie_id").join(genre_names(t), "movie_id")
    return (pairs.groupBy("movie_id")
            .agg(F.array_join(F.array_sort(F.collect_list("genre_name")), sep).alias("genres")))


def top_movies_with_genres(t: ReportTables, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """The k best movies with >= min_ratings ratings, with year, director and genre list."""
    best = (movie_stats(t).where(F.col("rating_count") >= min_ratings)
            .orderBy(F.desc("mean"), F.asc("movie_id")).limit(k))
    shown = best.join(t.movies.select("movie_id", "title", "release_year", "director"), "movie_id")
    lists = movie_genre_lists(t, best)
    return (shown.join(lists, "movie_id", "left")
            .orderBy(F.desc("mean"), F.asc("movie_id"))
            .select("title", "release_year", "director", round_half_up("mean").alias("average_rating"),
                    "rating_count", F.coalesce("genres", F.lit("N/A")).alias("genres")))


def ratings_by_decade(t: ReportTables) -> DataFrame:
    """Per decade: rated movies, rounded mean, extremes and ratings; newest first."""
    return (rated_movies(t, "decade").where(F.col("decade").isNotNull())
            .groupBy("decade")
            .agg(F.count_distinct("movie_id").alias("movie_count"),
                 round_half_up(_mean()).alias("avg_rating"),
                 round_half_up(F.min("min_rating")).alias("min_rating"),
                 round_half_up(F.max("max_rating")).alias("max_rating"),
                 F.sum("rating_count").alias("total_ratings"))
            .orderBy(F.desc("decade")))


def enriched_preview(t: ReportTables, n: int = 5, width: int = 50) -> DataFrame:
    """The n lowest-id movies with a non-NULL director, with a plot preview."""
    return (t.movies.where(F.col("director").isNotNull())
            .orderBy("movie_id").limit(n)
            .select("title", "release_year", "director", "imdb_rating",
                    preview("plot", width).alias("plot_preview")))


def top_movie_per_decade(t: ReportTables, min_ratings: int = 10) -> DataFrame:
    """Per decade, the movie with the highest mean among those with >= min_ratings ratings."""
    best = F.max(F.struct(F.col("mean"), (-F.col("movie_id")).alias("neg_id"), "movie_id", "title",
                          "rating_count"))
    return (rated_movies(t, "title", "decade")
            .where(F.col("decade").isNotNull() & (F.col("rating_count") >= min_ratings))
            .groupBy("decade").agg(best.alias("b"))
            .select("decade", F.col("b.movie_id").alias("movie_id"), F.col("b.title").alias("title"),
                    round_half_up("b.mean").alias("average_rating"), F.col("b.rating_count").alias("rating_count")))


def genre_year_ratings(t: ReportTables) -> DataFrame:
    """Per (genre, release year): ratings, rated movies and the unrounded mean."""
    return (rated_movies(t, "release_year").where(F.col("release_year").isNotNull())
            .join(genre_names(t), "movie_id")
            .groupBy("genre_name", "release_year")
            .agg(F.sum("rating_count").alias("ratings"), F.count_distinct("movie_id").alias("movies"),
                 _mean().alias("avg_rating")))


def director_rating_summary(t: ReportTables) -> DataFrame:
    """Per credited director: movies, rated movies, ratings and the mean over ratings."""
    return (credited_directors(t).join(stats_by_movie_id(t), "movie_id", "left")
            .groupBy("director")
            .agg(F.count("*").alias("movies"), F.count("rating_count").alias("rated_movies"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).alias("ratings"),
                 _mean().alias("avg_rating")))


def imdb_user_rating_gap(t: ReportTables, min_ratings: int = 20) -> DataFrame:
    """External rating against twice the users' mean, for well-rated enriched movies."""
    return (rated_movies(t, "imdb_rating")
            .where(F.col("imdb_rating").isNotNull() & (F.col("rating_count") >= min_ratings))
            .select("movie_id", "imdb_rating", F.col("mean").alias("avg_rating"), "rating_count",
                    (F.col("imdb_rating") - 2 * F.col("mean")).alias("gap")))


def decade_genre_share(t: ReportTables) -> DataFrame:
    """Per (decade, genre): ratings of the decade's movies listing it and their share."""
    by_movie = rated_movies(t, "decade").where(F.col("decade").isNotNull())
    totals = by_movie.groupBy("decade").agg(F.sum("rating_count").alias("decade_ratings"))
    per_pair = (by_movie.join(genre_names(t), "movie_id")
                .groupBy("decade", "genre_name").agg(F.sum("rating_count").alias("ratings")))
    return (per_pair.join(totals, "decade")
            .select("decade", "genre_name", "ratings",
                    (F.col("ratings") / F.col("decade_ratings")).alias("share")))


def user_genre_affinity(t: ReportTables) -> DataFrame:
    """Per (user, genre): ratings, mean, and lift over the user's overall mean.

    Ratings are reduced per (user, movie), then meet the catalogue once, with
    hot movies salted over many tasks (see ``operators.joins``).  Each pair
    counts for all genres of its movie and for a NULL genre, which stands for
    the user as a whole.
    """
    rated = t.ratings.where(F.col("movie_id").isNotNull())
    per_pair = rated.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    listed = genre_names(t).groupBy("movie_id").agg(F.collect_list("genre_name").alias("names"))
    whole = F.array(F.lit(None).cast("string"))
    genres = t.movie_ids().join(listed, "movie_id", "left").select(
        "movie_id", F.concat(whole, F.coalesce("names", F.array().cast("array<string>"))).alias("names"))
    per_genre = (salted_join(per_pair, genres, "movie_id", F.col("user_id"), hot=hot_keys(rated, "movie_id"))
                 .select("user_id", "n", "s", F.explode("names").alias("genre_name"))
                 .groupBy("user_id", "genre_name")
                 .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")))
    # A user has one row per genre here, however many ratings.
    user_mean = F.max(F.when(F.col("genre_name").isNull(), F.col("avg_rating"))).over(Window.partitionBy("user_id"))
    return (per_genre.withColumn("lift", F.col("avg_rating") - user_mean)
            .where(F.col("genre_name").isNotNull())
            .select("user_id", "genre_name", "ratings", "avg_rating", "lift"))
