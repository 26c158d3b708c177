"""Genre normalization: tokens, the genre dimension, the bridge and lists.

A catalogue row carries its genres as one pipe-separated string.  Tokens are
split on every pipe and stripped of Unicode whitespace; the comparison of
names is binary (case matters), the empty token is the genre '' and
'(unlisted)' is a genre like any other.  All per-movie work happens inside
the catalogue row, so nothing is shuffled until names are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import strip_ws
from reelhouse.operators.quantiles import values_at_ranks

PIPE = r"\|"


def raw_genre_tokens(catalog: DataFrame) -> DataFrame:
    """movie_id, position (from 1), raw_token: the pieces before stripping."""
    return (catalog.where(F.col("genres").isNotNull())
            .select("movie_id", F.posexplode(F.split("genres", PIPE, -1)).alias("pos", "raw_token"))
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_token"))


def explode_genres(catalog: DataFrame) -> DataFrame:
    """movie_id, position, genre_name: one stripped genre name per piece."""
    return raw_genre_tokens(catalog).select("movie_id", "position",
                                            strip_ws("raw_token").alias("genre_name"))


def genre_pairs(catalog: DataFrame) -> DataFrame:
    """movie_id, genre_name: the movie-genre pairs before ids are assigned."""
    return explode_genres(catalog).select("movie_id", "genre_name")


def genre_dimension(pairs: DataFrame) -> DataFrame:
    """genre_id, genre_name: distinct names numbered 1..N in binary order.

    The distinct set is the genre vocabulary, a few hundred names even for a
    very large catalogue, so numbering it in one ordered window is cheap; the
    distinct itself runs with partial aggregation before its shuffle.
    """
    names = pairs.select("genre_name").distinct()
    return names.select(F.row_number().over(Window.orderBy("genre_name")).cast("long").alias("genre_id"),
                        "genre_name")


def genre_bridge(pairs: DataFrame, genres: DataFrame) -> DataFrame:
    """movie_id, genre_id: each pair's name swapped for its dimension id."""
    return pairs.join(genres, "genre_name", "inner").select("movie_id", "genre_id")


def movie_genre_list(pairs: DataFrame, sep: str = ", ") -> DataFrame:
    """movie_id, genres, genre_count: sorted names joined by ``sep`` per movie.

    Sorting is ascending binary, so capitals come first and '' leads.
    """
    return (pairs.groupBy("movie_id")
            .agg(F.array_join(F.array_sort(F.collect_list("genre_name")), sep).alias("genres"),
                 F.count("*").alias("genre_count")))


def catalog_genre_list(catalog: DataFrame, sep: str = ", ") -> DataFrame:
    """movie_id, genres: the sorted list computed inside each catalogue row (no shuffle)."""
    names = F.transform(F.split("genres", PIPE, -1), lambda t: strip_ws(t))
    return (catalog.where(F.col("genres").isNotNull())
            .select("movie_id", F.array_join(F.array_sort(names), sep).alias("genres")))


def genre_token_anomalies(catalog: DataFrame) -> DataFrame:
    """Raw tokens that need cleaning: 'empty', 'padded' or 'case_variant'.

    A case variant is a stripped name that shares its lower-cased form with
    another name and is not the main spelling of that form: the spelling with
    the most pieces, ties to the smallest in binary order.
    """
    tokens = (raw_genre_tokens(catalog)
              .groupBy("raw_token").agg(F.count("*").alias("occurrences"))
              .withColumn("genre_name", strip_ws("raw_token")))
    spellings = (tokens.groupBy("genre_name").agg(F.sum("occurrences").alias("pieces"))
                 .withColumn("folded", F.lower("genre_name")))
    by_fold = Window.partitionBy("folded")
    ranked = spellings.select(
        "genre_name",
        F.count("*").over(by_fold).alias("spellings"),
        F.row_number().over(by_fold.orderBy(F.desc("pieces"), F.asc("genre_name"))).alias("rank"))
    variants = ranked.where((F.col("spellings") > 1) & (F.col("rank") > 1)).select(
        "genre_name", F.lit(True).alias("is_variant"))
    issue = (F.when(F.col("genre_name") == "", "empty")
             .when(F.col("raw_token") != F.col("genre_name"), "padded")
             .when(F.col("is_variant"), "case_variant"))
    return (tokens.join(variants, "genre_name", "left")
            .select("raw_token", "genre_name", issue.alias("issue"), "occurrences")
            .where(F.col("issue").isNotNull()))


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """genre_a < genre_b, movies: how many movies list both names.

    Pairs are formed inside each catalogue row from its own distinct, sorted
    names, so the only shuffle is the final count per pair.
    """
    names = F.array_sort(F.array_distinct(F.transform(F.split("genres", PIPE, -1), lambda t: strip_ws(t))))
    pairs = F.flatten(F.transform(
        names, lambda a, i: F.transform(F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
                                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (catalog.where(F.col("genres").isNotNull())
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count("*").alias("movies")))


def box_office_by_genre(pairs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per genre: movies, and sum and median of their known box office and mean of their known runtimes.

    A box office reads '$1,234,567', a runtime '97 min'; anything else is
    unknown and counts nowhere.
    """
    earned = F.regexp_replace(F.regexp_extract(strip_ws("box_office"), r"^\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z", 1), ",", "")
    minutes = F.regexp_extract(strip_ws("runtime"), r"^([0-9]+) min\z", 1)
    facts = enriched.select("movie_id", earned.try_cast("long").alias("earned"), minutes.try_cast("long").alias("minutes"))
    rows = pairs.join(facts, "movie_id", "left")
    middle = values_at_ranks(rows.where("earned IS NOT NULL").select("genre_name", "earned"), ["genre_name"], "earned", {
        "lower": lambda n: F.floor((n + 1) / 2), "upper": lambda n: F.floor(n / 2) + 1})
    totals = rows.groupBy("genre_name").agg(
        F.count("*").alias("movies"), F.count("earned").alias("with_box_office"), F.sum("earned").alias("total_box_office"),
        F.avg("minutes").alias("avg_runtime"))
    return totals.join(middle, "genre_name", "left").select(
        "genre_name", "movies", "with_box_office", "total_box_office",
        ((F.col("lower") + F.col("upper")) / 2).alias("median_box_office"), "avg_runtime")
