"""Metadata lookups: request keys, response outcomes, the newest hit per key
and the enrichment of catalogue movies.

A request key is (req_title, req_year): the clean title and the release year
of a movie, with a NULL year a value of its own.  Keys are matched exactly
(case and whitespace matter) with NULL years equal.  Every per-key step is a
grouped aggregation with partial aggregation before its shuffle, so a key that
was requested very often (the most popular movie) does not pile up in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import responses as R
from reelhouse.functions.titles import second_titles
from reelhouse.operators.catalog import parse_titles

KEY = ("req_title", "req_year")

# A window over a whole result; used only on the four-row outcome table.
def _ALL_ROWS():
    return Window.partitionBy()



def key_match(left: DataFrame, right: DataFrame, left_cols=("clean_title", "release_year"),
              right_cols=KEY) -> Column:
    """Exact key equality with NULL years equal (still a hashable equi-join)."""
    lt, ly = left_cols
    rt, ry = right_cols
    return (left[lt] == right[rt]) & left[ly].eqNullSafe(right[ry])


def lookup_requests(catalog: DataFrame, limit: int | None = 50) -> DataFrame:
    """req_title, req_year, req_type: one request per distinct key of the chosen movies.

    The chosen movies are the ``limit`` lowest movie ids (all when None).
    """
    movies = catalog.select("movie_id", "title")
    if limit is not None:
        movies = movies.orderBy("movie_id").limit(limit)
    return (parse_titles(movies)
            .select(F.col("clean_title").alias("req_title"), F.col("release_year").alias("req_year"))
            .distinct()
            .withColumn("req_type", F.lit("movie")))


def classify_responses(lookup: DataFrame) -> DataFrame:
    """The snapshot with an ``outcome`` column: failed, not_json, hit or miss."""
    payload = R.parse_outcome_fields("body")
    return lookup.withColumn("outcome", R.outcome(F.col("body"), payload))


def parse_responses(lookup: DataFrame) -> DataFrame:
    """One row per stored hit with the six typed enrichment fields."""
    payload = R.parse_payload("body")
    hits = lookup.withColumn("_p", payload).where(R.is_hit(F.col("body"), F.col("_p")))
    return hits.select("req_title", "req_year", "fetched_at", *R.enrichment_columns(F.col("_p")))


def key_summary(lookup: DataFrame) -> DataFrame:
    """Per request key: attempts, last attempt, whether any hit exists and the newest hit.

    The newest hit has the greatest fetched_at, ties to the greatest body in
    binary order; a later miss or failure never replaces it.  Bodies are
    parsed only for their Response member here; the full payload is parsed
    once per key, for the newest hit only.
    """
    payload = R.parse_outcome_fields("body")
    hit = R.is_hit(F.col("body"), payload)
    return (lookup.groupBy(*KEY)
            .agg(F.count("*").alias("attempts"),
                 F.max("fetched_at").alias("last_attempt"),
                 F.max(hit.cast("int")).alias("_any_hit"),
                 F.max(F.when(hit, F.struct("fetched_at", "body"))).alias("_latest"))
            .select(*KEY, "attempts", "last_attempt",
                    (F.col("_any_hit") == 1).alias("has_hit"),
                    F.col("_latest.body").alias("hit_body"),
                    F.col("_latest.fetched_at").alias("hit_fetched_at")))


def response_cache_latest(lookup: DataFrame) -> DataFrame:
    """req_title, req_year, body, fetched_at, attempts: the newest hit per key."""
    return (key_summary(lookup).where("has_hit")
            .select(*KEY, F.col("hit_body").alias("body"), F.col("hit_fetched_at").alias("fetched_at"),
                    "attempts"))


def enrichment_by_key(cache: DataFrame) -> DataFrame:
    """req_title, req_year and the six fields parsed from each cached hit body."""
    payload = R.parse_payload("body")
    return cache.select(*KEY, *R.enrichment_columns(payload))


def enrich_movies(catalog: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """movie_id plus the six fields from the newest hit for each movie's key.

    Every catalogue movie is kept; movies without a hit (or with no lookup
    configured) get six NULLs.  Keys are unique on the cache side, so the
    left join never multiplies rows.
    """
    return attach_enrichment(parse_titles(catalog), lookup).select("movie_id", *[c for c, _ in _FIELD_TYPES])


def attach_enrichment(titled: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Parsed catalogue rows plus the six fields, each row once."""
    if lookup is None:
        return titled.select("*", *[F.lit(None).cast(t).alias(c) for c, t in _FIELD_TYPES])
    fields = enrichment_by_key(response_cache_latest(lookup))
    joined = titled.join(fields, key_match(titled, fields), "left")
    return joined.select(*[titled[c] for c in titled.columns], *[fields[c] for c, _ in _FIELD_TYPES])


_FIELD_TYPES = (("imdb_id", "string"), ("director", "string"), ("plot", "string"),
                ("box_office", "string"), ("runtime", "string"), ("imdb_rating", "double"))


def lookup_resume_pending(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keys of catalogue movies that have no hit yet, with attempts so far."""
    keys = lookup_requests(catalog, limit=None).drop("req_type")
    summary = key_summary(lookup).select(
        F.col("req_title").alias("_t"), F.col("req_year").alias("_y"), "attempts", "last_attempt", "has_hit")
    joined = keys.join(summary, key_match(keys, summary, KEY, ("_t", "_y")), "left")
    return (joined.where(~F.coalesce(F.col("has_hit"), F.lit(False)))
            .select("req_title", "req_year",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    "last_attempt"))


def lookup_second_titles(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """req_title, req_year, second_title: other titles to ask for where the lookup has found nothing yet."""
    pending = lookup_resume_pending(catalog, lookup)
    titles = pending.select(*KEY, F.explode(F.array_distinct(second_titles(F.col("req_title")))).alias("second_title"))
    return titles.where("second_title <> '' AND second_title <> req_title")


def lookup_outcome_report(lookup: DataFrame) -> DataFrame:
    """outcome, responses, request_keys, share: all four outcomes always present."""
    classified = classify_responses(lookup)
    per_outcome = (classified.groupBy("outcome")
                   .agg(F.count("*").alias("responses"),
                        F.count_distinct(F.struct(*KEY)).alias("request_keys")))
    spark = lookup.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in R.OUTCOMES], "outcome string")
    full = outcomes.join(per_outcome, "outcome", "left").select(
        "outcome",
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        F.coalesce("request_keys", F.lit(0)).cast("long").alias("request_keys"))
    total = F.sum("responses").over(_ALL_ROWS())
    return full.withColumn("share", F.when(total > 0, F.col("responses") / total).otherwise(F.lit(0.0)))


def enrichment_coverage_by_decade(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """decade, movies, requested, hits, rated, hit_rate per release decade."""
    titled = parse_titles(catalog)
    per_key = key_summary(lookup).select(
        *KEY, "has_hit", R.parse_decimal(R.parse_payload("hit_body")["imdbRating"]).alias("imdb_rating"))
    joined = titled.join(per_key, key_match(titled, per_key), "left")
    requested = per_key["req_title"].isNotNull()
    return (joined.groupBy(titled["decade"])
            .agg(F.count("*").alias("movies"),
                 F.count_if(requested).alias("requested"),
                 F.count_if(F.coalesce(per_key["has_hit"], F.lit(False))).alias("hits"),
                 F.count_if(per_key["imdb_rating"].isNotNull()).alias("rated"))
            .withColumn("hit_rate", F.col("hits") / F.col("movies")))
