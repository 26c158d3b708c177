"""Changes to published tables: ratings batches and enrichment refreshes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.lookup import enrich_movies, response_cache_latest
from reelhouse.plans import load
from reelhouse.sources.published import BatchedTable, VersionedTable

FIELDS = schemas.ENRICHMENT_FIELDS


def append_ratings(spark: SparkSession, table_path: str, feed_rows: DataFrame, batch_id: str,
                   load_ts=None) -> int:
    """Append feed rows to a published ratings table as batch ``batch_id``.

    New rows are numbered from the table's greatest id + 1 in the published
    order; old rows are never rewritten and nothing is deduplicated against
    them.  A batch that was already committed adds nothing, and a batch
    stopped mid-write stays invisible, so the append is safe to rerun.
    """
    ts = load.load_time(load_ts)
    return BatchedTable(spark, table_path).append(
        batch_id, lambda first_id: load.build_ratings(feed_rows, ts, first_id))


def changed_movies(movies: DataFrame, catalog: DataFrame, lookup: DataFrame, load_ts=None) -> DataFrame:
    """The published movies whose six fields differ in ``lookup``, as they should read now.

    NULL equals NULL.  Such a movie takes the new values and ``updated_at =
    load_ts``; its other columns stay.  Movies that left the catalogue are not
    touched.
    """
    fresh = enrich_movies(catalog, lookup).select("movie_id", F.struct(*FIELDS).alias("fresh"))
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"fresh.{c}")) for c in FIELDS])
    new = {c: F.col(f"fresh.{c}") for c in FIELDS} | {"updated_at": load.ts_literal(load_ts)}
    return movies.join(fresh, "movie_id").where(differs).select(
        *[new.get(c, F.col(c)).alias(c) for c in schemas.MOVIES.fieldNames()])


def refresh_enrichment(spark: SparkSession, movies_path: str, catalog: DataFrame, lookup: DataFrame,
                       load_ts=None) -> bool:
    """Merge a newer lookup snapshot into the published movies table at ``movies_path``.

    Only changed movies are written, so a rerun with the same inputs writes
    nothing.  Returns whether any movie changed.
    """
    table = VersionedTable(spark, movies_path)
    return table.merge(changed_movies(table.read(), catalog, lookup, load_ts), ["movie_id"])


CACHE_SCHEMA = "req_title string, req_year int, body string, fetched_at timestamp, attempts bigint"


def merge_response_cache(spark: SparkSession, cache_path: str, snapshot: DataFrame) -> bool:
    """Upsert the newest usable response per request key from ``snapshot`` into the cache.

    A key keeps the newer of its cached hit and the snapshot's newest hit
    (greatest fetched_at, then greatest body); a miss or failure never
    replaces a hit.  attempts is the snapshot's count of rows for the key
    (the snapshot only grows), or the cached count for keys it does not
    hold.  Only changed keys are written, so merging the same snapshot again
    writes nothing.  Returns whether any key changed.
    """
    table = VersionedTable(spark, cache_path)
    fresh = response_cache_latest(snapshot)
    old = table.read(CACHE_SCHEMA).select(
        F.col("req_title").alias("old_title"), F.col("req_year").alias("old_year"),
        F.struct("fetched_at", "body").alias("old_hit"), F.col("attempts").alias("old_attempts"))
    key = (F.col("req_title") == F.col("old_title")) & F.col("req_year").eqNullSafe(F.col("old_year"))
    # greatest() skips the NULL of a key that is new to the cache.
    merged = fresh.join(old, key, "left").withColumn("hit", F.greatest(F.struct("fetched_at", "body"), "old_hit"))
    changed = merged.where(~F.col("hit").eqNullSafe(F.col("old_hit"))
                           | ~F.col("attempts").eqNullSafe(F.col("old_attempts")))
    return table.merge(changed.select("req_title", "req_year", "hit.body", "hit.fetched_at", "attempts"),
                       ["req_title", "req_year"])
