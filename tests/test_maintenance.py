"""Merges into stored tables: new versions only on change, hits never lost."""

from __future__ import annotations

import datetime as dt


from reelhouse.plans import load, maintenance
from reelhouse.sources.published import VersionedTable, write_counted

LOOKUP = "req_title string, req_year int, body string, http_status int, fetched_at timestamp"


def test_cache_merge_keeps_hits_and_is_idempotent(spark, tmp_path):
    cache = str(tmp_path / "cache")
    t0 = dt.datetime(2024, 11, 1)
    # Made-up snapshot: one key hit then missed, one key only failed.
    first = spark.createDataFrame([
        ("A", 1999, '{"Response":"True","Director":"X"}', 200, t0),
        ("A", 1999, '{"Response":"False"}', 200, t0 + dt.timedelta(days=1)),
        ("B", None, None, None, t0)], LOOKUP)
    assert maintenance.merge_response_cache(spark, cache, first)
    assert not maintenance.merge_response_cache(spark, cache, first)
    rows = [tuple(r) for r in VersionedTable(spark, cache).read().collect()]
    assert rows == [("A", 1999, '{"Response":"True","Director":"X"}', t0, 2)]
    # The snapshot grows: a newer hit for A and a first hit for B (NULL year).
    grown = first.unionByName(spark.createDataFrame([
        ("A", 1999, '{"Response":"True","Director":"Y"}', 200, t0 + dt.timedelta(days=5)),
        ("B", None, '{"Response":"True"}', 200, t0 + dt.timedelta(days=6))], LOOKUP))
    assert maintenance.merge_response_cache(spark, cache, grown)
    got = {(r.req_title, r.req_year): (r.body, r.attempts) for r in VersionedTable(spark, cache).read().collect()}
    assert got == {("A", 1999): ('{"Response":"True","Director":"Y"}', 3), ("B", None): ('{"Response":"True"}', 2)}


def test_enrichment_refresh_touches_only_changed_movies(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "A (1999)", "X"), (2, "B (2000)", "Y")],
                                    "movie_id long, title string, genres string")
    t0 = dt.datetime(2024, 11, 1)
    before = spark.createDataFrame([("A", 1999, '{"Response":"True","imdbRating":"7.0"}', 200, t0),
                                    ("B", 2000, '{"Response":"True","imdbRating":"6.0"}', 200, t0)], LOOKUP)
    ts1, ts2 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    movies = str(tmp_path / "movies")
    write_counted(load.build_movies(catalog, before, ts1), movies, "movies")
    later = before.unionByName(spark.createDataFrame(
        [("A", 1999, '{"Response":"True","imdbRating":"7.5"}', 200, t0 + dt.timedelta(days=40))], LOOKUP))
    assert maintenance.refresh_enrichment(spark, movies, catalog, later, ts2)
    assert not maintenance.refresh_enrichment(spark, movies, catalog, later, ts2)
    assert spark.read.parquet(f"{movies}.versions/*").count() == 1
    got = {r.movie_id: (r.imdb_rating, r.created_at, r.updated_at)
           for r in VersionedTable(spark, movies).read().collect()}
    naive1, naive2 = ts1.replace(tzinfo=None), ts2.replace(tzinfo=None)
    assert got == {1: (7.5, naive1, naive2), 2: (6.0, naive1, naive1)}
