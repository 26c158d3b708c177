"""The load: published tables, validation, publishing and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import etl, expected_sql as X, maintenance
from reelhouse.plans.report_runner import run_reports
from reelhouse.sources import published
from reelhouse.sources.tables import Inputs
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

LOAD_TS = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def loaded(spark, sf01, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("load"))
    return root, etl.run_load_from_folder(spark, sf01, root, LOAD_TS)


def test_published_tables_match_statements(spark, sf01, loaded):
    _, result = loaded
    con = duck(sf01)
    ts = "2025-02-01 00:00:00+00"
    cases = {
        "movies": X.load_movies_table_sql(ts),
        "genres": X.LOAD_GENRES_TABLE_SQL,
        "movie_genres": X.LOAD_MOVIE_GENRES_TABLE_SQL,
        "ratings": X.load_ratings_table_sql(ts),
    }
    for name, sql in cases.items():
        got = published.read_run_table(spark, result.run_folder, name)
        assert_same(rows_of_spark(got), rows_of_duck(con, sql), False, name)


def test_counts_come_from_the_run(spark, sf01, loaded):
    _, result = loaded
    con = duck(sf01)
    assert_same(rows_of_spark(result.counts_frame(spark)), rows_of_duck(con, X.MOVIE_ETL_FULL_REFRESH_SQL))
    assert_same(rows_of_spark(result.stage_counts_frame(spark)), rows_of_duck(con, X.ROW_COUNTS_SQL))


def test_latest_run_is_the_published_one(spark, loaded):
    root, result = loaded
    assert published.latest_run(spark, root) == result.run_folder


def test_rejected_load_publishes_nothing(spark, sf001, loaded, tmp_path):
    root, result = loaded
    # Made-up bad input: a catalogue row without a title.
    catalog = spark.read.parquet(os.path.join(sf001, "catalog_movies.parquet"))
    bad = catalog.unionByName(spark.createDataFrame([(10**12, None, "Drama")], catalog.schema))
    inputs = Inputs(bad, spark.read.parquet(os.path.join(sf001, "user_ratings.parquet")), None)
    with pytest.raises(etl.LoadRejected) as err:
        etl.run_load(spark, inputs, root, LOAD_TS)
    assert any(v.get("column_name") == "title" for v in err.value.violations)
    assert published.latest_run(spark, root) == result.run_folder


def test_repeated_movie_id_is_rejected(spark, sf001, tmp_path):
    catalog = spark.read.parquet(os.path.join(sf001, "catalog_movies.parquet"))
    # Made-up bad input: one movie listed twice.
    bad = catalog.unionByName(catalog.limit(1))
    inputs = Inputs(bad, spark.read.parquet(os.path.join(sf001, "user_ratings.parquet")), None)
    with pytest.raises(etl.LoadRejected) as err:
        etl.run_load(spark, inputs, str(tmp_path), LOAD_TS)
    assert any(v.get("key_columns") == "movie_id" for v in err.value.violations)
    assert published.latest_run(spark, str(tmp_path)) is None


def test_two_loads_with_one_load_time_publish_equal_tables(spark, sf001, tmp_path):
    a = etl.run_load_from_folder(spark, sf001, str(tmp_path / "a"), LOAD_TS)
    b = etl.run_load_from_folder(spark, sf001, str(tmp_path / "b"), LOAD_TS)
    for name in etl.TABLE_ORDER:
        left = published.read_run_table(spark, a.run_folder, name)
        right = published.read_run_table(spark, b.run_folder, name)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_unpublished_run_is_refused(spark, tmp_path):
    with pytest.raises(published.RunNotPublished):
        run_reports(spark, str(tmp_path / "never"), str(tmp_path / "out"))


def test_report_runner_writes_each_report(spark, loaded, tmp_path):
    _, result = loaded
    counts = {r.report_name: r.row_count for r in run_reports(spark, result.run_folder, str(tmp_path)).collect()}
    assert counts["top_movie"] == 1 and counts["top_genres"] == 5 and counts["enriched_preview"] == 5
    for name, n in counts.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == n


def test_append_continues_ids_and_is_rerunnable(spark, sf001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf001, "user_ratings.parquet"))
    table = str(tmp_path / "ratings")
    cutoff = 1_700_000_000
    old = maintenance.append_ratings(spark, table, feed.where(F.col("rated_at") <= cutoff), "initial", LOAD_TS)
    new_rows = feed.where(F.col("rated_at") > cutoff)
    later = LOAD_TS + dt.timedelta(days=1)
    added = maintenance.append_ratings(spark, table, new_rows, "b1", later)
    again = maintenance.append_ratings(spark, table, new_rows, "b1", later)
    result = published.BatchedTable(spark, table).read()
    assert again == 0 and added == new_rows.count()
    assert result.count() == old + added
    ids = [r.rating_id for r in result.orderBy("rating_id").collect()]
    assert ids == list(range(1, old + added + 1))
    first_new = result.where(F.col("created_at") == F.lit(later)).agg(F.min("rating_id")).first()[0]
    assert first_new == old + 1
