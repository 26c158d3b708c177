"""Groups that hardly repeat are dealt over tasks in proportion to the ratings before they are built."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import activity, approx, history
from reelhouse.operators import ratings as RT

FEED = "user_id long, movie_id long, rating double, rated_at long"


@pytest.fixture()
def feed(spark):
    # Made-up feed of forty ratings.
    return spark.createDataFrame([(n % 7, n % 5, 4.0, n * 90_000) for n in range(40)], FEED)


def dealt_over(df, tasks: int) -> bool:
    return f", {tasks}), REPARTITION_BY_NUM" in df._jdf.queryExecution().toString()


def test_user_activity_is_dealt_out_first(feed, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 2)
    summary = RT.user_activity_summary(feed)
    assert dealt_over(summary, 20)
    assert {r.user_id: (r.ratings, r.movies) for r in summary.collect()} == {
        u: (6 if u < 5 else 5, 5) for u in range(7)}


def test_monthly_users_are_dealt_out_first(feed, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 2)
    months = RT.ratings_by_month(feed)
    assert dealt_over(months, 20)
    assert [(str(r.month), r.ratings, r.users) for r in months.orderBy("month").collect()] == [
        ("1970-01-01", 30, 7), ("1970-02-01", 10, 7)]


def test_movies_are_brought_together_before_their_raters_are_estimated(spark, feed, monkeypatch):
    monkeypatch.setattr(approx, "MOVIES_PER_TASK", 1)
    catalog = spark.createDataFrame([(n, f"M{n}", None) for n in range(9)], "movie_id long, title string, genres string")
    raters = approx.approx_distinct_raters(catalog, feed)
    assert dealt_over(raters, 9)
    assert {tuple(r) for r in raters.collect()} == {(n, 8, 7) for n in range(5)}


def test_weekly_raters_are_dealt_out_first(spark, feed, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 2)
    catalog = spark.createDataFrame([(n, f"M{n}", None) for n in range(9)], "movie_id long, title string, genres string")
    charts = activity.weekly_movie_charts(catalog, feed.where("rated_at < 300000"), k=1)
    assert dealt_over(charts, 4)
    assert [(str(r.week_start), r.movie_id, r.users) for r in charts.collect()] == [("1969-12-29", 0, 1)]


def test_sittings_are_dealt_out_first(feed, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 2)
    sittings = activity.rating_sessions(feed, gap=90_000 * 7)
    assert dealt_over(sittings, 20)
    # Each user rates every 7 * 90,000 seconds, across the edges of ranges.
    assert {(r.user_id, r.ratings, r.movies) for r in sittings.collect()} == {(u, 6 if u < 5 else 5, 5) for u in range(7)}


def test_moments_are_dealt_out_first(feed, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 2)
    # Made-up change of mind about all movies, halfway.
    changed = feed.withColumn("rating", F.when(F.col("rated_at") < 20 * 90_000, 1.0).otherwise(5.0))
    changes = history.movie_reputation_changes(changed, min_side=2)
    assert dealt_over(changes, 20)
    assert {(r.movie_id, r.ratings_before, r.ratings_since, r.avg_before, r.avg_since) for r in changes.collect()} == {
        (m, 4, 4, 1.0, 5.0) for m in range(5)}
