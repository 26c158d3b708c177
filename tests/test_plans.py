"""Physical plans: no Python stages in the reports, pruned and filtered scans,
ratings aggregated before any join, and no single-task step over ratings."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reelhouse.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow",
                "MapInArrow")

REPORTS = ["top_movie", "top_genres", "top_director", "ratings_by_year", "top_movies_with_genres",
           "ratings_by_decade", "enriched_preview", "movie_rating_stats", "genre_year_ratings",
           "user_genre_affinity", "decade_genre_share", "top_movie_per_decade", "director_rating_summary"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["top_movie", "ratings_by_year", "top_genres"])
def test_ratings_scan_is_pruned_and_filtered(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "user_ratings.parquet" in block and "Scan parquet" in block]
    assert scans
    for block in scans:
        schema = re.search(r"ReadSchema: (struct<[^>]*>)", block).group(1)
        assert "rated_at" not in schema and "user_id" not in schema, schema
        assert "IsNotNull(movie_id)" in block


def ancestors(plan: str, needle: str) -> list[str]:
    """Operator names from the scan matching ``needle`` up to the root of a simple plan."""
    lines = [line for line in plan.splitlines() if line.strip()]
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and needle in line)
    depth = len(lines[at]) - len(lines[at].lstrip(" :+-"))
    chain = []
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            chain.append(line.strip(" :+-").split("(")[0].split(" ")[0])
            depth = indent
    return chain


@pytest.mark.parametrize("name", ["top_movie", "top_genres", "ratings_by_decade", "user_genre_affinity",
                                  "orphan_ratings_report", "approx_median_by_genre"])
def test_ratings_are_aggregated_before_any_join(spark, sf001, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, sf001).explain("simple")
    chain = ancestors(out.getvalue(), "user_ratings.parquet")
    first_join = next(i for i, op in enumerate(chain) if "Join" in op)
    assert any("Aggregate" in op for op in chain[:first_join]), chain


def test_no_single_partition_exchange_over_ratings(spark, sf001):
    for name in ["movie_rating_stats", "user_genre_affinity", "latest_rating_per_user_movie",
                 "ratings_by_month", "user_activity_summary"]:
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in plan, name


@pytest.mark.parametrize("name", ["top_movies_with_genres", "director_rating_summary", "imdb_user_rating_gap"])
def test_movies_are_enriched_once(spark, sf001, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, sf001).explain("simple")
    scans = [line for line in out.getvalue().splitlines() if "FileScan" in line and "lookup_responses" in line]
    assert len(scans) == 1
