"""Approximate aggregates and the sample stay within their stated error."""

from __future__ import annotations

import math

import pytest

from reelhouse.plans import expected_sql as X
from reelhouse.plans import jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_raters_within_error(spark, folder):
    got = {r.movie_id: (r.ratings, r.approx_users) for r in jobs.approx_distinct_raters(spark, folder).collect()}
    exact = dict(((m, (n, u)) for m, n, u in duck(folder).execute(
        "SELECT movie_id, rating_count, distinct_users FROM (" + X.MOVIE_RATING_STATS_SQL + ")").fetchall()))
    assert set(got) == set(exact)
    close = 0
    for movie, (n, users) in exact.items():
        rows, est = got[movie]
        assert rows == n
        err = abs(est - users)
        assert err <= 0.15 * users or (users < 20 and err <= 2), (movie, est, users)
        close += err <= 0.05 * users
    assert close >= 0.95 * len(exact)


def test_median_rank_within_error(spark, folder):
    got = {r.genre_name: (r.ratings, r.approx_median) for r in jobs.approx_median_by_genre(spark, folder).collect()}
    con = duck(folder)
    sql = "WITH " + X.GENRES_CTE + """,
      rated AS (SELECT r.movie_id, r.rating FROM user_ratings r JOIN catalog_movies m USING (movie_id))
      SELECT p.genre_name, r.rating, count(*) FROM rated r JOIN pairs p USING (movie_id) GROUP BY ALL"""
    hist: dict[str, dict[float, int]] = {}
    for g, v, c in con.execute(sql).fetchall():
        hist.setdefault(g, {})[v] = c
    assert set(got) == set(hist)
    for genre, counts in hist.items():
        n = sum(counts.values())
        rows, median = got[genre]
        assert rows == n
        below = sum(c for v, c in counts.items() if v < median)
        lo, hi = below + 1, below + counts[median]
        target, slack = math.ceil(n / 2), max(1, 0.01 * n)
        assert lo - slack <= target <= hi + slack, genre


def test_frequent_movies_exact_conditions(spark, folder):
    got = {r.movie_id: r.est_ratings for r in jobs.approx_frequent_movies(spark, folder).collect()}
    counts = dict(duck(folder).execute(
        "SELECT movie_id, count(*) FROM user_ratings WHERE movie_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    for movie, c in counts.items():
        if c >= 0.01 * n:
            assert movie in got
        if c < 0.009 * n:
            assert movie not in got
    for movie, est in got.items():
        assert abs(est - counts[movie]) <= 0.001 * n
    assert max(counts, key=counts.get) in got


def test_sample_is_a_stable_sub_multiset_near_one_percent(spark, folder):
    sample = jobs.stratified_rating_sample(spark, folder)
    rows = sample.collect()
    again = jobs.stratified_rating_sample(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    con = duck(folder)
    population = con.execute("WITH " + X.TITLES_CTE + """,
        ys AS (SELECT movie_id, CAST(release_year - release_year % 10 AS INTEGER) AS decade FROM titles)
        SELECT decade, user_id, movie_id, rating, rated_at, count(*) FROM user_ratings JOIN ys USING (movie_id)
        WHERE decade IS NOT NULL GROUP BY ALL""").fetchall()
    available = {tuple(r[:5]): r[5] for r in population}
    taken: dict[tuple, int] = {}
    for r in rows:
        taken[tuple(r)] = taken.get(tuple(r), 0) + 1
    assert all(available.get(k, 0) >= c for k, c in taken.items())
    per_decade: dict[int, int] = {}
    for k, c in available.items():
        per_decade[k[0]] = per_decade.get(k[0], 0) + c
    kept: dict[int, int] = {}
    for r in rows:
        kept[r.decade] = kept.get(r.decade, 0) + 1
    for decade, n in per_decade.items():
        p = 0.01
        assert abs(kept.get(decade, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1, decade
