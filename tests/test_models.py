"""Models: exact agreement where a closed form exists, held-out quality otherwise."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from reelhouse.plans import expected_sql as X
from reelhouse.operators.genres import genre_pairs
from reelhouse.plans import jobs
from reelhouse.sources.tables import read_catalog, read_ratings
from tests.compare import duck


def _rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_baseline_biases_match_the_normal_equations(spark, sf01):
    lam = 10.0
    rows = duck(sf01).execute("""SELECT r.user_id, r.movie_id, r.rating FROM user_ratings r
                                 JOIN catalog_movies m USING (movie_id)""").fetchall()
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: len(users) + i for i, m in enumerate(movies)}
    mu = sum(r for _, _, r in rows) / len(rows)
    size = len(users) + len(movies)
    a = np.zeros((size, size))
    rhs = np.zeros(size)
    for u, m, r in rows:
        i, j = ui[u], mi[m]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        rhs[i] += r - mu
        rhs[j] += r - mu
    a[np.diag_indices(size)] += lam
    exact = np.linalg.solve(a, rhs)
    got = {(r.kind, r.id): (r.bias, r.n) for r in jobs.rating_baseline_biases(spark, sf01).collect()}
    assert abs(got[("global", 0)][0] - mu) < 1e-9 and got[("global", 0)][1] == len(rows)
    assert len(got) == 1 + size
    for u in users:
        assert abs(got[("user", u)][0] - exact[ui[u]]) <= 1e-3
    for m in movies:
        assert abs(got[("movie", m)][0] - exact[mi[m]]) <= 1e-3


def test_als_beats_movie_means_on_held_out_pairs(spark, sf01):
    predicted = jobs.als_recommendations(spark, sf01).collect()
    con = duck(sf01)
    latest = con.execute("SELECT user_id, movie_id, rating, rated_at FROM ("
                         + X.LATEST_RATING_PER_USER_MOVIE_SQL + ") WHERE movie_id IN "
                         "(SELECT movie_id FROM catalog_movies)").fetchall()
    by_user: dict[int, list] = {}
    for u, m, r, t in latest:
        by_user.setdefault(u, []).append((t, m, r))
    held = {}
    for u, items in by_user.items():
        if len(items) >= 10:
            t, m, r = max(items)
            held[u] = (m, r)
    assert {(p.user_id, p.movie_id) for p in predicted} == {(u, m) for u, (m, _) in held.items()}
    sums: dict[int, list] = {}
    total = []
    for u, items in by_user.items():
        for t, m, r in items:
            if held.get(u, (None,))[0] != m:
                sums.setdefault(m, []).append(r)
                total.append(r)
    global_mean = sum(total) / len(total)
    baseline = _rmse([(r, sum(sums[m]) / len(sums[m]) if m in sums else global_mean)
                      for u, (m, r) in held.items()])
    model = _rmse([(p.rating, p.prediction) for p in predicted])
    assert model <= 0.97 * baseline, (model, baseline)


def test_external_rating_regression_beats_the_mean(spark, sf01):
    got = jobs.imdb_rating_regression(spark, sf01).collect()
    assert got and all(p.movie_id % 5 == 0 for p in got)
    movies = {r.movie_id: r.imdb_rating for r in jobs.load_movies_table(spark, sf01).collect()
              if r.imdb_rating is not None}
    train = [v for m, v in movies.items() if m % 5 != 0]
    mean = sum(train) / len(train)
    model = _rmse([(p.imdb_rating, p.prediction) for p in got])
    base = _rmse([(p.imdb_rating, mean) for p in got])
    assert model <= 0.8 * base, (model, base)


def test_every_active_user_gets_one_cluster(spark, sf01):
    got = jobs.user_taste_clusters(spark, sf01).collect()
    users = [r.user_id for r in got]
    rated = {r.user_id for r in read_ratings(spark, sf01).join(
        genre_pairs(read_catalog(spark, sf01)).select("movie_id").distinct(), "movie_id")
        .select("user_id").distinct().collect()}
    assert len(users) == len(set(users)) and set(users) == rated
    assert {r.cluster for r in got} <= set(range(8))
