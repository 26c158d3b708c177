"""Exact item similarity against a brute-force self-join, and the blocked product itself."""

from __future__ import annotations

import pytest
from reelhouse.plans import expected_sql as X
from reelhouse.plans import jobs
from tests.compare import duck


def _by_rank(rows):
    return {(r[0], r[1]): (r[2], round(r[3], 6), r[4]) for r in rows}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_similar_movies_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _by_rank([tuple(r) for r in jobs.similar_movies(spark, folder).collect()])
    want = _by_rank(duck(folder).execute(X.SIMILAR_MOVIES_SQL).fetchall())
    assert got.keys() == want.keys()
    for key, (other, sim, common) in want.items():
        g_other, g_sim, g_common = got[key]
        assert (g_sim, g_common) == (sim, common), key
        if g_other != other:
            # Only a floating-point tie may order two partners differently.
            assert any(abs(v[1] - sim) < 1e-9 and v[0] == g_other for k, v in want.items() if k[0] == key[0])


JACCARD_SQL = """
WITH raters AS (
  SELECT DISTINCT movie_id, user_id FROM user_ratings WHERE movie_id IN (SELECT movie_id FROM catalog_movies)),
sizes AS (SELECT movie_id, count(*) AS n FROM raters GROUP BY movie_id HAVING count(*) >= 20),
big AS (SELECT r.* FROM raters r JOIN sizes USING (movie_id)),
shared AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS s
  FROM big a JOIN big b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_a, movie_b, s / (sa.n + sb.n - s) AS jaccard
FROM shared JOIN sizes sa ON sa.movie_id = movie_a JOIN sizes sb ON sb.movie_id = movie_b"""


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_minhash_pairs_within_stated_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.movie_a, r.movie_b): r.jaccard for r in jobs.similar_movies_minhash(spark, folder).collect()}
    truth = {(a, b): j for a, b, j in duck(folder).execute(JACCARD_SQL).fetchall()}
    assert all(a < b for a, b in got)
    for pair, est in got.items():
        true = truth.get(pair, 0.0)
        assert true >= 0.25, (pair, est, true)
        assert abs(est - true) <= 0.05, (pair, est, true)
    strong = [p for p, j in truth.items() if j >= 0.35]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)
