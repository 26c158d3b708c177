"""k-means with bounds against plain k-means on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from reelhouse.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, id string, cluster string"


def plain(rows, clusters: int, rounds: int, size: int):
    rows = [r for r in rows if r[1] is not None and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in rows])
    first = sorted(range(len(rows)), key=lambda n: hashlib.sha256(f"2:{rows[n][0]}".encode()).hexdigest())[:clusters]
    centroids = vectors[first].copy()
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = squares.argmin(1)
        if step < rounds:
            for n in set(nearest):
                centroids[n] = vectors[nearest == n].sum(0) // (nearest == n).sum()
    return {r[0]: (int(a), int(d)) for r, a, d in zip(rows, nearest, squares.min(1))}, centroids


@pytest.mark.parametrize("clusters, rounds", [(1, 2), (6, 5), (9, 12), (500, 2)])
def test_clusters_equal_plain_k_means(spark, clusters, rounds):
    rng = random.Random(6)
    middles = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(7)]
    rows = [(n, [rng.gauss(m, 0.2) for m in middles[n % 7]]) for n in range(300)]
    rows += [(1000 + n, [0.0, 0.0, 0.0, 0.5]) for n in range(20)]  # ties
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0]), (2004, [math.nan] * 4),
             (2005, [math.inf, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = clustering.cluster_vectors(vectors, clusters, rounds, dimensions=4)
    want, centroids = plain(rows, clusters, rounds, 4)
    assert {r.id: (r.cluster, r.distance) for r in found.members.collect()} == want
    assert found.centroids.tolist() == centroids.tolist()


def test_most_vectors_settle_without_a_scan():
    rng = np.random.default_rng(5)
    middles = rng.integers(-500, 500, (8, 16))
    vectors = np.repeat(middles, 50, axis=0) + rng.integers(-20, 20, (400, 16))
    history = np.array([middles + 9, middles - 9, middles + 8])  # moves that cancel
    cluster, near, second = clustering.scan(vectors, history[0])
    settled = clustering.is_settled(cluster, near, second, np.zeros(400, int), history)
    assert settled.mean() > 0.9
    assert (clustering.scan(vectors, history[-1])[0] == cluster)[settled].all()


def test_no_vectors_and_huge_components(spark):
    empty = clustering.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.members.count() == 0 and len(empty.centroids) == 0
    huge = spark.createDataFrame([(1, [3e38, -3e38], "x", "y"), (None, [0.0, 0.0], "x", "y")], SCHEMA)
    found = clustering.cluster_vectors(huge, clusters=1, dimensions=2)
    assert found.members.count() == 2 and all(r.distance > 0 for r in found.members.collect())
