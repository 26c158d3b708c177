"""Deliveries taken one by one, in another order, again or after a stop end in the same table."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reelhouse.operators.deliveries import newest_rows
from reelhouse.operators.quantiles import values_at_ranks
from reelhouse.plans import deliveries
from reelhouse.plans.maintenance import append_ratings
from reelhouse.sources.published import read_ratings_table
from pyspark.sql import functions as F

RATINGS = "user_id long, movie_id long, rating double, rated_at long"
DELIVERIES = "batch_id long, row_no long, arrived_at long, " + RATINGS


def made_up_deliveries() -> list[list[tuple]]:
    """Three batches, each delivered one to three times: cut short, repeated or with corrections."""
    rng = random.Random(9)
    out = []
    for batch in range(3):
        rows = [[batch, n, 0, rng.randrange(9), rng.choice([None, 1, 1, 2, 3, 77]), rng.randrange(1, 11) / 2,
                 rng.randrange(1000)] for n in range(1, 15)]
        for again in range(rng.randrange(1, 4)):
            for row in rng.sample(rows, 3 if again else 0):
                row[4:] = [rng.choice([None, 1, 2, 4]), rng.randrange(1, 11) / 2, rng.randrange(1000)]
            out.append([(*r[:2], 100 * batch + 250 * again, *r[3:]) for r in rows[:rng.choice([7, 14])]])
    return out


def expected(feed: list[tuple], batches: list[list[tuple]]) -> dict:
    newest = {}
    for row in (r for batch in batches for r in batch):
        version = (row[2], row[6], row[5], row[3], row[4] is not None, row[4] or 0)
        if row[:2] not in newest or version > newest[row[:2]][0]:
            newest[row[:2]] = (version, row)
    per_movie = defaultdict(list)
    for row in feed:
        per_movie[row[1]].append((0, row[2], row[3]))
    for _, row in newest.values():
        per_movie[row[4]].append((1, row[5], row[6]))
    return {movie: (len(rows), sum(r[0] for r in rows), sum(r[1] for r in rows) / len(rows), max(r[2] for r in rows))
            for movie, rows in per_movie.items() if movie is not None}


@pytest.mark.parametrize("order", ["as they came", "backwards", "all at once"])
def test_any_order_gives_the_same_totals(spark, tmp_folder, order):
    feed = [(n % 5, [1, 2, None, 5][n % 4], n % 10 / 2, 30 * n) for n in range(40)]
    append_ratings(spark, tmp_folder, spark.createDataFrame(feed, RATINGS), "initial")
    batches = made_up_deliveries()
    steps = {"as they came": batches, "backwards": batches[::-1], "all at once": [sum(batches, [])]}[order]
    for n, step in enumerate(steps):
        delivered = spark.createDataFrame(step, DELIVERIES)
        deliveries.take_deliveries(spark, tmp_folder, delivered)
        if n % 3 == 0:  # as if some runs had stopped before the totals
            deliveries.refresh_totals(spark, tmp_folder)
    assert not deliveries.take_deliveries(spark, tmp_folder, delivered)
    deliveries.refresh_totals(spark, tmp_folder)
    assert not deliveries.refresh_totals(spark, tmp_folder)

    def totals():
        return {r[0]: tuple(r)[1:] for r in deliveries.movie_totals(spark, tmp_folder).collect()}

    assert totals() == expected(feed, batches)
    table = read_ratings_table(spark, tmp_folder)
    assert table.count() == len(feed) + len({r[:2] for b in batches for r in b})
    assert table.select("rating_id").distinct().count() == table.count()

    later = [(1, 1, 5.0, 9999)]
    append_ratings(spark, tmp_folder, spark.createDataFrame(later, RATINGS), "later")
    deliveries.refresh_totals(spark, tmp_folder)
    assert totals() == expected(feed + later, batches)
    assert read_ratings_table(spark, tmp_folder).select("rating_id").distinct().count() == table.count() + 1


def test_ties_between_versions_take_the_greatest_values(spark):
    rows = [(1, 1, 5, 7, None, 3.0, 10), (1, 1, 5, 7, 4, 3.0, 10), (1, 1, 5, 7, 2, 3.0, 10), (1, 1, 4, 9, 9, 5.0, 99)]
    got = newest_rows(spark.createDataFrame(rows, DELIVERIES)).collect()
    assert [(r.arrived_at, r.movie_id) for r in got] == [(5, 4)]


@pytest.mark.parametrize("spread", [1, 300, 2**40])
def test_values_at_ranks_equal_sorted_lists(spark, spread):
    rng = random.Random(spread)
    rows = [(key, rng.randrange(-spread, spread)) for key in "aaaaaaab" for _ in range(100)] + [("one", 5)]
    got = values_at_ranks(spark.createDataFrame(rows, "key string, value long"), ["key"], "value", {
        "low": lambda n: F.lit(1), "middle": lambda n: F.floor((n + 1) / 2), "high": lambda n: n})
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    want = {k: (min(v), sorted(v)[(len(v) + 1) // 2 - 1], max(v)) for k, v in groups.items()}
    assert {r[0]: tuple(r)[1:] for r in got.select("key", "low", "middle", "high").collect()} == want
