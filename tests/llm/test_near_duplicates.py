"""Near-duplicates by shingle sets against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelhouse.llm import minhash
from reelhouse.llm.sketches import shared_members, shingle_set, sketch

# key_a, node and component_id are names the operator uses itself.
SCHEMA = "doc_id long, text string, key_a string, node int, component_id string"


def brute_force(rows: list[tuple], percent: int = 85) -> dict:
    """{id: (set size, smallest id reachable)}, comparing all pairs of texts."""
    def shingles(text):
        words = [w for w in (text or "").lower().replace("\t", " ").replace("\n", " ").split(" ") if w]
        return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    root = [r[0] for r in rows]
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {r[0]: (len(s), c) for r, s, c in zip(rows, sets, root)}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = []
    for family in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(200)]
        rows += [(family * 100 + n, edited(rng, words, n % 7)) for n in range(12)]
    rows += [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "Two words"), (5004, "two\twords"), (5005, "two other"),
             (5006, " ".join("again" for _ in range(40))), (5007, "again again again again again"), (5008, rows[0][1] * 200)]
    return rows


def test_components_equal_all_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    got = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    # Blocks of five sets, so that one cloud of made-up near copies takes many.
    monkeypatch.setattr(minhash, "BLOCK_SETS", 5)
    rng = random.Random(8)
    words = [f"w{n}" for n in range(150)]
    rows = [(n, edited(rng, words, rng.randrange(5))) for n in range(90)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_rows_without_ids_and_without_rows(spark):
    rows = [(None, "no id for this text"), (7, "no id for this text"), (7, "no id for this text"), (None, "another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == [("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "None", True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
    assert minhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for size in (1, 3, 50, 4000):
        members = np.unique(rng.integers(0, 2**63, 2 * size).astype(np.uint64))
        rng.shuffle(members)
        cut = len(members) // 10
        a, b = members[cut:], members[:-cut or None]
        similarity = len(np.intersect1d(a, b)) / len(members)
        agree = np.mean([np.mean(sketch(a ^ np.uint64(s)) == sketch(b ^ np.uint64(s))) for s in range(20)])
        assert abs(agree - similarity) < 0.06


def test_common_members_are_counted_exactly(monkeypatch):
    monkeypatch.setattr("reelhouse.llm.sketches.COLUMNS", 7)
    sets = [shingle_set(" ".join(map(str, range(n, n + 40 - n))), 2) for n in range(0, 30, 6)] + [shingle_set("alone", 2)]
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    assert shared_members(sets).tolist() == want
