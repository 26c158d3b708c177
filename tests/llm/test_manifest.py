"""The Merkle manifest against a tree built level by level."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from reelhouse.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][n:n + 3]) for n in range(0, len(out[-1]), 3)])
    return out


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 81, 100])
def test_positions_address_every_node(leaves):
    tree = levels([f"leaf{n}" for n in range(leaves)])
    height = M.height_of(leaves)
    log = M.append_log(tree[0], height)
    assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
    for level, nodes in enumerate(tree):
        assert [log[M.position(level, place, leaves)] for place in range(len(nodes))] == nodes


@pytest.mark.parametrize("height", [1, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(M, "HEIGHT", height)  # 1: blocks of three leaves, so trees take several tiers
    monkeypatch.setattr(M, "BLOCK", 3 ** height)
    # Made-up rows; NULLs and empty texts are values of their own.
    rows = [(n, [None, "", "b", "é"][n % 4] if n > 30 else "hot", None if n % 5 else "xx", n, [None, "", "a\nb", "ü"][n % 4],
             "x", 1) for n in range(60)]
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(leaf(row))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [levels(by_source[s])[-1][0] for s in sources]
    root = levels(subroots)[-1][0]

    built = M.build_manifest(spark.createDataFrame(rows[::-1], SCHEMA))
    assert built.root == root
    assert [r.subroot for r in built.subroots.orderBy("tree").collect()] == subroots

    changed = [(*r[:4], "tampered", *r[5:]) if r[0] % 7 == 0 else r for r in rows if r[0] != 5]
    got = {r.doc_id: r for r in M.verify(built, spark.createDataFrame(changed, SCHEMA)).collect()}
    assert {i for i, r in got.items() if not r.verified} == {5, *range(0, 60, 7)}
    assert got[5].folded_root is None
    for row in rows:
        found = got[row[0]]
        assert found.leaf == leaf(row) and found.subroot == subroots[sources.index(row[1])]
        node = found.leaf
        for step in found.proof:
            node = digest(step.replace(M.OWN, node))
        assert node == root


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "y"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    checked = M.verify(M.build_manifest(docs), docs)
    assert checked.count() == 4 and checked.where("NOT verified").isEmpty()
    empty = M.build_manifest(docs.limit(0))
    assert empty.root is None and M.verify(empty, docs).count() == 0
