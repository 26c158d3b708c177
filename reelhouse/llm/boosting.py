"""Gradient-boosted trees for small tables of candidates."""

from __future__ import annotations

import numpy as np

from reelhouse.functions.shipping import ship_by_value

ship_by_value(__name__)

TREES = 40
DEPTH = 3
RATE = 0.3
CUTS = 16


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, times: np.ndarray, depth: int):
    """A leaf's value, or (column, threshold, left, right) for the split that explains most."""
    leaf = float(-slope.sum() / (curve.sum() + 1))
    best = (1e-6, None)
    whole = slope.sum() ** 2 / (curve.sum() + 1)
    for column in range(x.shape[1]) if depth else ():
        for cut in np.unique(np.quantile(x[:, column], np.linspace(0, 1, CUTS + 1)[:-1], weights=times, method="inverted_cdf")):
            left = x[:, column] <= cut
            if left.all():
                continue
            gain = sum(slope[side].sum() ** 2 / (curve[side].sum() + 1) for side in (left, ~left)) - whole
            best = max(best, (float(gain), (column, float(cut))), key=lambda b: b[0])
    if best[1] is None:
        return leaf
    left = x[:, best[1][0]] <= best[1][1]
    return (*best[1], _grow(x[left], slope[left], curve[left], times[left], depth - 1),
            _grow(x[~left], slope[~left], curve[~left], times[~left], depth - 1))


def _values(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    column, cut, left, right = tree
    return np.where(x[:, column] <= cut, _values(left, x), _values(right, x))


def fit_trees(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> list:
    """Trees whose summed values are the log odds of ``y``; each row counts as often as ``times`` says."""
    trees, total = [], np.zeros(len(x))
    for _ in range(TREES if len(x) else 0):
        chance = 1 / (1 + np.exp(-total))
        trees.append(_grow(x, times * (chance - y), times * chance * (1 - chance), times, DEPTH))
        total += RATE * _values(trees[-1], x)
    return trees


def chances(trees: list, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-RATE * sum((_values(t, x) for t in trees), np.zeros(len(x)))))
