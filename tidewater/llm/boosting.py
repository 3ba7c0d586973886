"""Gradient-boosted regression trees for two classes, small enough to train within a second."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth as arrays: a row of splits for each, children of ``i`` at ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit labels ``y`` (0 or 1) by Newton steps on the logistic loss, with splits at quantiles."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    inner, leaves = 2**depth - 1, 2**depth
    features, places, values = [], [], []
    score = np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p) + 1e-6
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            for at in range(2**level - 1, 2 ** (level + 1) - 1):
                own = np.flatnonzero(node == at)
                best = 1e-3
                for f, c in enumerate(cuts):
                    g = np.cumsum(np.bincount(binned[own, f], slope[own], len(c) + 1))
                    h = np.cumsum(np.bincount(binned[own, f], curve[own], len(c) + 1))
                    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                    if len(gain) and gain.max() > best:
                        best, feature[at], cut[at] = gain.max(), f, c[gain.argmax()]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        score += value[leaf]
        features.append(feature)
        places.append(cut)
        values.append(value)
    return BoostedTrees(np.array(features), np.array(places), np.array(values), depth)
