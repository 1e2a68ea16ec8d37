"""Gradient-boosted decision trees for a yes-or-no target, in numpy.

Features are cut into at most 32 quantile bins. All trees have the same depth,
so a tree is two arrays of splits and one of leaf values.
"""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.2, shrink: float = 1.0):
        self.count, self.depth, self.rate, self.shrink = trees, depth, rate, shrink
        self.start = 0.0
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, x, side="left") for cuts, x in zip(self.cuts, features.T)], axis=1)

    def fit(self, features: np.ndarray, target: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T]
        bins = self._binned(features)
        share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(len(target), self.start)
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = target - chance, chance * (1 - chance)
            node = np.zeros(len(target), np.int64)
            splits, limits = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, BINS)
            for level in range(self.depth):
                width, offset = 2**level, 2**level - 1
                gains = []
                for x in bins.T:
                    slot = node * BINS + x
                    left = [np.bincount(slot, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve)]
                    right = [s[:, -1:] - s for s in left]
                    gains.append(sum(g**2 / (h + self.shrink) for g, h in (left, right)))
                best = np.stack(gains).transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
                splits[offset : offset + width], limits[offset : offset + width] = best // BINS, best % BINS
                node = 2 * node + (bins[np.arange(len(node)), splits[offset + node]] > limits[offset + node])
            leaves = 2**self.depth
            values = self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + self.shrink)
            self.trees.append((splits, limits, values))
            margin += values[node]
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of a yes for every row."""
        bins = self._binned(features)
        rows, margin = np.arange(len(bins)), np.full(len(bins), self.start)
        for splits, limits, values in self.trees:
            node = np.zeros(len(bins), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (bins[rows, splits[at]] > limits[at])
            margin += values[node]
        return 1 / (1 + np.exp(-margin))
