"""Small gradient-boosted regression trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of trees of fixed depth, split at quantiles of the features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.model: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(f, np.linspace(0, 1, self.bins + 1)[1:-1])) for f in x.T]
        binned = np.stack([np.searchsorted(c, f, side="left") for c, f in zip(cuts, x.T, strict=True)], 1)
        margin = np.zeros(len(y))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, curve = y - p, p * (1 - p)
            feature, cut = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            leaf = np.zeros(len(y), int)
            for node in range(2**self.depth - 1):
                rows = np.flatnonzero(leaf == node)
                best = 1e-6
                split = None
                for f, c in enumerate(cuts):
                    g, h = (np.bincount(binned[rows, f], v[rows], len(c) + 1) for v in (gradient, curve))
                    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
                    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
                    if len(gain) and gain.max() > best:
                        best, split = gain.max(), (f, int(gain.argmax()))
                if split:
                    feature[node], cut[node] = split[0], cuts[split[0]][split[1]]
                leaf[rows] = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            leaf -= 2**self.depth - 1
            g, h = (np.bincount(leaf, v, 2**self.depth) for v in (gradient, curve))
            value = self.rate * g / (h + 1)
            self.model.append((feature, cut, value))
            margin += value[leaf]
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        out = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, value in self.model:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += value[node - (2**self.depth - 1)]
        return out
