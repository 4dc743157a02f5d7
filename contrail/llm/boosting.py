"""Gradient-boosted trees of fixed depth for a bounded training sample, scored on arrays in tasks."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier; each tree is complete, so a row's leaf follows from its comparisons alone."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, min_weight: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.min_weight = trees, depth, rate, bins, min_weight

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Newton boosting of the logistic loss on histograms."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
        margin = np.zeros(len(y))
        inner = (1 << self.depth) - 1
        self.feature, self.cut = np.zeros((self.trees, inner), np.int64), np.full((self.trees, inner), np.inf, np.float32)
        self.leaf = np.zeros((self.trees, inner + 1))
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, width = (1 << level) - 1, 1 << level
                gains = np.zeros((x.shape[1], width, self.bins))
                for f in range(x.shape[1]):
                    cell = (node - first) * self.bins + binned[:, f]
                    g, h = (np.bincount(cell, v, width * self.bins).reshape(width, -1).cumsum(axis=1) for v in (gradient, weight))
                    right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gains[f] = np.where((h >= self.min_weight) & (right_h >= self.min_weight), gain, 0)
                for k in range(width):
                    f, b = np.unravel_index(gains[:, k].argmax(), gains[:, k].shape)
                    if gains[f, k, b] > 0:
                        self.feature[t, first + k], self.cut[t, first + k] = f, cuts[f][b]
                node = 2 * node + 1 + (x[np.arange(len(x)), self.feature[t, node]] > self.cut[t, node])
            leaf = node - inner
            g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
            self.leaf[t] = self.rate * g / (h + 1)
            margin += self.leaf[t, leaf]
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return total
