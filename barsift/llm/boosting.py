"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """An ensemble of shallow trees fitted to the gradient of the logistic loss.

    Features are cut into at most ``bins`` ranges of about equal numbers of rows. Every tree has
    2 to the ``depth`` leaves; a node without a useful split sends all rows to the left.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, smoothing: float = 5.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing
        self.cuts: list[np.ndarray] = []
        self.base = 0.0
        self.grown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x, "left") for c, x in zip(self.cuts, rows.T)], 1)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(x, steps, method="lower")) for x in rows.T]
        cells = self.binned(rows)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        total = np.full(len(rows), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            tree = self.grow(cells, labels - p, p * (1 - p))
            self.grown.append(tree)
            total += self.leaves(tree, cells)
        return self

    def grow(self, cells: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One tree: the feature and the bin to split at by node, and the value by leaf."""
        nodes = (1 << self.depth) - 1
        feature, cut = np.zeros(nodes, int), np.full(nodes, self.bins)
        at = np.zeros(len(cells), int)
        for level in range(self.depth):
            width, first = 1 << level, (1 << level) - 1
            best = np.full(width, 1e-6)
            for f in range(cells.shape[1]):
                key = at * self.bins + cells[:, f]
                g, h = (np.bincount(key, w, width * self.bins).reshape(width, -1).cumsum(1) for w in (slope, curve))
                score = lambda g, h: g**2 / (h + self.smoothing)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                where = gain.argmax(1)
                better = gain[np.arange(width), where] > best
                best = np.where(better, gain[np.arange(width), where], best)
                feature[first : first + width][better], cut[first : first + width][better] = f, where[better]
            at = at * 2 + (cells[np.arange(len(cells)), feature[first + at]] > cut[first + at])
        g, h = (np.bincount(at, w, 1 << self.depth) for w in (slope, curve))
        return feature, cut, self.rate * g / (h + self.smoothing)

    def leaves(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], cells: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        at = np.zeros(len(cells), int)
        for level in range(self.depth):
            node = (1 << level) - 1 + at
            at = at * 2 + (cells[np.arange(len(cells)), feature[node]] > cut[node])
        return value[at]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row."""
        cells = self.binned(rows)
        return 1 / (1 + np.exp(-sum((self.leaves(t, cells) for t in self.grown), np.full(len(rows), self.base))))
