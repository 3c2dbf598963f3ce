"""Histogram gradient-boosted trees for a yes/no label, as flat arrays.

All trees have the same depth, so a model is four small arrays and scoring is
one vectorised step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``above`` (go right when greater) by tree and inner node, ``value`` by tree and leaf."""

    start: float
    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, above, value in zip(self.feature, self.above, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > above[node])
            total += value[node - len(feature)] if len(rows) else 0
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss; splits are chosen among ``bins`` quantiles of each feature.

    Without rows, or with one label only, the model gives the smoothed share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, start = 2**depth - 1, float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    above = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not trees:
        return BoostedTrees(start, feature, above, value)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)])
    total = np.full(len(rows), start)
    for tree in range(trees):
        guess = 1 / (1 + np.exp(-total))
        gradient, weight = labels - guess, guess * (1 - guess)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = np.stack([_gains(b, node - first, width, gradient, weight, bins, ridge) for b in binned])
            best = gains.reshape(len(binned), width, bins).transpose(1, 0, 2).reshape(width, -1).argmax(1)
            for i, choice in enumerate(best):
                f, b = divmod(int(choice), bins)
                if gains[f, i, b] > 1e-6 and b < len(edges[f]):
                    feature[tree, first + i], above[tree, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > above[tree, node])
        leaf = node - inner
        sums = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value[tree] = rate * sums[0] / (sums[1] + ridge)
        total += value[tree, leaf]
    return BoostedTrees(start, feature, above, value)


def _gains(binned, node, width, gradient, weight, bins, ridge):
    """The loss removed by splitting each node after each bin of one feature."""
    cell = node * bins + binned
    left_g, left_w = (np.bincount(cell, x, width * bins).reshape(width, bins).cumsum(1) for x in (gradient, weight))
    all_g, all_w = left_g[:, -1:], left_w[:, -1:]
    gain = left_g**2 / (left_w + ridge) + (all_g - left_g) ** 2 / (all_w - left_w + ridge) - all_g**2 / (all_w + ridge)
    return np.where((left_w > 1) & (all_w - left_w > 1), gain, 0)
