"""Gradient-boosted regression trees for a few classes, in numpy.

For models of some ten thousand rows, trained on the driver and applied to
arrays inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees, level by level. ``values`` adds up to class scores."""

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray
    values: np.ndarray  # tree, leaf
    classes: int

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(x), self.classes))
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for t in range(len(self.feature)):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, self.feature[t][node]] > self.threshold[t][node])
            scores[:, t % self.classes] += self.values[t][node - inner]
        top = scores.max(axis=1, keepdims=True)
        return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


def fit(x: np.ndarray, y: np.ndarray, classes: int, rounds: int = 25, depth: int = 4, rate: float = 0.3,
        bins: int = 32, ridge: float = 5.0) -> Trees:
    """Boost on the multinomial loss; each round adds one tree for each class."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    inner = 2**depth - 1
    features, thresholds, values = [], [], []
    scores = np.zeros((len(x), classes))
    for _ in range(rounds):
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        for k in range(classes):
            slope, curve = (y == k) - p[:, k], p[:, k] * (1 - p[:, k])
            feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                for f, cut in enumerate(cuts):
                    if not len(cut):
                        continue
                    cell = (node - first) * bins + binned[:, f]
                    g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, curve))
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = (g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge))[:, : len(cut)]
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best)
                    best[better] = gain[better, at[better]]
                    feature[first + better], threshold[first + better] = f, cut[at[better]]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            leaf = node - inner
            value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
            scores[:, k] += value[leaf]
            features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), classes)
