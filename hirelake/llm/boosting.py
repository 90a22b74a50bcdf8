"""Gradient-boosted trees for two classes, small enough to fit in one task and to send to all."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4
TREES = 40
RATE = 0.25
BINS = 32
LEAST_WEIGHT = 5.0
SMOOTHING = 1.0


@dataclass(frozen=True)
class Trees:
    """Complete trees of DEPTH levels: a feature and a threshold per inner node, a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of features."""
        found = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            found += leaves[node - (2 ** DEPTH - 1)]
        return found


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to logistic loss; every node takes the split of all its rows that lowers the loss most."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    features = np.zeros((TREES, inner), np.int64)
    thresholds = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, 2 ** DEPTH))
    if not len(rows):
        return Trees(features, thresholds, leaves, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
    odds = np.full(len(rows), start)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            base, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, edge in enumerate(edges):
                cell = (node - base) * BINS + binned[:, f]
                left_slope = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                left_curve = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(1)
                right_slope, right_curve = left_slope[:, -1:] - left_slope, left_curve[:, -1:] - left_curve
                gain = (left_slope ** 2 / (left_curve + SMOOTHING) + right_slope ** 2 / (right_curve + SMOOTHING)
                        - left_slope[:, -1:] ** 2 / (left_curve[:, -1:] + SMOOTHING))
                gain[(left_curve < LEAST_WEIGHT) | (right_curve < LEAST_WEIGHT)] = 0
                gain = gain[:, :len(edge)]
                if gain.size:
                    cut = gain.argmax(1)
                    for n in np.nonzero(gain.max(1) > best)[0]:
                        best[n] = gain[n, cut[n]]
                        features[t, base + n], thresholds[t, base + n] = f, edge[cut[n]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = RATE * np.bincount(leaf, slope, 2 ** DEPTH) / (np.bincount(leaf, curve, 2 ** DEPTH) + SMOOTHING)
        odds += leaves[t, leaf]
    return Trees(features, thresholds, leaves, start)
