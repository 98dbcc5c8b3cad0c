"""Gradient-boosted trees for two classes, scored as flat numpy arrays.

All trees have the same depth, so a tree is an array of split features, one of
thresholds and one of leaf values, and a batch of rows goes down all trees
together, one level per step.  Chosen features can be held monotonic: the
score then never falls (1) or never rises (-1) as the feature grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for each row of features."""
        n_trees, n_splits = self.features.shape
        node = np.zeros((len(rows), n_trees), np.int64)
        trees, at = np.arange(n_trees), np.arange(len(rows))[:, None]
        for _ in range((n_splits + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[at, self.features[trees, node]] > self.thresholds[trees, node])
        return self.start + self.leaves[trees, node - n_splits].sum(axis=1)


def _best_split(gradients, weights, bounds, monotonic, ridge):
    """(gain, feature, bin) of the best split of a node, from sums per feature and bin."""
    g, h = gradients.cumsum(axis=1)[:, :-1], weights.cumsum(axis=1)[:, :-1]
    total_g, total_h = gradients[0].sum(), weights[0].sum()
    left, right = (np.clip(a / (b + ridge), *bounds) for a, b in ((g, h), (total_g - g, total_h - h)))
    gain = left * (2 * g - left * (h + ridge)) + right * (2 * (total_g - g) - right * (total_h - h + ridge))
    allowed = (monotonic[:, None] * (right - left) >= 0) & (h > 1) & (total_h - h > 1)
    gain = np.where(allowed, gain, -np.inf)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return gain[feature, cut], feature, cut, left[feature, cut], right[feature, cut]


def fit(rows: np.ndarray, labels: np.ndarray, monotonic: Sequence[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Learn to tell label 1 from 0.  With one label or no rows, every score is the same."""
    n_splits, monotonic = 2 ** depth - 1, np.array(monotonic)
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5) if len(labels) else 1.0
    start = float(np.log(odds))
    if len(np.unique(labels)) < 2:
        trees = 0
    features = np.zeros((trees, n_splits), np.int64)
    thresholds = np.full((trees, n_splits), np.inf)
    leaves = np.zeros((trees, n_splits + 1))
    if not trees:
        return Trees(features, thresholds, leaves, start)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)])
    slots = binned + BINS * np.arange(len(cuts))[:, None]
    scores = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        gradient, weight = labels - chance, chance * (1 - chance)
        node, bounds, values = np.zeros(len(rows), np.int64), {0: (-np.inf, np.inf)}, {0: 0.0}
        for split in range(n_splits):
            own = np.flatnonzero(node == split)
            sums = [np.bincount(slots[:, own].ravel(), np.tile(of[own], len(cuts)), BINS * len(cuts)).reshape(len(cuts), BINS)
                    for of in (gradient, weight)]
            low, high = bounds[split]
            gain, feature, cut, left, right = _best_split(*sums, bounds[split], monotonic, ridge)
            children = (2 * split + 1, 2 * split + 2)
            if np.isfinite(gain) and cut < len(cuts[feature]):
                features[t, split], thresholds[t, split] = feature, cuts[feature][cut]
                node[own] = children[0] + (binned[feature, own] > cut)
                values[children[0]], values[children[1]] = left, right
                middle = (left + right) / 2
                first = (low, middle) if monotonic[feature] > 0 else (middle, high) if monotonic[feature] < 0 else (low, high)
                second = (middle, high) if monotonic[feature] > 0 else (low, middle) if monotonic[feature] < 0 else (low, high)
                bounds[children[0]], bounds[children[1]] = first, second
            else:
                node[own] = children[0]
                for child in children:
                    values[child], bounds[child] = values[split], (low, high)
        leaves[t] = rate * np.array([values[n_splits + leaf] for leaf in range(n_splits + 1)])
        scores += leaves[t][node - n_splits]
    return Trees(features, thresholds, leaves, start)
