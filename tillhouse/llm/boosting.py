"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

All trees are complete and have the same depth, so the children of node i are 2i + 1 and 2i + 2, and a batch
of rows traverses all trees at once with one vectorized step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `min_leaf_rows` is the minimum leaf size; `ridge` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble with one array row per tree. Samples go right at a split if `feature` exceeds `threshold`."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.feature.shape
        tree = np.arange(n_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return _sigmoid(self.prior + self.leaf[tree, node - n_splits].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def grow_forest(
    features: np.ndarray, targets: np.ndarray, boosting: BoostingParams
) -> BoostedTrees:
    """Fit boosted trees by minimizing logistic loss on targets in [0, 1]. With no rows, the model predicts 0.5."""
    n_splits = 2**boosting.depth - 1
    base_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    model = BoostedTrees(
        prior=float(np.log(base_rate / (1 - base_rate))),
        feature=np.zeros((boosting.trees, n_splits), np.intp),
        threshold=np.full((boosting.trees, n_splits), np.inf),
        leaf=np.zeros((boosting.trees, n_splits + 1)),
    )
    if not len(targets):
        return model
    edges = np.array([_bin_edges(column, boosting.bins) for column in features.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    margins = np.full(len(targets), model.prior)
    rows = np.arange(len(targets))
    for tree in range(boosting.trees):
        predicted = _sigmoid(margins)
        gradient = targets - predicted
        hessian = predicted * (1 - predicted)
        node = np.zeros(len(targets), np.intp)
        for n_nodes in (2**level for level in range(boosting.depth)):
            feature, split_bin = _best_splits(
                binned, node, n_nodes, gradient, hessian, boosting
            )
            model.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        step = np.bincount(node, gradient, n_splits + 1) / (
            np.bincount(node, hessian, n_splits + 1) + boosting.ridge
        )
        model.leaf[tree] = boosting.learning_rate * step
        margins += model.leaf[tree, node]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of approximate quantile bins, each in the widest nearby gap. The last edge is infinite."""
    sorted_values = np.sort(values).astype(np.float64)
    gaps = np.diff(sorted_values)
    widest = [
        chunk[gaps[chunk].argmax()]
        for chunk in np.array_split(np.arange(len(gaps)), n_bins - 1)
        if len(chunk)
    ]
    edges = [sorted_values[i] + gaps[i] / 2 for i in widest if gaps[i] > 0]
    return np.array(edges + [np.inf] * (n_bins - len(edges)))


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    boosting: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-side bin for each node in a level. With no gain, all bins go left."""
    n_bins = boosting.bins
    bin_ids = binned + node * n_bins
    weight_sets = (gradient, hessian, None)
    histograms = np.array(
        [
            [np.bincount(ids, weights, n_nodes * n_bins) for ids in bin_ids]
            for weights in weight_sets
        ]
    )
    left = histograms.reshape(3, -1, n_nodes, n_bins).swapaxes(1, 2).cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + boosting.ridge)

    is_valid = np.minimum(left[2], right[2]) >= boosting.min_leaf_rows
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
    ).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), n_bins - 1), n_bins
    )
