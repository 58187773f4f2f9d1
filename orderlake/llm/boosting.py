"""Gradient-boosted trees for binary classification, small enough to serialize with each task.

They score rows inside Python workers, where MLlib models cannot be called. This avoids a shuffle
to join candidates back to their source texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node ``i`` has children ``2i+1`` and ``2i+2``."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        trees = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.limits[trees, nodes])
        return _sigmoid(self.leaves[trees, nodes - num_splits].sum(axis=1))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps, splitting at feature quantiles."""
    bin_edges = np.quantile(
        rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    margins, fitted_trees = np.zeros(len(rows)), []
    for _ in range(trees):
        predicted = _sigmoid(margins)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        nodes, features, thresholds = np.zeros(len(rows), np.int64), [], []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, gradient, hessian
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(rows))] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradient, hessian)
        )
        leaves = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaves[nodes]
        fitted_trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level as (feature, last left-child bin)."""
    histogram_indices = nodes * _NUM_BINS + bins

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(idx, values, num_nodes * _NUM_BINS)
                for idx in histogram_indices
            ]
        )
        return (
            sums.reshape(len(bins), num_nodes, _NUM_BINS).swapaxes(0, 1).cumsum(axis=2)
        )

    grad_sum = build_cumulative_histogram(gradient)
    hess_sum = build_cumulative_histogram(hessian)
    left_gain = grad_sum**2 / (hess_sum + _L2_PENALTY)
    right_gain = (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
