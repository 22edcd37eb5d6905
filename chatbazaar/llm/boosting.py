"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile, so the splits for a tree level come from one gradient histogram per
feature. Trees are complete and use a heap layout, so prediction is vectorized over all rows and
trees, with one step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `l2` is the L2 regularization strength on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble.

    Node n (1-based) of tree t is at index `t << (depth + 1) | n`, with children 2n and 2n + 1.
    A row goes to the right child if its `feature` exceeds the `threshold`. Leaves hold a `value`.
    """

    bias: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of `features`."""
        roots = np.arange(0, len(self.value), 2 << self.depth)
        nodes = np.ones((len(features), len(roots)), np.int64)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature[roots + nodes], axis=1
            )
            nodes = 2 * nodes + (feature_values > self.threshold[roots + nodes])
        return _sigmoid(self.bias + self.value[roots + nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees to 0/1 labels using logistic loss. With no training rows, predictions are 0.5."""
    shape = (params.trees if len(labels) else 0, 2 << params.depth)
    feature = np.zeros(shape, np.int64)
    threshold = np.full(shape, np.inf)
    value = np.zeros(shape)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in features.T]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, features.T)])
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))

    for tree in range(shape[0]):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.ones(len(labels), np.int64)
        for width in (1 << level for level in range(params.depth)):
            node_offsets = nodes - width
            split_features, split_bins = _find_best_splits(
                binned, node_offsets, width, gradients, hessians, params
            )
            feature[tree, width : 2 * width] = split_features
            threshold[tree, width : 2 * width] = bin_edges[split_features, split_bins]
            nodes = 2 * nodes + (
                binned[split_features[node_offsets], rows] > split_bins[node_offsets]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, shape[1]) for weights in (gradients, hessians)
        )
        value[tree] = -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        margins += value[tree, nodes]
    return BoostedTrees(
        bias, params.depth, feature.ravel(), threshold.ravel(), value.ravel()
    )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midway between each quantile and the next larger value, or inf."""
    values = np.append(np.sort(column), np.inf)
    quantiles = values[np.arange(1, num_bins + 1) * len(column) // num_bins]
    next_values = values[
        np.minimum(np.searchsorted(values, quantiles, "right"), len(column))
    ]
    return (quantiles + next_values) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_offsets: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and bin for each node in a level.

    The split bin is the last one sent to the left child; the highest bin means no split.
    """
    histogram_indices = binned + node_offsets * params.bins

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(column, weights, width * params.bins)
            for column in histogram_indices
        ]
        left = (
            np.reshape(histograms, (len(histogram_indices), width, -1))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left, left[..., -1:] - left])

    scores = (
        sum_left_right(gradients) ** 2 / (sum_left_right(hessians) + params.l2)
    ).sum(axis=0)
    is_valid_split = sum_left_right(None).min(axis=0) >= params.min_leaf_rows
    gains = ((scores - scores[..., -1:]) * is_valid_split).reshape(width, -1)
    best_splits = np.where(
        gains.max(axis=1) > 1e-9, gains.argmax(axis=1), params.bins - 1
    )
    return np.divmod(best_splits, params.bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
