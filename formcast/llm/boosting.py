"""Histogram gradient boosting for binary classification, with trees stored in three arrays."""

from typing import NamedTuple

import numpy as np

_BINS = 255
_LEAF_L2_PENALTY = 1.0
_FEATURE_FRACTION = 0.5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. A sample goes right if its feature
    ``inputs[tree, n]`` exceeds ``thresholds[tree, n]``, which is infinite for nodes with no useful
    split. The values in ``leaves`` are added to the ``base`` log odds.
    """

    base: float
    inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        n_trees, n_splits = self.inputs.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(features, self.inputs[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``_BINS`` upper edges, midway between values at quantiles and padded with infinity."""
    sorted_values = np.sort(values)
    boundaries = np.flatnonzero(np.diff(sorted_values))
    if len(boundaries) >= _BINS:
        quantile_indices = np.searchsorted(
            boundaries, np.arange(1, _BINS) * len(values) / _BINS
        )
        boundaries = np.unique(
            boundaries[np.minimum(quantile_indices, len(boundaries) - 1)]
        )
    edges = (sorted_values[boundaries] + sorted_values[boundaries + 1]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins, nodes, n_nodes: int, gradients, hessians
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature (row of ``bins``) and last left bin per node in a level."""
    histogram_indices = nodes * _BINS + bins

    def left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * _BINS)
            for indices in histogram_indices
        ]
        return (
            np.reshape(histograms, (-1, n_nodes, _BINS)).swapaxes(0, 1).cumsum(axis=2)
        )

    def leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + _LEAF_L2_PENALTY)

    left = np.array([left_sums(gradients), left_sums(hessians)])
    total = left[..., -1:]
    gains = (leaf_gain(*left) + leaf_gain(*(total - left)) - leaf_gain(*total)).reshape(
        n_nodes, -1
    )
    split_features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return split_features, np.where(gains.max(axis=1) > 1e-9, split_bins, _BINS - 1)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees that minimise log loss by Newton boosting, each on a random half of the features.

    Features must be finite. The random seed is fixed. With no training rows, the model always
    predicts 0.5.
    """
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (n_trees, 2**depth - 1)
    leaves = np.zeros((n_trees, 2**depth))
    model = BoostedTrees(
        base_margin, np.zeros(split_shape, np.intp), np.zeros(split_shape), leaves
    )
    margins = np.full(len(features), base_margin)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[
            : max(2, round(_FEATURE_FRACTION * len(bins)))
        ]
        nodes = np.zeros(len(features), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            best_indices, split_bins = _find_best_splits(
                bins[sampled_features], nodes, n_nodes, gradients, hessians
            )
            split_features = sampled_features[best_indices]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.inputs[tree, level] = split_features
            model.thresholds[tree, level] = edges[split_features, split_bins]
            nodes = 2 * nodes + (
                bins[split_features[nodes], np.arange(len(features))]
                > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
        )
        leaves[tree] = (
            -learning_rate * gradient_sums / (hessian_sums + _LEAF_L2_PENALTY)
        )
        margins += leaves[tree, nodes]
    return model
