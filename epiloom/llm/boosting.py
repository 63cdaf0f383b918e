"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """An ensemble of complete, equal-depth binary trees, one per array row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right when its ``feature`` exceeds the ``threshold``, which is infinite for nodes that
    do not split. ``value`` holds each leaf's contribution to the log-odds, which is added to ``base``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1. Traversal is vectorized over samples and trees at each level."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (samples[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return _logistic(self.base + self.value[tree, node - n_internal].sum(axis=1))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    n_bins: int = 64,
    feature_fraction: float = 0.5,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit the trees by minimising logistic loss with Newton steps. With no samples, the model always predicts 0.5.

    Each tree uses a random ``feature_fraction`` of the features so that no single feature dominates.
    """
    n_internal = 2**depth - 1
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, n_internal)
    model = BoostedTrees(
        base,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    edges = np.array([_bin_edges(column, n_bins) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)],
        np.min_scalar_type(n_bins),
    )
    rng = np.random.default_rng(0)
    margin = np.full(len(samples), base)
    for tree in range(n_trees):
        probability = _logistic(margin)
        gradient = labels - probability
        hessian = probability * (1 - probability)
        feature_subset = rng.permutation(len(bins))[
            : max(1, round(feature_fraction * len(bins)))
        ]
        node = np.zeros(len(samples), np.int64)
        for level in range(depth):
            hist_shape = (2**level, n_bins)
            best, split_bin, is_split = _find_best_splits(
                bins[feature_subset], node, hist_shape, gradient, hessian, l2_penalty
            )
            feature = feature_subset[best]
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.feature[tree, nodes] = feature
            model.threshold[tree, nodes] = np.where(
                is_split, edges[feature, split_bin], np.inf
            )
            node = 2 * node + (
                is_split[node]
                & (bins[feature[node], np.arange(len(samples))] > split_bin[node])
            )
        step = np.bincount(node, gradient, n_internal + 1) / (
            np.bincount(node, hessian, n_internal + 1) + l2_penalty
        )
        model.value[tree] = learning_rate * step
        margin += model.value[tree, node]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values).astype(float)
    indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    )
    return (
        distinct[indices] + distinct[np.minimum(indices + 1, len(distinct) - 1)]
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    hist_shape: tuple[int, int],
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each node in a level, the best feature, the left child's last bin and whether the gain is positive."""
    n_nodes, n_bins = hist_shape
    histograms = np.empty((2, n_nodes, len(bins), n_bins))
    for feature, column in enumerate(bins):
        flat_index = node * n_bins + column
        for histogram, weights in zip(histograms, (gradient, hessian)):
            histogram[:, feature] = np.bincount(
                flat_index, weights, n_nodes * n_bins
            ).reshape(hist_shape)
    cumulative = histograms.cumsum(axis=3)
    left = cumulative[..., :-1]
    total = cumulative[..., -1:]

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + l2_penalty)

    gain = (leaf_score(left) + leaf_score(total - left) - leaf_score(total)).reshape(
        n_nodes, -1
    )
    return *np.divmod(gain.argmax(axis=1), n_bins - 1), gain.max(axis=1) > 1e-6


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
