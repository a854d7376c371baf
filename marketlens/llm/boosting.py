"""Gradient-boosted trees for binary classification.

The trees are symmetric (oblivious): all nodes at a level share the same split. Leaf indices can
therefore be computed with a few vectorized column comparisons, which is fast in NumPy.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble storing each tree's per-level split features and thresholds, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict positive-class log-odds for ``columns`` of shape (num_features, num_rows)."""
        logits = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_indices = np.zeros(columns.shape[1], np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_indices = 2 * leaf_indices + (columns[feature] > threshold)
            logits += leaves.take(leaf_indices)
        return logits


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 2.0,
) -> BoostedTrees:
    """Fit trees using histogram-based Newton boosting with logistic loss and per-tree feature subsampling."""
    bin_edges = np.quantile(
        columns, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=1, method="lower"
    ).T
    bin_edges[:, 0] = columns.min(axis=1)
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, columns)])
    rng = np.random.default_rng(0)
    splits_shape = (num_trees, depth)
    model = BoostedTrees(
        np.zeros(splits_shape, int),
        np.zeros(splits_shape, np.float32),
        np.zeros((num_trees, 2**depth)),
    )
    logits = np.zeros(len(labels))
    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-logits))
        derivatives = (labels - probs, probs * (1 - probs))
        sampled_features = rng.permutation(len(columns))[: (len(columns) + 1) // 2]
        leaf_indices = np.zeros(len(labels), np.int64)
        for level in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_indices * _NUM_BINS + binned[feature],
                    derivatives,
                    2**level,
                    l2_reg,
                )
                for feature in sampled_features
            ]
            best_candidate, split_bin = np.unravel_index(
                np.argmax(gains), np.shape(gains)
            )
            feature = model.features[tree, level] = sampled_features[best_candidate]
            model.thresholds[tree, level] = bin_edges[feature, split_bin]
            leaf_indices = 2 * leaf_indices + (binned[feature] > split_bin)
        gradient, hessian = (
            np.bincount(leaf_indices, derivative, 2**depth)
            for derivative in derivatives
        )
        model.leaves[tree] = learning_rate * gradient / (hessian + l2_reg)
        logits += model.leaves[tree, leaf_indices]
    return model


def _compute_split_gains(
    histogram_indices: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    num_nodes: int,
    l2_reg: float,
) -> np.ndarray:
    """Compute the gain of splitting at each bin boundary of one feature, summed over all nodes at a level."""
    gradient, hessian = (
        np.bincount(histogram_indices, d, num_nodes * _NUM_BINS)
        .reshape(num_nodes, _NUM_BINS)
        .cumsum(axis=1)
        for d in derivatives
    )
    right_gain = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + l2_reg
    )
    return (gradient**2 / (hessian + l2_reg) + right_gain).sum(axis=0)[:-1]
