"""Gradient-boosted trees for binary classification (Friedman, 2001), on a few dense features of a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from auditlake.llm.labelled import sigmoid

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees of equal depth, stored one per array row.

    Node ``i`` has left child ``2i`` and right child ``2i + 1``. Values above its threshold go right.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> BoostedTrees:
        """Fit the ensemble. Each tree is grown level-wise from histograms and takes a Newton step on the log loss."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        features, thresholds, leaves = np.zeros(
            (num_trees, 1 << depth), int
        ), *np.zeros((2, num_trees, 1 << depth))
        margins = np.full(len(labels), base_margin)
        row_indices = np.arange(len(labels))
        for tree in range(num_trees):
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            node = np.zeros(len(labels), int)
            for num_nodes in (1 << level for level in range(depth)):
                feature, split_bin = _best_splits(
                    bins + node * _BINS, num_nodes, residuals, hessians
                )
                features[tree, num_nodes : 2 * num_nodes] = feature
                thresholds[tree, num_nodes : 2 * num_nodes] = edges[feature, split_bin]
                node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
            steps = np.bincount(node, residuals, 1 << depth) / (
                np.bincount(node, hessians, 1 << depth) + 1
            )
            leaves[tree] = learning_rate * steps
            margins += leaves[tree, node]
        return cls(base_margin, features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of features."""
        margins = np.full(len(samples), self.base)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), int)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (
                    samples[row_indices, features[node]] > thresholds[node]
                )
            margins += leaves[node - len(leaves)]
        return margins


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges at midpoints between distinct values. Unused bins and the last bin are unbounded."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    node_bins: np.ndarray, num_nodes: int, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, values, num_nodes * _BINS).reshape(num_nodes, _BINS)
            for bins in node_bins
        ]
        return np.cumsum(np.stack(histograms, axis=1), axis=2)

    left_residual = cumulative_histograms(residuals)
    left_hessian = cumulative_histograms(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + 1) + right_residual**2 / (
        right_hessian + 1
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
