"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    damping: float = 1.0
    """The L2 penalty on leaf values."""
    split_share: float = 0.02
    """Sampling rate for a node's candidate splits. Low rates favour features with a wide margin."""
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees stored as flat arrays, with one row per tree.

    The children of node i are 2i + 1 (left) and 2i + 2 (right). A sample goes right if its value
    for the node's feature exceeds the threshold, which is infinite for nodes that do not split.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _logistic(
            self.prior
            + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimise logistic loss with one Newton step per tree. With no samples, the model predicts 0.5."""
    num_trees = params.trees if len(samples) else 0
    num_leaves = 2**params.depth
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((num_trees, num_leaves - 1), np.int64),
        thresholds=np.full((num_trees, num_leaves - 1), np.inf),
        leaves=np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return forest
    edges = _bin_edges(samples, params.bins)
    binned = np.stack([np.searchsorted(*feature) for feature in zip(edges, samples.T)])
    margins = np.full(len(samples), forest.prior)
    rng = np.random.default_rng(params.seed)
    for tree in range(num_trees):
        probabilities = _logistic(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        node_ids = np.zeros(len(samples), np.int64)
        for level in range(params.depth):
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            gains = _split_gains(
                binned, node_ids, 2**level, residuals, hessians, params
            )
            feature, split_bin = _best_splits(gains, params.split_share, rng)
            forest.features[tree, level_nodes] = feature
            forest.thresholds[tree, level_nodes] = edges[feature, split_bin]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], np.arange(len(samples))] > split_bin[node_ids]
            )
        weights = np.bincount(node_ids, hessians, num_leaves) + params.damping
        forest.leaves[tree] = (
            params.learning_rate
            * np.bincount(node_ids, residuals, num_leaves)
            / weights
        )
        margins += forest.leaves[tree, node_ids]
    return forest


def _bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the upper bin edges for each feature. The last edge is infinite.

    Half are quantiles. The rest are evenly spaced, so that a split can also fall in the gap
    between typical values and outliers.
    """
    quantiles = np.quantile(
        samples, np.linspace(0, 1, num_bins // 2, endpoint=False), axis=0
    )
    uniform_edges = np.linspace(
        samples.min(axis=0), samples.max(axis=0), num_bins - num_bins // 2 + 1
    )[1:]
    uniform_edges[-1] = np.inf
    return np.sort(np.concatenate([quantiles, uniform_edges]), axis=0).T


def _split_gains(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    """Compute the gain of splitting after each bin for one level, indexed by (node, feature, bin)."""
    num_bins = params.bins
    flat_indices = node_ids * num_bins + binned

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * num_bins)
            for indices in flat_indices
        ]
        return (
            np.reshape(histograms, (-1, num_nodes, num_bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.damping)

    left_sums = np.stack(
        [cumulative_histograms(residuals), cumulative_histograms(hessians)]
    )
    parent_sums = left_sums[..., -1:]
    return (
        score_leaf(*left_sums)
        + score_leaf(*(parent_sums - left_sums))
        - score_leaf(*parent_sums)
    )


def _best_splits(
    gains: np.ndarray, sampling_rate: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best randomly sampled split as (feature, last bin of the left child)."""
    num_nodes, _, num_bins = gains.shape
    gains = (gains * (rng.random(gains.shape) < sampling_rate)).reshape(num_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), num_bins - 1), num_bins
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
