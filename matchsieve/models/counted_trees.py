"""NumPy routines that run on executors to train random forest trees from per-cell counts.

Trees use the same array layout as in `isolation_trees`, with bin indices as thresholds.
"""

import math

import numpy as np

# Impurity decreases below this value, per unit of weight, are treated as rounding error.
_MIN_GAIN = 1e-14


def to_cells(points: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Pack each point's bin indices into one key. A value on an edge goes to the lower bin."""
    bins = np.empty(points.shape, np.uint8)
    for feature, edges in enumerate(bin_edges):
        bins[:, feature] = np.searchsorted(edges, points[:, feature])
    return bins.view(f"V{len(bin_edges)}").ravel()


def grow_tree(
    bins: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    class_weights: np.ndarray,
    depth: int,
    min_leaf: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a decision tree on binned features, where row `i` of `bins` represents `counts[i]` matches.

    Each node considers sqrt(number of features) candidates. Returns each node's split feature and
    last bin of its left branch, each leaf's probability, and each feature's impurity decrease.
    """
    num_features = bins.shape[1]
    num_bins = int(bins.max()) + 1
    num_candidates = math.ceil(math.sqrt(num_features))
    features = np.zeros(1 << depth, np.int32)
    last_bins = np.full(1 << depth, np.inf)
    decreases = np.zeros(num_features)

    def impurity(class_counts: np.ndarray) -> np.ndarray:
        negatives = class_counts[0] * class_weights[0]
        positives = class_counts[1] * class_weights[1]
        return (
            negatives
            * positives
            / np.maximum(negatives + positives, np.finfo(float).tiny)
        )

    row_offsets, nodes = np.arange(len(bins)) * num_features, np.zeros(
        len(bins), np.intp
    )
    should_split = np.ones(1, bool)
    for num_nodes in (1 << level for level in range(depth)):
        candidates = rng.permuted(
            np.tile(np.arange(num_features), (num_nodes, 1)), axis=1
        )[:, :num_candidates]
        hist_offsets = (labels * num_nodes + nodes) * num_bins
        hist_indices = (
            hist_offsets + bins.take(row_offsets + feature.take(nodes))
            for feature in candidates.T
        )
        histograms = [
            np.bincount(indices, counts, 2 * num_nodes * num_bins)
            for indices in hist_indices
        ]

        # Axes: label, node, candidate feature, last bin of the left branch.
        left = np.stack(
            [hist.reshape(2, num_nodes, -1) for hist in histograms], 2
        ).cumsum(3)
        parent = left[..., -1:]
        gains = impurity(parent) - impurity(left) - impurity(parent - left)
        gains[np.minimum(left.sum(0), (parent - left).sum(0)) < min_leaf] = 0
        best_candidate, last_bin = np.divmod(
            gains.reshape(num_nodes, -1).argmax(1), num_bins
        )
        gain, feature = (
            gains.max((1, 2)),
            candidates[np.arange(num_nodes), best_candidate],
        )

        should_split &= gain > _MIN_GAIN * (class_weights @ parent[:, :, 0, 0])
        last_bin = np.where(should_split, last_bin, np.inf)
        features[num_nodes : 2 * num_nodes], last_bins[num_nodes : 2 * num_nodes] = (
            feature,
            last_bin,
        )
        decreases += np.bincount(feature, gain * should_split, num_features)
        nodes = 2 * nodes + (
            bins.take(row_offsets + feature.take(nodes)) > last_bin.take(nodes)
        )
        should_split = should_split.repeat(2)

    weights = counts * class_weights[labels]
    positives, total = (
        np.bincount(nodes, values, 1 << depth) for values in (weights * labels, weights)
    )
    return features, last_bins, positives / np.where(total > 0, total, 1), decreases
