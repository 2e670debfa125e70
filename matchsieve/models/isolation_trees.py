"""NumPy routines for fitting and scoring isolation trees (Liu, Ting and Zhou, 2008).

A tree is stored as a complete binary tree: node 1 is the root, and node `i` has the children
`2i` and `2i + 1`. A node that does not split sends every point left, so all paths have the same
length and traversal can be vectorized over a batch of points.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Larger blocks let more points share a traversal path.
BLOCK_ROWS = 150_000


def expected_path_length(size: int) -> float:
    """Return the mean depth at which a point is isolated in a sample of `size` points."""
    if size <= 2:
        return float(max(size - 1, 0))
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def grow_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split `points` randomly and return node features, node thresholds and leaf path lengths."""
    num_leaves = 1 << (len(points) - 1).bit_length()
    features = np.zeros(num_leaves, dtype=np.int32)
    thresholds = np.full(num_leaves, np.inf)
    path_lengths = np.zeros(num_leaves)

    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        candidates = (
            np.flatnonzero(np.ptp(node_points, axis=0))
            if node < num_leaves and len(node_points) > 1
            else []
        )
        if len(candidates) == 0:
            leftmost_leaf = node * (num_leaves >> depth) - num_leaves
            path_lengths[leftmost_leaf] = depth + expected_path_length(len(node_points))
            continue
        features[node] = candidates[rng.integers(len(candidates))]
        values = node_points[:, features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        goes_right = values > thresholds[node]
        stack.append((2 * node, depth + 1, node_points[~goes_right]))
        stack.append((2 * node + 1, depth + 1, node_points[goes_right]))
    return features, thresholds, path_lengths


def mean_path_lengths(
    points: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each point's mean path length over all trees. The tree arrays have one row per tree.

    Most features are flags or small counts. Points with equal values for those features traverse a
    tree as one run, sorted by the highest-cardinality feature. A run is split only at a node whose
    threshold falls within its range.
    """
    num_trees, num_leaves = features.shape
    num_points, num_features = points.shape
    sort_feature = np.argmax(
        [len(np.unique(column)) for column in points[:: num_points // 1024 + 1].T]
    )
    group_columns = [
        column for feature, column in enumerate(points.T) if feature != sort_feature
    ]
    # Treat NaN as -inf, since both go left at every node.
    sort_values = np.fmax(points[:, sort_feature], -np.inf)
    order = np.lexsort([sort_values, *group_columns])
    points, sort_values = points[order], sort_values[order]
    is_boundary = np.ones(num_points + 1, bool)
    is_boundary[1:-1] = np.delete(points[1:] != points[:-1], sort_feature, axis=1).any(
        axis=1
    )
    bounds = np.flatnonzero(is_boundary)
    unique_values, ranks = np.unique(sort_values, return_inverse=True)
    group_keys = is_boundary[:-1].cumsum() * len(unique_values)
    keys = group_keys + ranks

    total_lengths = np.zeros(num_points)
    for tree in range(num_trees):
        tree_features = features[tree].astype(np.intp)
        tree_thresholds = thresholds[tree]
        sort_thresholds = np.where(
            tree_features == sort_feature, tree_thresholds, np.inf
        )
        first_right_rank = np.searchsorted(unique_values, sort_thresholds, "right")
        starts = bounds[:-1]
        ends = bounds[1:]
        nodes = np.ones(len(bounds) - 1, np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            threshold = sort_thresholds.take(nodes)
            split_runs = np.flatnonzero(
                (sort_values.take(starts) <= threshold)
                & (threshold < sort_values.take(ends - 1))
            )
            split_offsets = np.searchsorted(
                keys,
                group_keys[starts[split_runs]] + first_right_rank[nodes[split_runs]],
            )
            starts = np.append(starts, split_offsets)
            nodes = np.append(nodes, nodes[split_runs])
            ends = np.append(ends, ends[split_runs])
            ends[split_runs] = split_offsets
            goes_right = points.take(
                starts * num_features + tree_features.take(nodes)
            ) > tree_thresholds.take(nodes)
            nodes = 2 * nodes + goes_right
        run_order = np.argsort(starts, kind="stable")
        total_lengths += (
            path_lengths[tree]
            .take(nodes[run_order] - num_leaves)
            .repeat((ends - starts)[run_order])
        )

    means = np.empty(num_points)
    means[order] = total_lengths / num_trees
    return means


def iter_feature_blocks(batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Concatenate consecutive `batches` into feature matrices of about `BLOCK_ROWS` rows."""
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch.flatten().to_numpy().reshape(len(batch), -1))
        row_count += len(batch)
        if row_count >= BLOCK_ROWS:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield np.concatenate(buffer)
