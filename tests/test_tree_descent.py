"""Tests that isolation tree traversal evaluates shared paths once and matches per-point results."""

import numpy as np
import pyarrow as pa
import pytest

from matchsieve.models import isolation_trees
from matchsieve.models.isolation_trees import grow_tree, mean_path_lengths


def make_points_and_trees(
    num_points: int, num_binary: int, num_continuous: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    rng = np.random.default_rng(0)
    points = np.hstack(
        [
            rng.integers(2, size=(num_points, num_binary)),
            rng.random((num_points, num_continuous)),
        ]
    )
    trees = [grow_tree(rng.choice(points, 64), rng) for _ in range(5)]
    return points, [np.stack(arrays) for arrays in zip(*trees, strict=True)]


def reference_mean_path_length(point, features, thresholds, path_lengths) -> float:
    total, num_leaves = 0.0, features.shape[1]
    for tree in range(len(features)):
        node = 1
        while node < num_leaves:
            node = 2 * node + (point[features[tree, node]] > thresholds[tree, node])
        total += path_lengths[tree, node - num_leaves]
    return total / len(features)


@pytest.mark.parametrize("flags, prices", [(3, 1), (4, 0), (0, 1), (0, 4), (2, 2)])
def test_mean_path_lengths_match_reference_implementation(flags, prices):
    points, trees = make_points_and_trees(600, flags, prices)
    points[:64, -1] = trees[1][0]
    points[64:67, -1] = np.nan, -np.inf, -0.0
    for batch in (points, points[:1], points[:0]):
        assert mean_path_lengths(batch, *trees).tolist() == [
            reference_mean_path_length(point, *trees) for point in batch
        ]


def test_comparison_count_does_not_scale_with_point_count():
    lookup_sizes = []

    class CountingArray(np.ndarray):
        def take(self, nodes):
            lookup_sizes.append(len(nodes))
            return np.asarray(self).take(nodes)

    points, (features, thresholds, path_lengths) = make_points_and_trees(50_000, 3, 1)
    mean_path_lengths(points, features, thresholds.view(CountingArray), path_lengths)
    assert 0 < max(lookup_sizes) <= 2**3 * 64


def test_feature_blocks_contain_every_point_once_in_order(monkeypatch):
    monkeypatch.setattr(isolation_trees, "BLOCK_ROWS", 5)
    points = pa.array([[float(row), -1.0] for row in range(14)])
    batches = [points[:0], *(points[start : start + 3] for start in range(0, 14, 3))]
    blocks = list(isolation_trees.iter_feature_blocks(batches))
    assert [len(block) for block in blocks] == [6, 6, 2]
    assert np.concatenate(blocks).tolist() == points.to_pylist()
