"""Simple, unoptimized reference implementations used to validate two distributed models."""

import numpy as np
import pandas as pd

_TREES, _SAMPLE, _DEPTH = 200, 256, 8


def compute_isolation_scores(features: pd.DataFrame) -> pd.Series:
    """Return each row's anomaly score from a recursively built isolation forest."""
    points = features.to_numpy()
    rng = np.random.default_rng(1)
    samples = (rng.choice(points, _SAMPLE, replace=False) for _ in range(_TREES))
    mean_path_lengths = np.mean(
        [_path_lengths(sample, points, 0, rng) for sample in samples], axis=0
    )
    return pd.Series(
        2 ** (-mean_path_lengths / _average_path_length(_SAMPLE)), features.index
    )


def compute_regression_probabilities(
    features: pd.DataFrame, split: pd.DataFrame
) -> np.ndarray:
    """Return each row's probability from an L2 logistic regression solved by Newton's method."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    sample_weights = np.where(split.side == "train", split.class_weight, 0)
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(len(penalty))
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (sample_weights * (p - split.label))
            + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (sample_weights * p * (1 - p)) @ design_matrix + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return p


def _path_lengths(sample, points, depth, rng):
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == _DEPTH or len(splittable_features) == 0:
        return np.full(len(points), depth + _average_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    lengths = np.empty(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], threshold)
        child_sample = sample[compare(sample[:, feature], threshold)]
        lengths[mask] = _path_lengths(child_sample, points[mask], depth + 1, rng)
    return lengths


def _average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1.0
    return 2 * (np.log(size - 1) + np.euler_gamma - (size - 1) / size)
