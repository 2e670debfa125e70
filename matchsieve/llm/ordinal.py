"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

A single weight vector maps each row to a latent score, and ordered thresholds bin it into grades:
P(grade > k) = sigmoid(latent - thresholds[k]).
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 600
_LEARNING_RATE = 0.15
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99
_EPSILON = 1e-12


@dataclass(frozen=True)
class CooMatrix:
    """A sparse COO matrix with `height` rows and `values[i]` at (`rows[i]`, `columns[i]`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def exceedance_probabilities(latent: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each latent score and each threshold `k`."""
    return _sigmoid(latent[:, None] - thresholds)


def fit_cumulative_link(
    matrix: CooMatrix, grades: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `num_features` non-negative weights and ascending thresholds to `grades`.

    Minimises the negative log-likelihood plus an L1 `penalty` on the weights using projected Adam.
    Thresholds stay ordered because the gaps between them are learned in log space.
    """
    num_thresholds = max(int(grades.max(initial=0)), 1)
    parameters = np.zeros(num_features + num_thresholds)
    # Initialise the first threshold so that the lowest grade is the most likely by default.
    parameters[num_features] = 2.0
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = _gradient(parameters, matrix, grades, num_features)
        gradient[:num_features] += penalty
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        denominator = (
            np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + penalty + _EPSILON
        )
        parameters -= (
            _LEARNING_RATE
            * min(1.0, 3 - 3 * step / _NUM_ITERATIONS)
            * first_moment
            / denominator
        )
        parameters[:num_features] = np.maximum(parameters[:num_features], 0)
    return parameters[:num_features], _decode_thresholds(parameters[num_features:])


def _gradient(
    parameters: np.ndarray, matrix: CooMatrix, grades: np.ndarray, num_features: int
) -> np.ndarray:
    bounds = np.concatenate(
        [[-np.inf], _decode_thresholds(parameters[num_features:]), [np.inf]]
    )
    latent = matrix.times(parameters[:num_features])
    p_at_least = _sigmoid(latent - bounds[grades])
    p_above = _sigmoid(latent - bounds[grades + 1])

    # The likelihood p_at_least - p_above factors into p_at_least * (1 - p_above) * (1 - exp(-gap)).
    gap_term = 1 / np.expm1(np.clip(np.diff(bounds), _EPSILON, 700))[grades]
    grad_bounds = np.bincount(grades, 1 - p_at_least + gap_term, len(bounds))
    grad_bounds = grad_bounds - np.bincount(grades + 1, p_above + gap_term, len(bounds))
    grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
        1, np.exp(parameters[num_features + 1 :])
    )
    grad_latent = p_at_least + p_above - 1
    grad_weights = np.bincount(
        matrix.columns, matrix.values * grad_latent[matrix.rows], num_features
    )
    return np.concatenate([grad_weights, grad_gaps])


def _decode_thresholds(first_and_log_gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(first_and_log_gaps[0], np.exp(first_and_log_gaps[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
