"""Tail probabilities for converting a precomputed test statistic to a p-value."""

import math
from statistics import NormalDist

import numpy as np
from numpy.polynomial.polynomial import polyval

# From this many degrees of freedom, Student's t is effectively the normal distribution.
_NORMAL_APPROX_MIN_DOF = 10**8

# Polynomial coefficients from Royston (1995), "A remark on algorithm AS 181", lowest power first:
# corrections for the two outermost weights, then the mean and log standard deviation of log(1 - W).
_ROYSTON_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_ROYSTON_PENULTIMATE_WEIGHT_COEFFS = (
    0.0,
    0.042981,
    -0.293762,
    -1.752461,
    5.682633,
    -3.582633,
)
_ROYSTON_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_ROYSTON_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def normal_sf(z: float) -> float:
    """Return the standard normal survival function, P(Z > z)."""
    return math.erfc(z / math.sqrt(2)) / 2


def chi_square_sf(statistic: float, dof: int) -> float:
    """Return the chi-square survival function, P(X > statistic), computed as a finite series."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    exponents = (i + dof % 2 / 2 for i in range(dof // 2))
    series_sum = sum(
        math.exp(p * math.log(half_stat) - half_stat - math.lgamma(p + 1))
        for p in exponents
    )
    return min(1.0, series_sum + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))


def student_t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value, P(|T| > |t|), under Student's t distribution."""
    if dof >= _NORMAL_APPROX_MIN_DOF:
        return 2 * normal_sf(abs(t))
    # The continued fraction converges quickly on one side of the mean, so use the nearer tail.
    if t * t * (dof + 2) > 3 * dof:
        return _incomplete_beta(dof / (dof + t * t), dof / 2, 0.5)
    return 1 - _incomplete_beta(t * t / (dof + t * t), 0.5, dof / 2)


def shapiro_wilk(sorted_values: np.ndarray) -> tuple[float, float]:
    """Return the Shapiro-Wilk W and p-value for 12 to 5000 sorted values that are not all equal."""
    n = len(sorted_values)
    normal = NormalDist()
    normal_scores = np.array(
        [normal.inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)]
    )

    corrections = [
        polyval(n**-0.5, c)
        for c in (_ROYSTON_PENULTIMATE_WEIGHT_COEFFS, _ROYSTON_LAST_WEIGHT_COEFFS)
    ]
    outer = normal_scores[-2:] / np.linalg.norm(normal_scores) + corrections
    inner = (
        normal_scores[2:-2]
        / np.linalg.norm(normal_scores[2:-2])
        * math.sqrt(1 - 2 * outer @ outer)
    )
    weights = np.concatenate([-outer[::-1], inner, outer])

    w = float(np.corrcoef(weights, sorted_values)[0, 1] ** 2)
    if w >= 1:
        return 1.0, 1.0
    mean = polyval(math.log(n), _ROYSTON_MEAN_COEFFS)
    std = math.exp(polyval(math.log(n), _ROYSTON_LOG_STD_COEFFS))
    return w, normal_sf((math.log(1 - w) - mean) / std)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Compute the regularised incomplete beta function by backward continued fraction evaluation."""
    if x <= 0:
        return 0.0
    fraction = 1.0
    for m in range(200 + math.isqrt(int(a + b)), -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
