"""SQL expressions for decimal betting odds and match results."""

from collections.abc import Sequence

from matchsieve.functions.numbers import (
    finite_or_null,
    finite_or_zero,
    indicator,
    is_finite,
)

# Probabilities within this tolerance are treated as tied when selecting the favourite.
_TIE_TOLERANCE = "1e-12"


def mean_price(prices: Sequence[str]) -> str:
    """Return the mean of the finite `prices`, or null if there are none.

    The lambda keeps Spark from fusing this projection with adjacent ones in whole-stage codegen,
    where the odds features would generate a method too large for the JVM to compile. Lambdas are
    interpreted, though, so only the first price uses one.
    """
    sum_expr = " + ".join(map(finite_or_zero, prices))
    first_is_finite = f"exists(array({prices[0]}), price -> {is_finite('price')})"
    count_expr = " + ".join(
        map(indicator, [first_is_finite, *map(is_finite, prices[1:])])
    )
    return f"try_divide({sum_expr}, {count_expr})"


def movement(opening: str, closing: str) -> str:
    """Return the relative price change, or null unless both are finite and `opening` is non-zero."""
    return finite_or_null(f"try_divide({closing} - {opening}, {opening})")


def favourite(home_prob: str, draw_prob: str, away_prob: str) -> str:
    """Return the most probable outcome (H, D or A), breaking ties in favour of H, then D."""
    max_prob = f"greatest({home_prob}, {draw_prob}, {away_prob})"
    return f"""CASE WHEN {max_prob} - {home_prob} <= {_TIE_TOLERANCE} THEN 'H'
                    WHEN {max_prob} - {draw_prob} <= {_TIE_TOLERANCE} THEN 'D'
                    WHEN {away_prob} IS NOT NULL THEN 'A' END"""


def result_from_goals(home_goals: str, away_goals: str) -> str:
    """Derive the result code (H, D or A) from non-null goal counts."""
    return f"""CASE WHEN {home_goals} > {away_goals} THEN 'H'
                    WHEN {home_goals} < {away_goals} THEN 'A' ELSE 'D' END"""
