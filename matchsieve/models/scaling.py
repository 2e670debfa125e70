"""Standardize model features to zero mean and unit variance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from matchsieve.errors import UnusableInputError
from matchsieve.functions.numbers import double_literal, finite_or_zero
from matchsieve.operators.frames import with_exprs, existing_columns

FEATURE_ARRAY = "_features"

# Divisor used to scale down values whose squares would overflow.
_OVERFLOW_SCALE = 2.0**600


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation, stored to scale new data consistently.

    Null, non-numeric and non-finite values are imputed as 0. Constant features use a standard
    deviation of 1.
    """

    moments: dict[str, tuple[float, float]]

    @staticmethod
    def fit(matches_df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute statistics for the `features` present in `matches_df`, in a single pass.

        A rounding difference in a mean can change a tree split, so the sums are made independent
        of row order. This keeps training runs exactly reproducible.
        """
        available = existing_columns(matches_df, features)
        if not available:
            raise UnusableInputError(
                f"The table has none of the features {list(features)}"
            )
        integer_columns = {
            name
            for name, data_type in matches_df.dtypes
            if data_type in ("int", "bigint")
        }

        def build_stats_expr(column: str) -> str:
            sum_fn = "sum({})".format if column in integer_columns else _stable_sum
            scaled = f"({column} / {double_literal(_OVERFLOW_SCALE)})"
            sum_exprs = [
                sum_fn(column),
                sum_fn(f"{column} * {column}"),
                f"sum({scaled})",
                f"sum({scaled} * {scaled})",
            ]
            return f"struct(count(*), min({column}), max({column}), {', '.join(sum_exprs)})"

        imputed_df = matches_df.selectExpr(
            *(f"{_impute_zero(feature)} AS {feature}" for feature in available)
        )
        stats = imputed_df.selectExpr(*map(build_stats_expr, available)).first()
        return Scaling(
            {
                name: _compute_mean_and_stddev(*row)
                for name, row in zip(available, stats, strict=True)
            }
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in model input order."""
        return list(self.moments)

    def standardize(self, matches_df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardized value."""
        return with_exprs(matches_df, self._scaled(matches_df))

    def add_feature_array(self, matches_df: DataFrame) -> DataFrame:
        """Assemble the standardized features into the `FEATURE_ARRAY` column."""
        scaled_exprs = ", ".join(self._scaled(matches_df).values())
        return with_exprs(matches_df, {FEATURE_ARRAY: f"array({scaled_exprs})"})

    def _scaled(self, matches_df: DataFrame) -> dict[str, str]:
        missing = sorted(set(self.features) - set(matches_df.columns))
        if missing:
            raise UnusableInputError(f"The table lacks the model's features {missing}")
        return {
            feature: f"({_impute_zero(feature)} - {double_literal(mean)}) / {double_literal(stddev)}"
            for feature, (mean, stddev) in self.moments.items()
        }


def _stable_sum(number: str) -> str:
    """Build a two-part SQL sum: multiples of 1/1024, which sum exactly, plus small residuals."""
    rounded = f"rint({number} * 1024) / 1024"
    return f"sum({rounded}) + sum({number} - {rounded})"


def _compute_mean_and_stddev(
    count: int, minimum: float, maximum: float, *sums: float
) -> tuple[float, float]:
    if minimum == maximum:
        return minimum or 0.0, 1.0
    scale, total, sum_squares = (
        (1, *sums[:2]) if math.isfinite(sums[1]) else (_OVERFLOW_SCALE, *sums[2:])
    )
    mean = Fraction(total) / count
    return (
        scale * float(mean),
        scale * math.sqrt(max(Fraction(sum_squares) / count - mean**2, 0)) or 1.0,
    )


def _impute_zero(feature: str) -> str:
    return finite_or_zero(f"try_cast({feature} AS double)")
