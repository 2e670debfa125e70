"""Exact quantiles, ranks and moments of a column, computed without collecting it on one node."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchsieve.functions.numbers import double_literal
from matchsieve.operators.frames import aggregate_exprs
from matchsieve.operators.ordering import with_running_total

# Aggregate expressions over a frequency table.
COUNT = "coalesce(sum(frequency), 0)"
MEAN = "sum(double(value) * frequency) / sum(frequency)"

# A value's average rank in its frequency table, minus the mean of all ranks.
CENTRED_RANK = "before + (frequency - total) / 2"


def unpivot_to_series(
    df: DataFrame, series_exprs: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot SQL expressions into (`series`, `value`) rows of doubles, dropping nulls."""
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in series_exprs.items()
    )
    unpivoted_df = df.selectExpr(
        *keep, f"stack({len(series_exprs)}, {stack_args}) AS (series, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def count_values(
    values_df: DataFrame, weight: str = "1", **extra_aggs: str
) -> DataFrame:
    """Group by `series` and `value`, computing the weighted `frequency` and any `extra_aggs`."""
    return aggregate_exprs(
        values_df.groupBy("series", "value"), frequency=f"sum({weight})", **extra_aggs
    )


def frequency_table(
    values_df: DataFrame, weight: str = "1", **extra_aggs: str
) -> DataFrame:
    """Return `count_values` with the count of smaller values (`before`) and `total` per series."""
    counts_df = count_values(values_df, weight, **extra_aggs)
    return with_running_total(counts_df, ["series"], ["value"], "frequency")


def mann_whitney_u(group_count: str) -> str:
    """Return an aggregate expression for the Mann-Whitney U statistic over a frequency table.

    The `group_count` column holds each value's frequency within the group being tested. U is the
    number of (in-group, out-of-group) pairs in which the in-group value is larger, with ties
    counting as half. It is derived from the rank sum, so no pairs are materialized.
    """
    num_pairs = f"double(sum({group_count})) * sum(frequency - {group_count})"
    return f"(sum({group_count} * ({CENTRED_RANK})) + {num_pairs} / 2)"


def quantile(probability: float) -> str:
    """Return a frequency table aggregate for the exact quantile, with linear interpolation."""
    position = f"{double_literal(probability)} * (total - 1)"
    lower = f"max(if(before <= floor({position}), value, NULL))"
    upper = f"max(if(before <= ceil({position}), value, NULL))"
    return f"({lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def exact_quantile(
    df: DataFrame, expr: str, probability: float, weight: str = "1"
) -> float | None:
    """Compute an exact quantile of `expr`, ignoring nulls and counting each row `weight` times."""
    values_df = unpivot_to_series(df, {"all": expr}, keep=[f"{weight} AS _weight"])
    frequency_df = frequency_table(values_df, "_weight")
    return aggregate_exprs(frequency_df, cut=quantile(probability)).first().cut


@dataclass(frozen=True)
class SummaryStats:
    """Mean and sample standard deviation of a column; None where they are undefined."""

    mean: float | None = None
    deviation: float | None = None

    @staticmethod
    def of(df: DataFrame, column: str) -> SummaryStats:
        """Compute the statistics of `column`, ignoring nulls. Both are None if it is missing."""
        if column not in df.columns:
            return SummaryStats()
        return SummaryStats(
            *df.selectExpr(f"avg({column})", f"stddev_samp({column})").first()
        )

    def z_score(self, expr: str) -> str:
        """Return SQL for the z-score of `expr`; null if the standard deviation is 0 or None."""
        return f"try_divide({expr} - {double_literal(self.mean)}, {double_literal(self.deviation)})"
