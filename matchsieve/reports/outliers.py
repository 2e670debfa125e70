"""Outlier detection for clean matches using z-scores and interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from matchsieve.functions.numbers import double_literal, percent
from matchsieve.operators.distribution import (
    COUNT,
    MEAN,
    unpivot_to_series,
    frequency_table,
    quantile,
)
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    aggregate_exprs,
)
from matchsieve.schemas import MatchKeys

Z_SCORE_THRESHOLD = 2
IQR_MULTIPLIER = 1.5
MIN_VALUES = 10

VOLUME_METRICS = ("total_goals", "total_fouls", "total_corners")
COUNTED_METRICS = ("total_goals", "total_cards", "total_fouls", "odds_movement_abs_max")


def find_volume_outliers(
    matches: DataFrame, metrics: Sequence[str] = VOLUME_METRICS
) -> DataFrame:
    """Return one row per match and metric over two population standard deviations from the mean."""
    id_cols = MatchKeys.of(matches).ordinal
    metrics = existing_columns(matches, metrics)
    matches = materialize(matches.select(*id_cols, *metrics))
    stats = matches.selectExpr(
        *(f"array(avg({m}), stddev_pop({m}))" for m in metrics)
    ).first()
    stack_args = ", ".join(
        f"'{metric}', {metric}, try_divide({metric} - {double_literal(mean)}, {double_literal(stddev)})"
        for metric, (mean, stddev) in zip(metrics, stats, strict=True)
    )
    stack_expr = (
        f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value, z_score)"
    )
    return matches.selectExpr(*id_cols, stack_expr).filter(
        f"abs(z_score) > {Z_SCORE_THRESHOLD}"
    )


def outlier_counts(
    matches: DataFrame, metrics: Sequence[str] = COUNTED_METRICS
) -> DataFrame:
    """Return each metric's exact quartiles, IQR fences, and IQR and z-score outlier counts."""
    freq_df = frequency_table(
        unpivot_to_series(matches, {m: m for m in existing_columns(matches, metrics)})
    )
    stats_df = aggregate_exprs(
        freq_df.groupBy("series"),
        matches=COUNT,
        q1=quantile(0.25),
        q3=quantile(0.75),
        mean=MEAN,
        extent="nullif(max(value) - min(value), 0)",
    )
    stats_df = materialize(stats_df.filter(f"matches >= {MIN_VALUES}"))
    # Centre on the mean to avoid catastrophic cancellation; scale by the range to avoid overflow.
    scaled_variance = "sum(pow((value - mean) / extent, 2) * frequency) / matches"
    by_series = freq_df.join(broadcast(stats_df), "series").groupBy(stats_df.columns)
    stddev_df = aggregate_exprs(
        by_series, deviation=f"extent * sqrt({scaled_variance})"
    )
    bounds_df = with_exprs(
        stddev_df,
        lower_fence=f"q1 - {IQR_MULTIPLIER} * (q3 - q1)",
        upper_fence=f"q3 + {IQR_MULTIPLIER} * (q3 - q1)",
    )
    iqr_outlier_count = (
        "sum(if(value < lower_fence OR value > upper_fence, frequency, 0))"
    )
    z_outlier_count = (
        f"sum(if(abs(value - mean) > {Z_SCORE_THRESHOLD} * deviation, frequency, 0))"
    )
    joined_df = freq_df.join(broadcast(bounds_df), "series").withColumnRenamed(
        "series", "metric"
    )
    return aggregate_exprs(
        joined_df.groupBy(
            "metric", "matches", "q1", "q3", "lower_fence", "upper_fence"
        ),
        iqr_outliers=iqr_outlier_count,
        iqr_pct=percent(iqr_outlier_count, "matches"),
        z_outliers=z_outlier_count,
        z_pct=percent(z_outlier_count, "matches"),
    )
