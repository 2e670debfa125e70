"""Statistical tests on cleaned matches.

Spark aggregates the matches into the few sums that each test statistic needs. Only those
aggregates are collected to the driver to compute the p-value.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from matchsieve.functions import probability
from matchsieve.operators.distribution import (
    CENTRED_RANK,
    COUNT,
    unpivot_to_series,
    frequency_table,
    mann_whitney_u,
    quantile,
)
from matchsieve.operators.frames import (
    with_exprs,
    create_local_df,
    materialize,
    existing_columns,
    aggregate_exprs,
)
from matchsieve.operators.sampling import draw_sample
from matchsieve.schemas import MatchKeys

SIGNIFICANCE_LEVEL = 0.05

# Smaller p-values are reported as 0.
NEGLIGIBLE_P = 1e-12

# Minimum sample size for each test.
MIN_SHAPIRO_MATCHES = 12
MIN_MANN_WHITNEY_GROUP = 11
MIN_KRUSKAL_WALLIS_GROUP = 31
MIN_SPEARMAN_MATCHES = 31

CORRELATED_TOTALS = ("total_goals", "total_cards", "total_fouls", "total_corners")

_TEST_RESULT_SCHEMA = "p_value double, significant boolean"


def goals_shapiro_wilk(
    matches: DataFrame, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Test goals for normality on a sample, since Shapiro-Wilk supports at most 5000 values."""
    key_columns = MatchKeys.of(matches).ordinal
    goals = materialize(matches.select(*key_columns, "total_goals"))
    sample = draw_sample(goals, key_columns, size, goals.count(), seed)
    counts = dict(sorted(sample.groupBy("total_goals").count().collect()))
    sorted_goals = np.repeat(list(counts), list(counts.values()))

    rows = []
    if len(sorted_goals) >= MIN_SHAPIRO_MATCHES and len(counts) > 1:
        w, p_value = probability.shapiro_wilk(sorted_goals)
        rows.append((len(sorted_goals), w, p_value, p_value > SIGNIFICANCE_LEVEL))
    schema = "sample_size bigint, w_statistic double, p_value double, is_normal boolean"
    return create_local_df(matches.sparkSession, rows, schema)


def goals_jarque_bera(matches: DataFrame) -> DataFrame:
    """Test goals for normality using the skewness and kurtosis of all matches."""
    has_variance = "min(total_goals) < max(total_goals)"
    moments = aggregate_exprs(
        matches,
        matches="count(*)",
        goals_skewness=f"if({has_variance}, skewness(total_goals), NULL)",
        excess_kurtosis=f"if({has_variance}, kurtosis(total_goals), NULL)",
    )
    statistic_df = with_exprs(
        moments,
        jb_statistic="matches / 6 * (pow(goals_skewness, 2) + pow(excess_kurtosis, 2) / 4)",
    )
    p_value_expr = "exp(-jb_statistic / 2)"
    return with_exprs(
        statistic_df,
        p_value=f"if({p_value_expr} < {NEGLIGIBLE_P}, 0, {p_value_expr})",
        is_normal=f"{p_value_expr} > {SIGNIFICANCE_LEVEL}",
    )


def movement_mann_whitney(matches: DataFrame) -> DataFrame:
    """Test whether odds movement differs between surprise and expected results."""
    series = {
        "pooled": "odds_movement_abs_max",
        "surprise": "if(result_surprise = 1, odds_movement_abs_max, NULL)",
        "expected": "if(result_surprise = 0, odds_movement_abs_max, NULL)",
    }
    values = unpivot_to_series(matches, series, keep=["result_surprise"])
    summaries = aggregate_exprs(
        frequency_table(values, surprises="sum(result_surprise)").groupBy("series"),
        size=COUNT,
        median=quantile(0.5),
        u=mann_whitney_u("surprises"),
        rank_squares=f"sum(frequency * pow({CENTRED_RANK}, 2))",
    ).filter(f"size >= {MIN_MANN_WHITNEY_GROUP}")
    summary_by_series = {row.series: row for row in summaries.collect()}

    rows = []
    if len(summary_by_series) == len(series):
        pooled, surprise, expected = (summary_by_series[name] for name in series)
        num_pairs = surprise.size * expected.size
        # Computing the rank-sum variance from the observed ranks already corrects for ties.
        variance = num_pairs / (pooled.size * (pooled.size - 1)) * pooled.rank_squares
        deviation = abs(pooled.u - num_pairs / 2) - 0.5
        p_value = (
            2 * probability.normal_sf(deviation / math.sqrt(variance))
            if variance
            else 1.0
        )
        medians = (surprise.median, expected.median)
        rows.append(
            (
                surprise.size,
                expected.size,
                pooled.u,
                *_evaluate_significance(p_value),
                *medians,
            )
        )
    schema = (
        f"n_surprise bigint, n_expected bigint, u_statistic double, {_TEST_RESULT_SCHEMA}, "
        "median_surprise double, median_expected double"
    )
    return create_local_df(matches.sparkSession, rows, schema)


def league_flags_kruskal_wallis(matches: DataFrame, weight: str = "1") -> DataFrame:
    """Test whether flag counts differ between leagues, counting each row as `weight` matches."""
    flag_counts = aggregate_exprs(
        matches.groupBy("league_name", "total_flags"), count=f"sum({weight})"
    )
    # Each league has at most one row per distinct flag count, so the window partitions are small.
    with_league_size = with_exprs(
        flag_counts, league_size="sum(count) OVER (PARTITION BY league_name)"
    )
    flag_counts = materialize(
        unpivot_to_series(
            with_league_size.filter(f"league_size >= {MIN_KRUSKAL_WALLIS_GROUP}"),
            {"flags": "total_flags"},
            keep=["league_name", "count"],
        )
    )
    league_stats = aggregate_exprs(
        flag_counts.join(
            _compute_centred_ranks(flag_counts), ["series", "value"]
        ).groupBy("league_name"),
        size="sum(count)",
        rank_sum="sum(count * rank)",
        rank_squares="sum(count * rank * rank)",
    )
    # Compute H from the between-league share of the rank variance; this form corrects for ties.
    statistic_df = aggregate_exprs(
        league_stats,
        leagues="count(*)",
        matches="sum(size)",
        h="(sum(size) - 1) * try_divide(sum(rank_sum * rank_sum / size), sum(rank_squares))",
    ).filter("leagues >= 2 AND h IS NOT NULL")

    rows = [
        (
            n_groups,
            size,
            h,
            n_groups - 1,
            *_evaluate_significance(probability.chi_square_sf(h, n_groups - 1)),
        )
        for n_groups, size, h in statistic_df.collect()
    ]
    schema = f"league_count bigint, matches bigint, h_statistic double, dof bigint, {_TEST_RESULT_SCHEMA}"
    return create_local_df(matches.sparkSession, rows, schema)


def half_time_chi_square(matches: DataFrame) -> DataFrame:
    """Cross-tabulate final result by half-time change and run Pearson's independence test."""
    crosstab = aggregate_exprs(
        matches.groupBy("ft_result"),
        unchanged="count_if(ht_result_changed IS DISTINCT FROM 1)",
        changed="count_if(ht_result_changed = 1)",
    ).collect()
    observed = np.array([(row.unchanged, row.changed) for row in crosstab], dtype=float)

    test_result = (None, None, None, None)
    if len(crosstab) >= 2 and observed.sum(axis=0).all():
        dof = len(crosstab) - 1
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        yates_correction = 0.5 if dof == 1 else 0
        deviations = np.maximum(np.abs(observed - expected) - yates_correction, 0)
        chi_square = math.fsum((deviations**2 / expected).flat)
        test_result = (
            chi_square,
            dof,
            *_evaluate_significance(probability.chi_square_sf(chi_square, dof)),
        )
    schema = (
        "ft_result string, unchanged bigint, changed bigint, "
        f"chi_square double, dof int, {_TEST_RESULT_SCHEMA}"
    )
    return create_local_df(
        matches.sparkSession, [(*row, *test_result) for row in crosstab], schema
    )


def totals_spearman(
    matches: DataFrame, metrics: Sequence[str] = CORRELATED_TOTALS
) -> DataFrame:
    """Compute Spearman's correlation for each metric pair, over matches where both are non-null.

    Matches are pre-aggregated by value pair, so only the distinct combinations are ranked.
    """
    pairs = [
        f"'{a}', '{b}', {a}, {b}"
        for a, b in combinations(existing_columns(matches, metrics), 2)
    ]
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (metric_a, metric_b, a, b)"
    )
    values = matches.selectExpr(stack_expr).filter("a IS NOT NULL AND b IS NOT NULL")
    pair_counts = with_exprs(
        materialize(values.groupBy(*values.columns).count()),
        series_a="concat(metric_a, ' with ', metric_b)",
        series_b="concat(metric_b, ' with ', metric_a)",
    )
    ranks = _compute_centred_ranks(
        pair_counts.selectExpr(
            "stack(2, series_a, a, series_b, b) AS (series, value)", "count"
        )
    )
    for axis in "ab":
        join_keys = [f"series_{axis}", axis]
        pair_counts = pair_counts.join(
            ranks.toDF(*join_keys, f"rank_{axis}"), join_keys
        )
    denominator = "sqrt(sum(count * rank_a * rank_a) * sum(count * rank_b * rank_b))"
    correlations = aggregate_exprs(
        pair_counts.groupBy("metric_a", "metric_b"),
        matches="sum(count)",
        rho=f"try_divide(sum(count * rank_a * rank_b), {denominator})",
    ).filter(f"matches >= {MIN_SPEARMAN_MATCHES}")

    rows = [
        (*row, *_correlation_significance(row.rho, row.matches))
        for row in correlations.collect()
    ]
    schema = f"metric_a string, metric_b string, matches bigint, rho double, {_TEST_RESULT_SCHEMA}"
    return create_local_df(matches.sparkSession, rows, schema)


def _compute_centred_ranks(value_counts: DataFrame) -> DataFrame:
    frequencies = frequency_table(value_counts, weight="count")
    return frequencies.selectExpr("series", "value", f"{CENTRED_RANK} AS rank")


def _correlation_significance(
    rho: float | None, size: int
) -> tuple[float | None, bool | None]:
    if rho is None:
        return None, None
    if abs(rho) >= 1:
        return _evaluate_significance(0.0)
    t = rho * math.sqrt((size - 2) / (1 - rho * rho))
    return _evaluate_significance(probability.student_t_two_sided_p_value(t, size - 2))


def _evaluate_significance(p_value: float) -> tuple[float, bool]:
    return (
        0.0 if p_value < NEGLIGIBLE_P else min(p_value, 1.0)
    ), p_value < SIGNIFICANCE_LEVEL
