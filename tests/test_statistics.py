"""Check statistical tests and estimates against brute-force results on the same data."""

import math

import numpy as np
import pandas as pd
import pytest

from matchsieve.functions import probability
from matchsieve.operators.frames import create_local_df
from matchsieve.plans import analysis, dashboard, stages
from matchsieve.reports import significance


def integrate_tail(density, start, width=400.0):
    x = np.linspace(start, start + width, 2_000_001)
    return float(np.trapezoid(density(x), x))


def chi_square_p_value(statistic, dof):
    log_normalizer = math.lgamma(dof / 2) + dof / 2 * math.log(2)
    return integrate_tail(
        lambda x: np.exp((dof / 2 - 1) * np.log(x) - x / 2 - log_normalizer), statistic
    )


def student_t_p_value(t, dof):
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 2 * integrate_tail(
        lambda x: scale * (1 + x * x / dof) ** (-(dof + 1) / 2), abs(t)
    )


@pytest.mark.parametrize(
    ("statistic", "dof"), [(3.841, 1), (0.4, 2), (20.0, 9), (260.0, 200)]
)
def test_chi_square_sf_matches_numerical_integration(statistic, dof):
    expected = chi_square_p_value(statistic, dof)
    assert probability.chi_square_sf(statistic, dof) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize("dof", [29, 1000, 10**6])
@pytest.mark.parametrize("t", [0.0, 0.3, -1.7, 1.75, 6.0])
def test_student_t_p_value_matches_numerical_integration(t, dof):
    assert probability.student_t_two_sided_p_value(t, dof) == pytest.approx(
        student_t_p_value(t, dof), rel=1e-6
    )


def test_shapiro_wilk_matches_published_weights_for_sample_size_20():
    # Table 5 of Shapiro and Wilk (1965), outermost weight first.
    weights = [
        0.4734,
        0.3211,
        0.2565,
        0.2085,
        0.1686,
        0.1334,
        0.1013,
        0.0711,
        0.0422,
        0.0140,
    ]
    values = np.sort(np.random.default_rng(0).exponential(size=20))
    w = np.dot(weights, (values[::-1] - values)[:10]) ** 2 / (20 * values.var())
    assert probability.shapiro_wilk(values)[0] == pytest.approx(w, abs=1e-3)


def test_shapiro_wilk_false_positive_rate_is_five_percent():
    samples = np.sort(np.random.default_rng(0).normal(size=(2000, 40)))
    rejection_rate = np.mean(
        [probability.shapiro_wilk(sample)[1] < 0.05 for sample in samples]
    )
    assert rejection_rate == pytest.approx(0.05, abs=0.015)


def test_shapiro_wilk_uses_representative_sample_of_large_input(spark, medium_tables):
    cleaned_df = stages.build_clean_league(spark, medium_tables)
    goals = np.sort(cleaned_df.select("total_goals").toPandas().total_goals)
    sample_indices = ((np.arange(5000) + 0.5) * len(goals) / 5000).astype(int)
    w, _ = probability.shapiro_wilk(goals[sample_indices])
    row = analysis.goals_shapiro_wilk(spark, medium_tables).first()
    assert (row.sample_size, row.w_statistic) == (5000, pytest.approx(w, abs=0.015))


def test_chi_square_applies_yates_correction_and_requires_two_columns(spark):
    def run_chi_square(rows):
        df = create_local_df(spark, rows, "ft_result string, ht_result_changed int")
        return significance.half_time_chi_square(df).first()

    observations = [("H", 0)] * 8 + [("H", 1)] * 2 + [("A", None)] * 2 + [("A", 1)] * 8
    assert (
        run_chi_square(observations).chi_square,
        run_chi_square(observations).dof,
    ) == (5.0, 1)
    assert run_chi_square([("H", 0), ("A", 0)])[3:] == (None,) * 4


def test_constant_columns_yield_no_significant_results(spark):
    df = spark.range(80).selectExpr(
        "id AS row_id",
        "string(id < 40) AS league_name",
        "int(id < 40) AS result_surprise",
        "0.1D AS odds_movement_abs_max",
        "2L AS total_goals",
        "id AS total_cards",
        "1 AS total_flags",
    )
    assert significance.movement_mann_whitney(df).first().p_value == 1
    assert significance.movement_mann_whitney(df.where("row_id < 50")).isEmpty()
    assert significance.league_flags_kruskal_wallis(df).isEmpty()
    assert significance.goals_shapiro_wilk(df).isEmpty()
    assert significance.goals_jarque_bera(df).first()[1:] == (None,) * 5
    assert significance.totals_spearman(df).first()[2:] == (80, None, None, None)


def test_approx_quantiles_are_within_rank_error(spark, medium_tables):
    movements = stages.build_clean_league(spark, medium_tables).select(
        "season", "odds_movement_abs_max"
    )
    movements = movements.toPandas().dropna()
    rows = analysis.approx_movement_quantiles(spark, medium_tables).collect()
    assert {row.season for row in rows} == {"all", *movements.season}
    for row in rows:
        group = (
            movements
            if row.season == "all"
            else movements[movements.season == row.season]
        )
        values = np.sort(group.odds_movement_abs_max)
        n = len(group)
        assert (row.matches, row.max_movement) == (n, values[-1])
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.95, 0.99), row[2:7], strict=True
        ):
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_scatter_sample_is_unbiased_and_includes_all_scores_per_match(
    spark, medium_tables
):
    join_keys = ["match_date", "home_team", "away_team"]
    eligible = stages.build_clean_league(spark, medium_tables).where(
        "odds_movement_abs_max IS NOT NULL"
    )
    eligible = eligible.select(
        "row_id", *join_keys, "odds_movement_abs_max", "total_goals"
    ).toPandas()
    joined = eligible.merge(
        stages.build_external_scores(spark, medium_tables).toPandas(), on=join_keys
    )
    sample = dashboard.odds_goals_scatter_sample(spark, medium_tables).toPandas()

    assert set(sample.sample_size) == {3000}
    assert (
        len(sample.merge(joined))
        == len(sample)
        == joined.row_id.isin(sample.row_id).sum()
    )
    scored_fraction = joined.row_id.nunique() / len(eligible)
    assert sample.row_id.nunique() / 3000 == pytest.approx(scored_fraction, abs=0.05)
    assert sample.total_goals.mean() == pytest.approx(
        joined.total_goals.mean(), abs=0.25
    )
