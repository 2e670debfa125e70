"""Tests for the price features under Spark's default session configuration."""

import re

from matchsieve.functions.odds import mean_price
from matchsieve.operators.features import add_odds_consensus
from matchsieve.schemas import OUTCOMES, PRICE_SOURCES
from tests.compare import get_physical_plan, rows_of


def test_mean_prices_are_excluded_from_whole_stage_codegen(spark, capsys):
    quote_exprs = ["id + 2D", "id + 4D", "double('nan')", "double('inf')"]
    exprs_by_source = dict(zip(PRICE_SOURCES, quote_exprs, strict=False))
    price_exprs = [
        f"{exprs_by_source.get(source, 'double(NULL)')} AS {source}_{outcome}"
        for source in PRICE_SOURCES
        for outcome in OUTCOMES
    ]
    df = spark.newSession().range(1).selectExpr("'H' AS ft_result", *price_exprs)
    means_df = add_odds_consensus(df).select("avg_odds_home")
    means_df.explain()
    [plan_node] = [
        line for line in capsys.readouterr().out.splitlines() if "avg_odds_home" in line
    ]
    assert plan_node.startswith("Project"), "a fused step starts with an asterisk"
    assert means_df.first().avg_odds_home == 3


def test_mean_price_evaluates_only_one_price_in_interpreted_mode(spark):
    quotes = [
        (None, 2.0, 4.0),
        (float("nan"), 5.0, None),
        (1.0, float("inf"), 3.0),
        (None,) * 3,
    ]
    df = spark.createDataFrame(quotes, "a double, b double, c double")
    means_df = df.selectExpr(f"{mean_price(df.columns)} AS mean")
    assert rows_of(means_df) == [(3,), (5,), (2,), (None,)]
    assert re.search(r"array\(a#\d+\), lambdafunction", get_physical_plan(means_df))
