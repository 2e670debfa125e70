"""Tests for what a training run computes and materializes, with and without scoring all matches."""

from dataclasses import replace

from matchsieve.config import DEFAULT_MODEL_SETTINGS
from matchsieve.models import integrity
from matchsieve.operators.frames import materialize
from matchsieve.schemas import SCORE_COLUMNS
from tests.compare import assert_same_rows, rows_of


def test_evaluation_classifies_only_holdout_set(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    features = ["total_flags", "total_cards"]
    matches_df = spark.range(400).selectExpr(
        "id AS row_id", "id % 4 AS total_flags", "id % 11 AS total_cards"
    )
    settings = replace(DEFAULT_MODEL_SETTINGS, forest_trees=8, isolation_trees=8)
    with monkeypatch.context() as patch:
        patch.setattr(integrity, "materialize", materialize_spy)
        eval_run = integrity.train(matches_df, features, settings)
        holdout_metrics = rows_of(eval_run.holdout_quality)
    assert [df.count() for df in materialized_dfs if "rf_proba" in df.columns] == [80]
    assert [df.columns for df in materialized_dfs if df.count() == 400] == [["iso_raw"]]

    scoring_run = integrity.train(matches_df, features, settings, ["row_id"])
    assert_same_rows(holdout_metrics, rows_of(scoring_run.holdout_quality))
    assert_same_rows(eval_run.metrics().items(), scoring_run.metrics().items())
    assert_same_rows(
        *(
            rows_of(run.scores().select("row_id", *SCORE_COLUMNS))
            for run in (eval_run, scoring_run)
        )
    )


def test_scoring_all_matches_materializes_once_without_feature_columns(
    spark, monkeypatch
):
    materialized_columns = []
    monkeypatch.setattr(
        integrity,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    matches_df = spark.range(400).selectExpr("id AS row_id", "id % 4 AS total_flags")
    settings = replace(DEFAULT_MODEL_SETTINGS, forest_trees=8, isolation_trees=8)

    assert (
        integrity.train(matches_df, ["total_flags"], settings, ["row_id"])
        .scores()
        .count()
        == 400
    )
    assert materialized_columns == [
        ["row_id", "label", "side", "iso_raw", "rf_proba", "lr_proba"]
    ]
