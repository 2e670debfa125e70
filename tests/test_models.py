"""Tests for the train/test split, the three models and their ensemble, using production settings."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql.functions import count

from matchsieve.config import LEAGUE_FEATURES
from matchsieve.errors import MissingModelError, MissingTableError, UnusableInputError
from matchsieve.jobs import scoring, tables
from matchsieve.models import isolation_trees, registry
from matchsieve.models.examples import TrainingExamples
from matchsieve.models.labels import add_labels
from matchsieve.models.random_forest import RandomForest
from matchsieve.models.regression import Regression
from matchsieve.models.scaling import Scaling
from matchsieve.models.split import Split
from matchsieve.models.training_set import add_feature_vector
from matchsieve.plans import modelling, stages
from matchsieve.sources.warehouse import Warehouse
from tests import brute_force
from tests.laws import SCORE_COLUMNS, assert_score_invariants, roc_auc


@pytest.fixture(scope="module")
def trained(spark, medium_tables, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    stages.store_processed_league(warehouse, medium_tables)
    scoring.train_and_score(warehouse, run_id="first")
    return warehouse


@pytest.fixture(scope="module")
def scores(trained) -> pd.DataFrame:
    return to_pandas_by_row_id(trained.read(tables.LEAGUE_SCORES))


@pytest.fixture(scope="module")
def features(spark, medium_tables) -> pd.DataFrame:
    return to_pandas_by_row_id(modelling.standardized_features(spark, medium_tables))


@pytest.fixture(scope="module")
def split(spark, medium_tables) -> pd.DataFrame:
    return to_pandas_by_row_id(modelling.stratified_split(spark, medium_tables))


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


@pytest.mark.parametrize("sizes", [(200_003, 11), (6, 1)])
def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(
    spark, sizes
):
    df = spark.range(sum(sizes)).selectExpr("id", f"int(id >= {sizes[0]}) AS label")
    split = Split.draw(df, ["id"])
    assert Split.draw(df.repartition(3), ["id"]) == split

    split_pdf = split.add_sides(df).toPandas()
    test_pdf = split_pdf[split_pdf.side == "test"]
    train_pdf = split_pdf[split_pdf.side == "train"]
    assert list(test_pdf.groupby("label").size()) == [
        math.ceil(size / 5) for size in sizes
    ]
    if sizes[1] == 1:
        assert split_pdf[split_pdf.label == 1].class_weight.isna().all()
    else:
        weights = train_pdf.groupby("label").class_weight.sum()
        assert list(weights) == pytest.approx([len(train_pdf) / 2] * 2)
        assert test_pdf.id.mean() == pytest.approx(sizes[0] / 2, rel=0.01)


def test_scaling_skips_missing_features_and_zeroes_constant_features(spark):
    df = spark.range(9).selectExpr("0.1D AS flat", "if(id < 3, '3', 'junk') AS text")
    scaling = Scaling.fit(df, ["absent", "flat", "text"])
    scaled_pdf = scaling.standardize(df).toPandas()

    assert scaling.features == ["flat", "text"]
    assert (scaled_pdf.flat == 0).all()
    assert (scaled_pdf.text.mean(), scaled_pdf.text.std(ddof=0)) == pytest.approx(
        (0, 1)
    )
    with pytest.raises(UnusableInputError, match="none of the features"):
        Scaling.fit(df, ["absent"])
    with pytest.raises(UnusableInputError, match="flat"):
        scaling.standardize(df.drop("flat"))


def test_labels_fall_back_to_sum_of_flags(spark):
    df = spark.range(2).selectExpr(
        "1 AS flag_odds_movement",
        "1 AS flag_streak_break",
        "nullif(int(id), 0) AS flag_cards_anomaly",
    )
    assert [row.label for row in add_labels(df).collect()] == [0, 1]


def test_training_raises_on_single_positive_example(spark):
    df = spark.range(30).selectExpr("id AS row_id", "if(id = 0, 3, 0) AS total_flags")
    with pytest.raises(UnusableInputError, match="label 1 has 1"):
        TrainingExamples.prepare(df, ["total_flags"])


def test_isolation_tree_adjusts_path_length_for_duplicate_points():
    points = np.array([[0.0, 5.0]] * 7 + [[1.0, 5.0]])
    tree_arrays = [
        array[None]
        for array in isolation_trees.grow_tree(points, np.random.default_rng(0))
    ]
    path_lengths = isolation_trees.mean_path_lengths(points[-2:], *tree_arrays)
    assert list(path_lengths) == [1 + isolation_trees.expected_path_length(7), 1]


def test_isolation_forest_matches_reference_implementation(
    spark, medium_tables, features, scores
):
    anomalies_pdf = to_pandas_by_row_id(
        modelling.isolation_forest_anomalies(spark, medium_tables)
    )
    reference_scores = brute_force.compute_isolation_scores(features)

    score = anomalies_pdf.anomaly_score
    assert score.rank().corr(reference_scores.rank()) > 0.97
    assert (score - reference_scores).abs().mean() < 0.015
    assert anomalies_pdf.is_anomaly.equals(score > score.quantile(0.96))
    scaled_score = 100 * (
        1 - (score.max() - score) / (score.max() - score.min() + 1e-8)
    )
    assert np.allclose(scores.iso_score, scaled_score, atol=0.0051)


def test_logistic_regression_converges_to_reference_solution(
    spark, medium_tables, features, split
):
    predictions_pdf = to_pandas_by_row_id(
        modelling.logistic_regression_holdout(spark, medium_tables)
    )
    expected_probabilities = brute_force.compute_regression_probabilities(
        features, split
    )

    assert predictions_pdf.side.equals(split.side)
    assert np.allclose(
        predictions_pdf.fitted_probability, expected_probabilities, atol=1e-3
    )
    assert (
        predictions_pdf.predicted == (predictions_pdf.fitted_probability > 0.5)
    ).all()


def test_random_forest_is_accurate_on_holdout_and_reproducible(
    spark, medium_tables, scores
):
    predictions_pdf = to_pandas_by_row_id(
        modelling.random_forest_holdout(spark, medium_tables)
    )
    test_pdf = predictions_pdf[predictions_pdf.side == "test"]
    assert roc_auc(test_pdf.forest_probability, test_pdf.label) > 0.995
    assert np.allclose(
        100 * predictions_pdf.forest_probability, scores.rf_score, atol=0.0051
    )


def test_random_forest_leaves_have_at_least_five_training_rows(spark, medium_tables):
    matches_df = stages.materialize_model_inputs(spark, medium_tables, LEAGUE_FEATURES)
    examples = TrainingExamples.prepare(matches_df, LEAGUE_FEATURES)
    forest = RandomForest.fit(examples).model.setLeafCol("leaves")
    leaves_df = forest.transform(add_feature_vector(examples.train_side())).select(
        vector_to_array("leaves")
    )
    leaf_indices = np.array(leaves_df.toArrow()[0].to_pylist(), int)
    assert leaf_indices.shape == (examples.train_rows, 200)
    assert min(np.bincount(tree_leaves).min() for tree_leaves in leaf_indices.T) >= 5


def test_random_forest_is_confident_on_perfectly_separable_labels(spark):
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "if(id % 4 = 0, 3, 0) AS total_flags"
    )
    examples = TrainingExamples.prepare(df, ["total_flags"])
    predictions_df = (
        RandomForest.fit(examples)
        .add_probability(examples.rows, "p")
        .select("label", "p")
    )
    assert dict(predictions_df.distinct().collect()) == pytest.approx(
        {0: 0, 1: 1}, abs=0.01
    )


def test_scaling_handles_extreme_values_without_overflow(spark):
    df = spark.range(5).selectExpr("if(id = 0, 5e200D, 0) AS movement")
    scaled_df = Scaling.fit(df, ["movement"]).standardize(df)
    assert [row.movement for row in scaled_df.collect()] == pytest.approx(
        [2, *[-0.5] * 4]
    )


def test_random_forest_uses_balanced_class_weights(spark):
    # Suspicious matches are 30 percent of one half and 10 percent of the other.
    df = spark.range(100_000).selectExpr(
        "id AS row_id",
        "int(id < 50000) AS half",
        "if(id < 15000 OR id >= 95000, 3, 0) AS total_flags",
    )
    examples = TrainingExamples.prepare(df, ["half"])
    predictions_df = (
        RandomForest.fit(examples)
        .add_probability(examples.rows, "p")
        .select("half", "p")
    )
    expected = {
        1: (0.3 / 0.2) / (0.3 / 0.2 + 0.7 / 0.8),
        0: (0.1 / 0.2) / (0.1 / 0.2 + 0.9 / 0.8),
    }
    assert dict(predictions_df.distinct().collect()) == pytest.approx(
        expected, abs=0.05
    )


@pytest.mark.parametrize("kind", [RandomForest, Regression])
def test_classifiers_work_in_session_with_observed_metrics(spark, kind):
    df = (
        spark.newSession()
        .range(200)
        .selectExpr("id AS row_id", "id div 50 AS total_flags")
    )
    df.observe(Observation(), count("row_id")).count()
    examples = TrainingExamples.prepare(df, ["total_flags"])
    predictions_df = kind.fit(examples).add_probability(examples.rows, "p")
    assert predictions_df.where("int(p > 0.5) = label").count() == 200


def test_scores_satisfy_invariants(scores, features):
    assert scores.index.equals(features.index)
    assert_score_invariants(scores)
    assert roc_auc(scores.rf_score, scores.label) > 0.99
    assert roc_auc(scores.lr_score, scores.label) > 0.95
    scores_by_features = scores[SCORE_COLUMNS].groupby(
        [features[name] for name in features]
    )
    assert (scores_by_features.nunique() == 1).all(axis=None)


def test_training_writes_report_and_feature_importances(trained):
    report_prefix = f"{tables.TRAINING_REPORT}/league"
    assert trained.read(f"{report_prefix}/alert_distribution").count() == 4
    assert trained.read(f"{report_prefix}/top_suspicious_matches").count() == 20
    assert not trained.read(f"{report_prefix}/league_score_comparison").isEmpty()

    ranked_pdf = (
        registry.load_feature_importances(trained, "league")
        .toPandas()
        .sort_values("place")
    )
    importances = ranked_pdf.set_index("feature").importance
    assert set(importances.index) == set(LEAGUE_FEATURES)
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)
    assert (
        importances[
            ["odds_movement_abs_max", "flag_odds_movement", "total_goals"]
        ].sum()
        > 0.4
    )


def test_incomplete_save_keeps_previous_model_active(trained):
    active_model_path = registry.get_saved_model_path(trained, "league")
    registry.save_scaling(trained, "models/league/99999999-unfinished", Scaling({}))
    assert registry.get_saved_model_path(trained, "league") == active_model_path


def test_scoring_writes_nothing_when_table_or_model_is_missing(spark, warehouse):
    with pytest.raises(MissingTableError):
        scoring.score_with_saved_model(warehouse)
    warehouse.replace(tables.PROCESSED_LEAGUE, spark.range(1))
    with pytest.raises(MissingModelError):
        scoring.score_with_saved_model(warehouse)
    assert warehouse.files.names(warehouse.root) == ["processed"]


def test_cup_model_is_accurate_and_does_not_replace_league_model(
    medium_tables, trained
):
    league_model_path = registry.get_saved_model_path(trained, "league")
    stages.store_processed_cup(trained, medium_tables)
    cup_scores_pdf = scoring.train_and_score(trained, scoring.CUP_MODEL).toPandas()

    assert_score_invariants(cup_scores_pdf)
    assert roc_auc(cup_scores_pdf.integrity_score, cup_scores_pdf.label) > 0.9
    assert registry.get_saved_model_path(trained, "league") == league_model_path
    assert registry.load_model(trained, "cup").scaling.features == list(
        scoring.CUP_MODEL.features
    )
