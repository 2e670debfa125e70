"""Queries for labelling, model training, evaluation and scoring."""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.config import DEFAULT_MODEL_SETTINGS, LEAGUE_FEATURES
from matchsieve.jobs import run_log, scoring
from matchsieve.models import registry
from matchsieve.models.evaluation import (
    DECISION_THRESHOLD,
    compute_classification_metrics,
    join_outputs_with_labels,
)
from matchsieve.models.examples import TrainingExamples
from matchsieve.models.isolation_forest import IsolationForest, mark_anomalies
from matchsieve.models.labels import LABEL_RULES, add_labels
from matchsieve.models.random_forest import RandomForest
from matchsieve.models.regression import Regression
from matchsieve.models.scaling import Scaling
from matchsieve.models.split import Split
from matchsieve.operators.frames import materialize, ensure_min_parallelism
from matchsieve.operators.joins import hint_shuffle_join
from matchsieve.plans import stages
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS, SCORE_COLUMNS
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's training label and which of the three labelling rules triggered."""
    return add_labels(stages.materialize_model_inputs(spark, data_dir)).select(
        "row_id", *LABEL_RULES, "label"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's twelve model features, standardized to zero mean and unit variance."""
    matches = stages.materialize_model_inputs(spark, data_dir, LEAGUE_FEATURES)
    scaler = Scaling.fit(matches, LEAGUE_FEATURES)
    registry.save_scaling(Warehouse(spark), "scaling", scaler)
    return scaler.standardize(matches).select("row_id", *scaler.features)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches 80/20 into train and hold-out, stratified by label, with balanced class weights."""
    labelled_df = rule_labels(spark, data_dir).select("row_id", "label")
    return Split.draw(labelled_df, ["row_id"]).add_sides(labelled_df)


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score per match, and mark the top 4 percent as anomalies."""
    matches = stages.materialize_model_inputs(spark, data_dir, LEAGUE_FEATURES)
    features_df = Scaling.fit(matches, LEAGUE_FEATURES).add_feature_array(matches)
    anomaly_score = (
        IsolationForest.fit(features_df, ("row_id",))
        .anomaly_score()
        .alias("anomaly_score")
    )
    scored_df = materialize(
        ensure_min_parallelism(features_df, "row_id").select("row_id", anomaly_score)
    )
    return mark_anomalies(
        scored_df, "anomaly_score", DEFAULT_MODEL_SETTINGS.contamination
    )


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the train and hold-out sets."""
    return _fit_and_predict(RandomForest, "forest_probability", spark, data_dir)


def logistic_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions for the train and hold-out sets."""
    return _fit_and_predict(Regression, "fitted_probability", spark, data_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest feature importance."""
    warehouse = stages.create_warehouse_with_model(spark, data_dir)
    return registry.load_feature_importances(warehouse, scoring.LEAGUE_MODEL.prefix)


def training_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models, evaluate them on the hold-out set, and return the logged run metrics."""
    warehouse = Warehouse(spark)
    training = stages.train_league_model(spark, data_dir)
    run_id = run_log.log_run(
        warehouse, "training", training.parameters(), training.metrics()
    )
    return run_log.logged_metrics(warehouse, run_id)


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifiers and return their hold-out metrics for the normal and suspicious classes."""
    return stages.train_league_model(spark, data_dir).holdout_quality


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the league model, and assign each match a score and alert level."""
    warehouse = Warehouse(spark)
    stages.store_processed_league(warehouse, data_dir)
    scores = scoring.train_and_score(warehouse)
    return scores.select(
        "row_id",
        "season",
        "league_name",
        *MATCH_KEY,
        *RESULT_COLUMNS,
        "label",
        *SCORE_COLUMNS,
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score matches with a saved and reloaded model, and join the training run's scores."""
    warehouse = Warehouse(spark)
    stages.store_unnamed_league(warehouse, data_dir)
    training_scores = scoring.train_and_score(warehouse)
    training_scores = materialize(
        training_scores.selectExpr("row_id", "integrity_score AS trained_score")
    )
    rescored_df = scoring.score_with_saved_model(warehouse)
    return rescored_df.select("row_id", *MATCH_KEY, *SCORE_COLUMNS).join(
        hint_shuffle_join(training_scores), "row_id"
    )


def cup_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a separate model on the cup features, and score the cup matches."""
    warehouse = Warehouse(spark)
    stages.store_processed_cup(warehouse, data_dir)
    scores = scoring.train_and_score(warehouse, scoring.CUP_MODEL)
    return scores.select("event_id", "label", *SCORE_COLUMNS)


def what_if_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-entered match independently with the saved model."""
    entries = read_input(spark, data_dir, "whatif_entries")
    return scoring.score_what_if(
        stages.create_warehouse_with_model(spark, data_dir), entries
    )


def deployed_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an external model's stored probabilities against the current rule-based labels."""
    labelled_df = add_labels(
        stages.materialize_model_inputs(spark, data_dir, MATCH_KEY)
    )
    return compute_classification_metrics(
        join_outputs_with_labels(
            read_input(spark, data_dir, "model_outputs"), labelled_df
        )
    )


def _fit_and_predict(
    model_cls: type[RandomForest | Regression],
    probability_col: str,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    matches = stages.materialize_model_inputs(spark, data_dir, LEAGUE_FEATURES)
    examples = TrainingExamples.prepare(matches, LEAGUE_FEATURES)
    scored_df = model_cls.fit(examples).add_probability(
        ensure_min_parallelism(examples.rows, "row_id"), probability_col
    )
    prediction_expr = f"int({probability_col} > {DECISION_THRESHOLD}) AS predicted"
    return scored_df.selectExpr(
        "row_id", "label", "side", probability_col, prediction_expr
    )
