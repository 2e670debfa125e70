"""The integrity model: an ensemble of isolation forest, random forest and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_MODEL_SETTINGS, ENSEMBLE_WEIGHTS, ModelSettings
from matchsieve.models.evaluation import compute_classification_metrics
from matchsieve.models.examples import TrainingExamples
from matchsieve.models.isolation_forest import IsolationForest, mark_anomalies
from matchsieve.models.random_forest import SHORT_HISTORY_ROWS, RandomForest
from matchsieve.models.regression import Regression
from matchsieve.models.scaling import FEATURE_ARRAY, Scaling
from matchsieve.operators.distribution import SummaryStats
from matchsieve.operators.ensemble import AnomalyRange, add_scores
from matchsieve.operators.frames import (
    has_columns,
    materialize,
    existing_columns,
    ensure_min_parallelism,
)
from matchsieve.session import run_concurrently

# Number of matches that an anomaly score row represents. Only present on deduplicated rows.
_MATCH_COUNT_COLUMN = "_matches"


@dataclass(frozen=True)
class IntegrityModel:
    """The three fitted models and the statistics of their training batch."""

    scaling: Scaling
    isolation: IsolationForest
    forest: RandomForest
    regression: Regression
    cards: SummaryStats
    anomaly_range: AnomalyRange

    def score_batch(self, matches: DataFrame) -> DataFrame:
        """Add scores, normalizing the anomaly component over this batch."""
        return add_scores(self._outputs(matches))

    def score_each(self, matches: DataFrame) -> DataFrame:
        """Add scores normalized to the training batch's range, so rows are scored independently."""
        return add_scores(self._outputs(matches), self.anomaly_range)

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace `FEATURE_ARRAY` with both classifiers' probabilities and checkpoint the result."""
        return _add_class_probabilities(df, self.forest, self.regression)

    def _outputs(self, matches: DataFrame) -> DataFrame:
        features_df = self.scaling.add_feature_array(ensure_min_parallelism(matches))
        return self.classify(_add_iso_raw(features_df, self.isolation))


@dataclass(frozen=True)
class Training:
    """The result of a training run: the fitted model and its predictions on the examples."""

    model: IntegrityModel
    examples: TrainingExamples
    isolated: DataFrame
    anomalies: DataFrame
    scores_wanted: bool

    @cached_property
    def outputs(self) -> DataFrame:
        """The training and test examples with the three raw model outputs."""
        return (
            self.anomalies if self.scores_wanted else self.model.classify(self.isolated)
        )

    @cached_property
    def holdout_quality(self) -> DataFrame:
        """Precision, recall, F1 and ROC AUC on the test set, per classifier and label."""
        if self.scores_wanted:
            test_predictions = self.outputs.filter("side = 'test'")
        else:
            test_predictions = self.model.classify(
                self.examples.test_side().select("label", FEATURE_ARRAY)
            )
        return materialize(compute_classification_metrics(test_predictions))

    def scores(self) -> DataFrame:
        """Return the examples with their scores."""
        return add_scores(self.outputs, self.model.anomaly_range)

    def parameters(self) -> dict[str, object]:
        """Return the parameters of the training run."""
        features = self.model.scaling.features
        return {
            **asdict(self.examples.settings),
            **{
                f"ensemble_weight_{name}": weight
                for name, weight in ENSEMBLE_WEIGHTS.items()
            },
            "feature_count": len(features),
            "features": ",".join(features),
            "total_matches": self.examples.match_count,
        }

    def metrics(self) -> dict[str, float]:
        """Return sample sizes, the anomaly rate, and both classifiers' test set metrics."""
        examples = self.examples
        anomaly_count, metric_rows = run_concurrently(
            self.isolated.sparkSession,
            self._count_anomalies,
            lambda: self.holdout_quality.filter("label = 1").collect(),
        )
        metrics = {
            "train_samples": examples.train_rows,
            "test_samples": examples.test_rows,
            "suspicious_pct": 100 * examples.split.size(1) / examples.match_count,
            "iso_anomalies_pct": 100 * anomaly_count / examples.match_count,
        }
        for row in metric_rows:
            metrics[f"{row.model_name}_auc"] = row.auc
            for metric in ("precision", "recall", "f1"):
                metrics[f"{row.model_name}_{metric}"] = row[f"class_{metric}"]
        return metrics

    def _count_anomalies(self) -> int:
        count_expr = (
            _MATCH_COUNT_COLUMN
            if has_columns(self.anomalies, _MATCH_COUNT_COLUMN)
            else "1"
        )
        contamination = self.examples.settings.contamination
        flagged_df = mark_anomalies(
            self.anomalies, "-iso_raw", contamination, count_expr
        )
        return (
            flagged_df.filter("is_anomaly").selectExpr(f"sum({count_expr})").first()[0]
            or 0
        )


def train(
    matches: DataFrame,
    features: Sequence[str],
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    scored_columns: Sequence[str] = (),
) -> Training:
    """Fit the three models concurrently on stored or checkpointed processed matches.

    If scores are needed for every match, pass the columns to keep with them as `scored_columns`;
    all three models then score the matches in a single pass. Otherwise only the anomaly scores
    are checkpointed, and only the test set is classified for evaluation.
    """
    examples = TrainingExamples.prepare(matches, features, settings)
    passthrough_cols = [
        *(scored_columns or matches.drop("label").columns),
        *examples.identity,
    ]
    df = examples.rows.select(
        existing_columns(
            examples.rows, [*passthrough_cols, "label", "side", FEATURE_ARRAY]
        )
    )

    def fit_isolation_forest() -> tuple[IsolationForest, DataFrame, DataFrame | None]:
        iso_forest = IsolationForest.fit(df, examples.identity, settings)
        iso_scored_df = _add_iso_raw(
            ensure_min_parallelism(df, *examples.identity), iso_forest
        )
        if scored_columns:
            return iso_forest, iso_scored_df, None
        if examples.train_rows > SHORT_HISTORY_ROWS:
            return (
                iso_forest,
                iso_scored_df,
                _score_distinct_examples(examples, iso_forest),
            )
        return iso_forest, iso_scored_df, materialize(iso_scored_df.select("iso_raw"))

    forest, regression, (iso_forest, iso_scored_df, anomaly_scores_df), card_stats = (
        run_concurrently(
            matches.sparkSession,
            lambda: RandomForest.fit(examples),
            lambda: Regression.fit(examples),
            fit_isolation_forest,
            lambda: SummaryStats.of(matches, "total_cards"),
        )
    )
    if scored_columns:
        anomaly_scores_df = _add_class_probabilities(iso_scored_df, forest, regression)
    anomaly_range = AnomalyRange.of(anomaly_scores_df)
    model = IntegrityModel(
        examples.scaling, iso_forest, forest, regression, card_stats, anomaly_range
    )
    return Training(
        model,
        examples,
        iso_scored_df,
        anomaly_scores_df,
        scores_wanted=bool(scored_columns),
    )


def _add_class_probabilities(
    df: DataFrame, forest: RandomForest, regression: Regression
) -> DataFrame:
    df = forest.add_probability(df, "rf_proba")
    return materialize(regression.add_probability(df, "lr_proba").drop(FEATURE_ARRAY))


def _score_distinct_examples(
    examples: TrainingExamples, iso_forest: IsolationForest
) -> DataFrame:
    """Compute and checkpoint `iso_raw` once per distinct example, as duplicates share tree paths."""
    iso_scored_df = _add_iso_raw(ensure_min_parallelism(examples.alike), iso_forest)
    return materialize(
        iso_scored_df.selectExpr("iso_raw", f"count AS {_MATCH_COUNT_COLUMN}")
    )


def _add_iso_raw(df: DataFrame, iso_forest: IsolationForest) -> DataFrame:
    return df.withColumn("iso_raw", -iso_forest.anomaly_score())
