"""Evaluation metrics for predicted probabilities: exact ROC AUC, precision, recall and F1."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchsieve.functions.numbers import is_finite
from matchsieve.operators.distribution import (
    unpivot_to_series,
    frequency_table,
    mann_whitney_u,
)
from matchsieve.operators.frames import create_local_df, aggregate_exprs
from matchsieve.operators.joins import salted_join
from matchsieve.schemas import MATCH_STRUCT

CLASSIFIER_OUTPUTS = {"rf": "rf_proba", "lr": "lr_proba"}

# Label 1 is predicted above this probability.
DECISION_THRESHOLD = 0.5


def join_outputs_with_labels(outputs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Join stored model outputs to their match's `label`, keeping rows with both probabilities finite."""
    probability_cols = CLASSIFIER_OUTPUTS.values()
    valid_df = outputs.filter(" AND ".join(map(is_finite, probability_cols)))
    labels_df = labelled_df.selectExpr(f"{MATCH_STRUCT} AS match", "label")
    keyed_df = valid_df.selectExpr(
        "output_id", f"{MATCH_STRUCT} AS match", *probability_cols
    )
    return salted_join(keyed_df, [labels_df], ["match"], ["output_id"])


def compute_classification_metrics(
    predictions: DataFrame, probability_cols: Mapping[str, str] = CLASSIFIER_OUTPUTS
) -> DataFrame:
    """Compute metrics per classifier and `label`, treating that label as the positive class.

    Undefined metrics are reported as 0.
    """
    values_df = unpivot_to_series(predictions, probability_cols, keep=["label"])
    predicted_positive = f"value > {DECISION_THRESHOLD}"
    confusion_df = aggregate_exprs(
        frequency_table(values_df, ones="sum(label)").groupBy("series"),
        true_ones=f"sum(if({predicted_positive}, ones, 0))",
        false_ones=f"sum(if({predicted_positive}, frequency - ones, 0))",
        true_zeros=f"sum(if({predicted_positive}, 0, frequency - ones))",
        false_zeros=f"sum(if({predicted_positive}, 0, ones))",
        auc=f"try_divide({mann_whitney_u('ones')}, double(sum(ones)) * sum(frequency - ones))",
    )
    model_names_df = create_local_df(
        predictions.sparkSession, zip(probability_cols), "series string"
    )
    stack_expr = """stack(2, 0, true_zeros, false_zeros, false_ones,
                            1, true_ones, false_ones, false_zeros)"""
    confusion_df = model_names_df.join(confusion_df, "series", "left").fillna(0)
    per_class_df = confusion_df.selectExpr(
        "*", f"{stack_expr} AS (label, hits, false_alarms, misses)"
    )
    return per_class_df.selectExpr(
        "series AS model_name",
        "label",
        "hits + misses AS support",
        "hits / greatest(hits + false_alarms, 1) AS class_precision",
        "hits / greatest(hits + misses, 1) AS class_recall",
        "2 * hits / greatest(2 * hits + false_alarms + misses, 1) AS class_f1",
        "auc",
    )
