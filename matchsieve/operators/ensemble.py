"""Combine the outputs of three models into a 0-100 integrity score and an alert level."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchsieve.config import ALERT_LEVELS, ENSEMBLE_WEIGHTS
from matchsieve.functions.numbers import (
    clip,
    double_literal,
    is_finite,
    round_two_decimals,
)
from matchsieve.operators.frames import with_exprs

MODEL_OUTPUTS = ("iso_raw", "rf_proba", "lr_proba")

# Avoids division by zero when all anomaly outputs are equal.
_RANGE_EPSILON = 1e-8


@dataclass(frozen=True)
class AnomalyRange:
    """The minimum and maximum `iso_raw` in a batch. Lower values are more anomalous."""

    lowest: float
    highest: float

    @staticmethod
    def of(outputs_df: DataFrame) -> AnomalyRange:
        """Compute the range of `iso_raw`, whose values are expected to be finite."""
        min_max_exprs = ("coalesce(min(iso_raw), 0)", "coalesce(max(iso_raw), 0)")
        return AnomalyRange(*outputs_df.selectExpr(*min_max_exprs).first())

    def unusualness(self, iso_raw: str) -> str:
        """Return SQL that min-max scales `iso_raw` from 0 (least anomalous) to 1 (most)."""
        width = self.highest - self.lowest + _RANGE_EPSILON
        return clip(
            f"1 - ({iso_raw} - {double_literal(self.lowest)}) / {double_literal(width)}",
            0,
            1,
        )


def filter_complete_outputs(outputs_df: DataFrame) -> DataFrame:
    """Keep rows where all three model outputs are finite."""
    return outputs_df.filter(" AND ".join(map(is_finite, MODEL_OUTPUTS)))


def add_scores(
    outputs_df: DataFrame, anomaly_range: AnomalyRange | None = None
) -> DataFrame:
    """Replace the three model outputs with scores, dropping rows with a null or non-finite output.

    By default the anomaly output is scaled over `outputs_df`, so a score depends on its batch.
    If `anomaly_range` is given, rows are scored independently and `outputs_df` may be streaming.
    The alert level uses the unrounded score: 30.004 is shown as 30.0 but is above the normal level.
    """
    outputs_df = filter_complete_outputs(outputs_df)
    anomaly_range = anomaly_range or AnomalyRange.of(outputs_df)
    components = {
        "iso": anomaly_range.unusualness("iso_raw"),
        "rf": "rf_proba",
        "lr": "lr_proba",
    }
    weighted_sum = " + ".join(
        f"{double_literal(ENSEMBLE_WEIGHTS[name])} * {expr}"
        for name, expr in components.items()
    )
    when_clauses = " ".join(
        f"WHEN _score <= {max_score} THEN '{level}'"
        for level, max_score in ALERT_LEVELS.items()
    )

    blended_df = with_exprs(outputs_df, _score=clip(f"100 * ({weighted_sum})", 0, 100))
    scored_df = with_exprs(
        blended_df,
        integrity_score=round_two_decimals("_score"),
        alert_level=f"CASE {when_clauses} END",
        **{
            f"{name}_score": round_two_decimals(f"100 * {expr}")
            for name, expr in components.items()
        },
    )
    return scored_df.drop("_score", *MODEL_OUTPUTS)
