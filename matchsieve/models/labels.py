"""Rule-based training labels, used because there is no ground truth for match fixing."""

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_LABEL_RULES, FLAGS, LabelRules
from matchsieve.functions.numbers import double_literal, indicator
from matchsieve.operators.distribution import SummaryStats, exact_quantile
from matchsieve.operators.frames import with_exprs, has_columns, existing_columns
from matchsieve.session import run_concurrently

_ODDS_MOVEMENT_COLUMN = "odds_movement_abs_max"

LABEL_INPUTS = ("total_flags", _ODDS_MOVEMENT_COLUMN, "total_goals")
LABEL_RULES = ("by_flags", "by_movement", "by_goals")


def add_labels(
    matches_df: DataFrame, rules: LabelRules = DEFAULT_LABEL_RULES
) -> DataFrame:
    """Add `label`: 1 for a high flag count, an extreme odds movement or an outlier goal total.

    Also adds an indicator column per rule, which is 0 if the rule's input column is missing.
    `matches_df` is scanned several times, so it should be persisted or checkpointed.
    """

    def build_movement_condition() -> str:
        if not has_columns(matches_df, _ODDS_MOVEMENT_COLUMN):
            return "false"
        threshold = exact_quantile(
            matches_df, _ODDS_MOVEMENT_COLUMN, rules.movement_quantile
        )
        return f"{_ODDS_MOVEMENT_COLUMN} > {double_literal(threshold)}"

    def build_goals_condition() -> str:
        if not has_columns(matches_df, "total_goals"):
            return "false"
        z_score = SummaryStats.of(matches_df, "total_goals").z_score("total_goals")
        return f"abs({z_score}) > {double_literal(rules.goals_deviations)}"

    conditions = [
        f"{_flag_count_expr(matches_df)} >= {rules.min_flags}",
        *run_concurrently(
            matches_df.sparkSession, build_movement_condition, build_goals_condition
        ),
    ]
    indicators_df = with_exprs(
        matches_df, dict(zip(LABEL_RULES, map(indicator, conditions), strict=True))
    )
    return with_exprs(indicators_df, label=f"greatest({', '.join(LABEL_RULES)})")


def _flag_count_expr(matches_df: DataFrame) -> str:
    if has_columns(matches_df, "total_flags"):
        return "total_flags"
    return " + ".join(
        ["0", *(f"coalesce({flag}, 0)" for flag in existing_columns(matches_df, FLAGS))]
    )
