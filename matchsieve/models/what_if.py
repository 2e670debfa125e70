"""What-if scoring for matches that users submit through a form."""

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_FLAG_RULES, FlagRules
from matchsieve.functions.numbers import double_literal, finite_or_zero, total
from matchsieve.models.integrity import IntegrityModel
from matchsieve.operators.flags import is_cards_outlier, add_flag_columns
from matchsieve.operators.frames import with_exprs


def score_entries(
    entries_df: DataFrame, model: IntegrityModel, rules: FlagRules = DEFAULT_FLAG_RULES
) -> DataFrame:
    """Add features, flags and scores to form entries. Blank fields are treated as 0.

    Each entry is scored against the training data, independently of other entries. The form has
    no team history, so the two goal anomaly flags are never set.
    """
    imputed_df = with_exprs(
        entries_df.fillna(0), odds_movement_pct=finite_or_zero("odds_movement_pct")
    )
    features_df = with_exprs(
        imputed_df,
        odds_movement_abs_max="odds_movement_pct / 100",
        total_goals=total("home_goals", "away_goals"),
    )
    flagged_df = add_flag_columns(
        features_df,
        {
            "flag_odds_movement": f"odds_movement_pct > {double_literal(100 * rules.movement_limit)}",
            "flag_result_surprise": "result_surprise = 1",
            "flag_streak_break": "streak_break = 1",
            "flag_goals_anomaly_home": "false",
            "flag_goals_anomaly_away": "false",
            "flag_ht_result_changed": "ht_result_changed = 1",
            "flag_cards_anomaly": is_cards_outlier(model.cards, rules),
        },
    )
    return model.score_each(flagged_df)
