"""Thresholds, weights and model settings shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FlagRules:
    """Thresholds for flagging a match as anomalous."""

    movement_limit: float = 0.15
    streak_length: int = 5
    goals_multiple: float = 4.0
    cards_deviations: float = 2.0


@dataclass(frozen=True)
class LabelRules:
    """Thresholds for labelling a match as suspicious in the training data."""

    min_flags: int = 3
    movement_quantile: float = 0.95
    goals_deviations: float = 2.5


@dataclass(frozen=True)
class ModelSettings:
    """Test split percentage and hyperparameters for the three models."""

    seed: int = 42
    test_percent: int = 20
    isolation_trees: int = 200
    isolation_sample: int = 256
    contamination: float = 0.04
    forest_trees: int = 200
    forest_depth: int = 10
    forest_min_leaf: int = 5
    regression_iterations: int = 1000


DEFAULT_FLAG_RULES = FlagRules()
DEFAULT_LABEL_RULES = LabelRules()
DEFAULT_MODEL_SETTINGS = ModelSettings()

# Weight of each model in the integrity score.
ENSEMBLE_WEIGHTS = {"iso": 0.35, "rf": 0.40, "lr": 0.25}

# Inclusive upper score bound of each alert level, in order of increasing severity.
ALERT_LEVELS = {"normal": 30, "monitor": 60, "suspicious": 80, "high_alert": 100}

# Minimum component score for severity bands 1, 2 and 3.
SEVERITY_BANDS = (30, 50, 70)

# Anomaly flag columns, in report order.
FLAGS = (
    "flag_odds_movement",
    "flag_result_surprise",
    "flag_streak_break",
    "flag_goals_anomaly_home",
    "flag_goals_anomaly_away",
    "flag_ht_result_changed",
    "flag_cards_anomaly",
)

# Feature columns for the league and cup models. Cup matches have no betting odds.
LEAGUE_FEATURES = (
    "odds_movement_abs_max",
    "result_surprise",
    "ht_result_changed",
    "total_goals",
    "total_cards",
    *FLAGS,
)
CUP_FEATURES = (
    "total_goals",
    "goal_difference",
    "ht_result_changed",
    "total_cards",
    "total_fouls",
    "total_corners",
    "home_possession",
    "away_possession",
    "home_shots_on_target",
    "away_shots_on_target",
)

# League name used for all cup matches in reports.
CUP_NAME = "Cup"
