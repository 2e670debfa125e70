"""Match-level queries on league data: cleaning, features, form and flags."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchsieve.config import FLAGS
from matchsieve.jobs.process import process_league_history
from matchsieve.operators import features
from matchsieve.operators.cleaning import clean_matches, drop_missing_teams
from matchsieve.operators.flags import flag_cards_by_referee
from matchsieve.operators.form import compute_pre_match_form
from matchsieve.operators.frames import materialize, existing_columns
from matchsieve.plans import stages
from matchsieve.reports import coverage, details, flags, outliers
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse

_MATCH_COLUMNS = ("row_id", "season", "league_code", *MATCH_KEY, *RESULT_COLUMNS)


def clean_league_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate league matches, and remove incomplete rows, whitespace padding and negative odds."""
    history = stages.read_league_history(spark, data_dir)
    return clean_matches(
        history.select(*_MATCH_COLUMNS, "ps_home", "ps_draw", "ps_away")
    )


def odds_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bookmaker consensus for each row, and whether the result was an upset."""
    return _select_added_features(
        features.add_odds_consensus, stages.read_league_history(spark, data_dir)
    )


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movement between opening and closing odds for each row."""
    return _select_added_features(
        features.add_odds_movement, stages.read_league_history(spark, data_dir)
    )


def league_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goal, shot, foul, card and corner totals and the half-time result change per row."""
    return _select_added_features(
        features.add_match_totals, stages.read_league_history(spark, data_dir)
    )


def team_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' streaks, last five results and goal averages before each match."""
    history = stages.read_league_history(spark, data_dir)
    results = materialize(
        clean_matches(history.select("row_id", *MATCH_KEY, *RESULT_COLUMNS))
    )
    return compute_pre_match_form(results, results.count())


def process_league_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned league matches with all features, team form and the seven flags."""
    history = stages.read_league_history(spark, data_dir)
    matches = process_league_history(Warehouse(spark), history).matches
    feature_cols = ["odds_movement_abs_max", "total_cards", "home_win_streak"]
    return matches.select(
        existing_columns(
            matches, [*_MATCH_COLUMNS, *feature_cols, *FLAGS, "total_flags"]
        )
    )


def referee_cards_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matches whose card count is far above the referee's baseline."""
    matches = stages.build_clean_league(spark, data_dir)
    return flag_cards_by_referee(matches.select("row_id", "referee", "total_cards"))


def match_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with goals, fouls or corners more than two standard deviations from the mean."""
    return outliers.find_volume_outliers(stages.build_clean_league(spark, data_dir))


def flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's triggered flags with their user-facing captions and explanations."""
    labels = read_input(spark, data_dir, "display_labels")
    reasons_df = details.add_flag_reasons(
        stages.build_processed_league(spark, data_dir), labels
    )
    return reasons_df.select(
        "row_id", "total_flags", "flag_names", "captions", "explanations"
    )


def top_flagged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 league matches with the most anomaly flags."""
    return flags.get_top_flagged(stages.build_processed_league(spark, data_dir))


def all_competitions_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union league and cup matches for cross-competition reports."""
    league_df = stages.with_league_name(
        clean_matches(stages.read_league_history(spark, data_dir)), data_dir
    )
    return coverage.union_competitions(
        league_df, stages.build_cup_results(spark, data_dir)
    )


def _select_added_features(
    add_features: Callable[[DataFrame], DataFrame], history: DataFrame
) -> DataFrame:
    """Return `row_id` and the columns added by `add_features` for raw rows with both team names."""
    features_df = add_features(drop_missing_teams(history))
    return features_df.select("row_id", *features_df.columns[len(history.columns) :])
