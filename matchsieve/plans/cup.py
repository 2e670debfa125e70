"""Queries on cup scoreboards and their matches."""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.config import FLAGS
from matchsieve.jobs import ingest
from matchsieve.operators.frames import existing_columns
from matchsieve.plans import stages
from matchsieve.reports import cup
from matchsieve.schemas import RESULT_COLUMNS, TEAM_COLUMNS
from matchsieve.sources import cup_json, manifests
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse


def cup_day_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cup dates required for a five-season run, with the landed scoreboard count of each."""
    scoreboards_df = read_input(spark, data_dir, "cup_scoreboards")
    return manifests.build_cup_manifest(scoreboards_df, stages.RUN_DATE, seasons=5)


def cup_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each scoreboard and its events, and quarantine rejects."""
    return ingest.audit_cup_boards(
        Warehouse(spark), read_input(spark, data_dir, "cup_scoreboards")
    )


def ingest_cup_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoreboards into a raw table with one row per completed event."""
    raw_df = stages.store_raw_cup(Warehouse(spark), data_dir)
    return raw_df.select(
        "event_id",
        "board_id",
        "event_no",
        "season",
        "kickoff",
        *TEAM_COLUMNS,
        *RESULT_COLUMNS,
    )


def process_cup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned cup matches with team form and the five flags that do not require odds."""
    matches = stages.store_processed_cup(Warehouse(spark), data_dir)
    return matches.select(
        "event_id",
        "season",
        "kickoff",
        *TEAM_COLUMNS,
        "ft_result",
        "home_win_streak",
        "away_loss_streak",
        "home_form_last5",
        "away_form_last5",
        "total_cards",
        *existing_columns(matches, FLAGS),
        "total_flags",
    )


def cup_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue, attendance, stage and published form for each cup match."""
    return stages.build_cup_results(spark, data_dir).select(
        "event_id", *cup_json.CONTEXT_COLUMNS
    )


def cup_timeline_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cup match's timeline into cards, goal minutes and half-time goals per team."""
    matches = stages.build_raw_cup(spark, data_dir, statistics=False)
    return matches.select("event_id", *cup_json.TIMELINE_COLUMNS)


def cup_team_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fouls, corners, shots on target and possession for both teams in each cup match."""
    matches = stages.build_raw_cup(spark, data_dir, timeline=False)
    return matches.select("event_id", *cup_json.STATISTIC_COLUMNS)


def cup_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and half-time result change for each cup match."""
    return stages.build_raw_cup(spark, data_dir).select(
        "event_id",
        "total_goals",
        "goal_difference",
        "ht_total_goals",
        "ht_result",
        "ht_result_changed",
        "total_cards",
        "total_fouls",
        "total_corners",
    )


def cup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of cup venues, goals and attendance."""
    return cup.profile(stages.build_cup_results(spark, data_dir))


def cup_result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cup matches by final result, and by whether the half-time result changed."""
    return cup.result_distribution(
        stages.build_raw_cup(spark, data_dir, statistics=False)
    )


def cup_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of goals, cards and home possession for cup matches."""
    return cup.histograms(stages.build_raw_cup(spark, data_dir))


def cup_top_home_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 teams that hosted the most cup matches."""
    return cup.top_home_teams(stages.build_cup_results(spark, data_dir))


def cup_top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 teams that scored the most cup goals."""
    return cup.top_scoring_teams(stages.build_cup_results(spark, data_dir))


def cup_matches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cup matches, results and goals by host country."""
    return cup.matches_by_country(stages.build_cup_results(spark, data_dir))
