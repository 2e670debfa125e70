"""Queries that load the relational tables and check their constraints."""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.jobs import relational, tables
from matchsieve.plans import stages
from matchsieve.reports.constraints import audit_constraints
from matchsieve.session import run_concurrently
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse

# Loaded together with any table that has a foreign key to matches.
_MATCH_TABLES = (tables.MATCHES, tables.REJECTED_MATCHES)


def matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matches that satisfy the declared constraints, and quarantine the rest."""
    return _load_table(spark, data_dir, *_MATCH_TABLES)


def betting_odds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the betting odds, one row per match and bookmaker."""
    return _load_table(spark, data_dir, tables.BETTING_ODDS, *_MATCH_TABLES)


def match_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shots, corners, fouls and cards of each match."""
    return _load_table(spark, data_dir, tables.MATCH_STATS, *_MATCH_TABLES)


def integrity_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each match's latest score, alert level and triggered flags."""
    scores, matches = run_concurrently(
        spark,
        lambda: stages.build_external_scores(spark, data_dir),
        lambda: stages.build_processed_league(spark, data_dir),
    )
    return relational.load_integrity_scores(Warehouse(spark), scores, matches).select(
        "match_id",
        "output_id",
        "integrity_score",
        "alert_level",
        "alert_reasons",
        "reviewed",
    )


def team_season_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each team's record and end-of-season streaks per season."""
    return _load_table(spark, data_dir, tables.TEAM_FORM)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw matches and model outputs that violate each declared constraint."""
    model_outputs = read_input(spark, data_dir, "model_outputs")
    return audit_constraints(stages.read_league_history(spark, data_dir), model_outputs)


def _load_table(
    spark: SparkSession, data_dir: str, table: str, *related_tables: str
) -> DataFrame:
    warehouse = Warehouse(spark)
    relational.load_history(
        warehouse, stages.read_league_history(spark, data_dir), [table, *related_tables]
    )
    return warehouse.read(table)
