"""Queries for analyst review of scores from the library's own newly trained models."""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.jobs import publishing, scoring
from matchsieve.jobs.relational import load_integrity_scores
from matchsieve.plans import stages
from matchsieve.reports import alerts, details, search
from matchsieve.schemas import MATCH_KEY, SCORE_COLUMNS
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse


def train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and publish, then return each match's scores and its data in each published table."""
    warehouse = Warehouse(spark)
    _train_and_score_league(warehouse, data_dir)
    labels = read_input(spark, data_dir, "display_labels")
    publishing.publish_scores(
        warehouse, read_input(spark, data_dir, "match_lookups"), labels
    )
    return publishing.build_published_matches(warehouse, labels).select(
        *(
            "row_id",
            "league_name",
            *MATCH_KEY,
            *SCORE_COLUMNS,
            *details.SEVERITY_BAND_EXPRS,
            "level_caption",
        ),
        *("alert_reasons", "answered_requests", "in_scores_table", "notifications"),
    )


def trained_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league model's score, severity bands and flag count for each lookup request."""
    scores, matches = _train_and_score_league(Warehouse(spark), data_dir)
    requests = read_input(spark, data_dir, "match_lookups")
    labels = read_input(spark, data_dir, "display_labels")
    return details.match_details(requests, scores, matches, labels)


def trained_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analyst notifications for the matches scored by the league model."""
    scores, _ = _train_and_score_league(Warehouse(spark), data_dir)
    return alerts.notifications(scores).drop("scored_at")


def trained_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the relational scores table with each match's league model score and alert reasons."""
    warehouse = Warehouse(spark)
    scores_df = load_integrity_scores(
        warehouse, *_train_and_score_league(warehouse, data_dir)
    )
    return scores_df.select(
        "match_id", "integrity_score", "alert_level", "alert_reasons", "reviewed"
    )


def cup_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's requested page of cup matches, scored by the cup model."""
    warehouse = Warehouse(spark)
    stages.store_processed_cup(warehouse, data_dir)
    scores = scoring.train_and_score(warehouse, scoring.CUP_MODEL)
    searches = search.load_searches(read_input(spark, data_dir, "saved_searches"))
    return search.get_search_pages(scores, searches)


def _train_and_score_league(
    warehouse: Warehouse, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    matches = stages.store_processed_league(warehouse, data_dir)
    return scoring.train_and_score(warehouse), matches
