"""Publish stored league scores to the match details, notifications and relational scores tables."""

from pyspark.sql import DataFrame

from matchsieve.jobs import tables
from matchsieve.jobs.relational import load_integrity_scores
from matchsieve.operators.frames import with_exprs, aggregate_exprs
from matchsieve.operators.joins import hint_shuffle_join
from matchsieve.operators.relational import require_match_ids
from matchsieve.reports.alerts import notifications
from matchsieve.reports.details import join_explained_scores, explain_scores
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse


def publish_scores(
    warehouse: Warehouse, requests: DataFrame, display_labels: DataFrame
) -> None:
    """Write the match details for `requests`, the notifications and the relational scores table.

    All outputs derive from the stored league history scores, so this can run any time after
    training or scoring. If those scores are missing, it fails before writing anything. Each table
    is overwritten, so reruns do not create duplicates.
    """
    scores_df, matches_df = _read_scores_and_matches(warehouse)
    require_match_ids(matches_df)
    explained_df = explain_scores(scores_df, matches_df, display_labels)
    run_concurrently(
        warehouse.spark,
        lambda: load_integrity_scores(warehouse, scores_df, matches_df),
        lambda: warehouse.replace(
            tables.MATCH_DETAILS, join_explained_scores(requests, explained_df)
        ),
        lambda: warehouse.replace(tables.NOTIFICATIONS, notifications(scores_df)),
    )


def build_published_matches(
    warehouse: Warehouse, display_labels: DataFrame
) -> DataFrame:
    """Return each scored match with its alert reasons and status in the three published tables."""
    details_by_match = warehouse.read(tables.MATCH_DETAILS).groupBy("row_id")
    notifications_by_match = warehouse.read(tables.NOTIFICATIONS).groupBy("row_id")
    integrity_scores_df = warehouse.read(tables.INTEGRITY_SCORES)
    joined_df = explain_scores(*_read_scores_and_matches(warehouse), display_labels)
    for published_df in (
        aggregate_exprs(details_by_match, answered_requests="count(*)"),
        integrity_scores_df.selectExpr("match_id AS row_id", "true AS in_scores_table"),
        aggregate_exprs(notifications_by_match, notifications="count(*)"),
    ):
        joined_df = joined_df.join(hint_shuffle_join(published_df), "row_id", "left")
    filled_df = joined_df.fillna(
        {"answered_requests": 0, "in_scores_table": False, "notifications": 0}
    )
    return with_exprs(filled_df, alert_reasons="to_json(flag_names)")


def _read_scores_and_matches(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(tables.LEAGUE_SCORES), warehouse.read(tables.PROCESSED_LEAGUE)
