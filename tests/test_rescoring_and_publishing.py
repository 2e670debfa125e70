"""Tests for post-training steps: publishing scores and rescoring the history after a merge."""

import json
import re

import numpy as np
import pytest
from matchsieve.jobs import publishing, scoring, tables
from matchsieve.models.registry import get_saved_model_path
from matchsieve.operators.frames import with_exprs
from matchsieve.operators.processing import process_history
from matchsieve.operators.relational import join_scores_to_matches
from matchsieve.plans import sql, stages
from matchsieve.schemas import SCORE_COLUMNS
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_physical_plan, rows_of, run_sql
from tests.laws import assert_score_invariants
from tests.made_up import make_input_df, match

PUBLISHED_TABLES = (tables.MATCH_DETAILS, tables.NOTIFICATIONS, tables.INTEGRITY_SCORES)


@pytest.fixture
def trained(warehouse, small_tables) -> Warehouse:
    stages.store_processed_league(warehouse, small_tables)
    scoring.train_and_score(warehouse)
    return warehouse


def test_published_tables_match_stored_scores(spark, trained, small_tables):
    def query_expected_rows(columns: str, query: str) -> list[tuple]:
        statement = f"SELECT {columns} FROM ({sql.build_statement(query)}) GROUP BY ALL"
        return run_sql(statement, small_tables)[1]

    requests_df = read_input(spark, small_tables, "match_lookups")
    labels_df = read_input(spark, small_tables, "display_labels")
    publishing.publish_scores(trained, requests_df, labels_df)
    first_run_rows = {table: rows_of(trained.read(table)) for table in PUBLISHED_TABLES}
    publishing.publish_scores(Warehouse(spark, trained.root), requests_df, labels_df)
    for table in PUBLISHED_TABLES:
        assert_same_rows(rows_of(trained.read(table)), first_run_rows[table])

    score_columns = ["row_id", "integrity_score", "alert_level"]
    stored_scores = set(
        rows_of(trained.read(tables.LEAGUE_SCORES).select(score_columns))
    )
    for table in PUBLISHED_TABLES:
        published_df = (
            trained.read(table)
            .withColumnRenamed("match_id", "row_id")
            .select(score_columns)
            .dropna()
        )
        assert set() < set(rows_of(published_df)) <= stored_scores

    matches = (
        publishing.build_published_matches(trained, labels_df)
        .toPandas()
        .set_index("row_id")
    )
    assert_score_invariants(matches)
    assert len(matches) == len(stored_scores)
    assert (
        matches.notifications == matches.alert_level.isin(["suspicious", "high_alert"])
    ).all()
    request_counts = dict(
        query_expected_rows("row_id, count(DISTINCT request_id)", "match_highlights")
    )
    assert (
        matches.answered_requests[matches.answered_requests > 0].to_dict()
        == request_counts
    )
    accepted_ids = {
        match_id for (match_id,) in query_expected_rows("match_id", "matches_table")
    }
    assert set(matches.index[matches.in_scores_table]) == accepted_ids
    reasons = dict(
        query_expected_rows("match_id, alert_reasons", "integrity_scores_table")
    )
    assert matches.alert_reasons[list(reasons)].to_dict() == reasons
    assert (matches.alert_reasons.map(json.loads).map(len) == matches.total_flags).all()


def test_publishing_does_not_broadcast_match_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    warehouse = Warehouse(session, str(tmp_path))
    raw_df = make_input_df(
        session, "league_matches", [match(1, 1, "A", "B"), match(2, 2, "C", "D")]
    )
    matches_df = warehouse.replace(tables.PROCESSED_LEAGUE, process_history(raw_df))
    score_exprs = dict.fromkeys(SCORE_COLUMNS, "90D") | {"alert_level": "'high_alert'"}
    scores_df = with_exprs(
        matches_df, score_exprs, league_name="league_code", scored_at="landed_at"
    )
    scores_df = warehouse.replace(tables.LEAGUE_SCORES, scores_df)
    requests_df, labels_df = (
        make_input_df(session, name, []) for name in ("match_lookups", "display_labels")
    )
    publishing.publish_scores(warehouse, requests_df, labels_df)

    for joined_df in (
        publishing.build_published_matches(warehouse, labels_df),
        join_scores_to_matches(scores_df, matches_df),
    ):
        broadcast_join_keys = re.findall(
            r"BroadcastHashJoin.*\nLeft keys \S+ \[(\w+)", get_physical_plan(joined_df)
        )
        assert set(broadcast_join_keys) <= {"alert_level"}
        assert joined_df.count() == 2
