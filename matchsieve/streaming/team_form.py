"""Streaming updates of each team's all-time record from match results.

Each micro-batch reads only the months it has results for and updates only the teams it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchsieve.jobs import tables
from matchsieve.operators.cleaning import filter_complete_matches, deduplicate_matches
from matchsieve.operators.form import merge_records
from matchsieve.operators.frames import materialize
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse
from matchsieve.streaming.runner import maintain
from matchsieve.streaming.team_months import (
    affected_matches,
    first_months,
    months_played,
    read_team_months,
    store_team_months,
)


def maintain_team_form(
    warehouse: Warehouse, stream_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per team with its totals, current streaks and last five results."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        results_df = filter_complete_matches(batch_df).select(
            "row_id", *MATCH_KEY, *RESULT_COLUMNS
        )
        matches_df = updates_df = incoming_df = materialize(
            deduplicate_matches(results_df)
        )
        teams_df = first_months(incoming_df)
        if warehouse.exists(tables.LIVE_RESULTS):
            existing_df = warehouse.read_near(tables.LIVE_RESULTS, incoming_df)
            matches_df = affected_matches(existing_df, incoming_df, teams_df)
            updates_df = matches_df.filter("is_new").select(incoming_df.columns)
        changed_months_df = months_played(incoming_df)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(tables.LIVE_RESULTS, updates_df, MATCH_KEY),
            lambda: store_team_months(
                warehouse, tables.LIVE_TEAM_MONTHS, matches_df, changed_months_df
            ),
        )

        team_months_df = read_team_months(warehouse, tables.LIVE_TEAM_MONTHS, teams_df)
        all_time_df = materialize(merge_records(team_months_df, ["team"], ["month"]))
        warehouse.upsert(tables.LIVE_TEAM_FORM, all_time_df, ["team"])

    return maintain(
        warehouse, tables.LIVE_TEAM_FORM, stream_df, process_batch, trigger_interval
    )
