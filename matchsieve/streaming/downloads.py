"""Streaming upserts of downloads, which may arrive out of order, into raw league and cup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchsieve.jobs import tables
from matchsieve.operators.features import add_league_features
from matchsieve.operators.frames import materialize
from matchsieve.operators.joins import prefilter_by_keys
from matchsieve.operators.ordering import first_per_key
from matchsieve.session import run_concurrently
from matchsieve.sources import cup_json, league_csv
from matchsieve.sources.warehouse import Warehouse
from matchsieve.streaming.runner import maintain


def maintain_league_matches(
    warehouse: Warehouse,
    downloads_df: DataFrame,
    aliases: Mapping[str, str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the matches from the latest download that yields rows for each league and season."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key = league_csv.LEAGUE_SEASON
        order_by = league_csv.NEWEST_FIRST
        files_df = league_csv.open_files(batch_df, aliases)
        latest_df = materialize(
            league_csv.newest_files(files_df).select(*league_csv.DOWNLOAD)
        )
        updates_df = materialize(
            _filter_upsert_rows(warehouse, tables.LIVE_LEAGUE, latest_df, key, order_by)
        )
        lines_df = materialize(league_csv.read_lines(files_df, updates_df))

        matches_df = add_league_features(
            lines_df.filter("reason IS NULL").drop("reason", "line")
        )
        rejected_df = lines_df.filter("reason IS NOT NULL").selectExpr(
            *league_csv.REJECTION, f"{batch_id}L AS batch_id"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(tables.LIVE_LEAGUE, matches_df, key),
            lambda: warehouse.replace_parts(
                tables.LIVE_REJECTED_LINES, rejected_df, "batch_id"
            ),
        )

    return maintain(
        warehouse, tables.LIVE_LEAGUE, downloads_df, process_batch, trigger_interval
    )


def maintain_cup_matches(
    warehouse: Warehouse, scoreboards_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per cup event, deduplicated as in a batch ingest of all scoreboards."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        key = ["event_id"]
        order_by = cup_json.LISTING_ORDER
        matches_df = materialize(cup_json.read_matches(batch_df))
        updates_df = _filter_upsert_rows(
            warehouse, tables.LIVE_CUP, matches_df, key, order_by
        )
        warehouse.upsert(tables.LIVE_CUP, materialize(updates_df), key)

    return maintain(
        warehouse, tables.LIVE_CUP, scoreboards_df, process_batch, trigger_interval
    )


def _filter_upsert_rows(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that are new or sort strictly before the existing rows for `key`.

    `incoming_df` must have one row per `key`. Existing rows win ties in `order_by`.
    """
    if not warehouse.exists(table):
        return incoming_df
    ranking_cols = [*key, *(sort_expr.split()[0] for sort_expr in order_by)]
    [existing_df] = prefilter_by_keys(
        [warehouse.read_near(table, incoming_df)], incoming_df.select(*key)
    )
    candidates_df = existing_df.selectExpr(*ranking_cols, "false AS is_new").union(
        incoming_df.selectExpr(*ranking_cols, "true AS is_new")
    )
    updates_df = first_per_key(candidates_df, key, [*order_by, "is_new"]).filter(
        "is_new"
    )
    return incoming_df.join(updates_df, list(key), "left_semi")
