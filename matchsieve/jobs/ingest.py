"""Ingest landed downloads into the raw league and cup tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchsieve.jobs import tables
from matchsieve.operators.features import add_league_features, add_league_name
from matchsieve.operators.frames import materialize
from matchsieve.operators.joins import broadcast_if_small
from matchsieve.sources import cup_json, league_csv
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_misplaced_files(
    warehouse: Warehouse, table: str, misplaced_files: DataFrame
) -> None:
    """Quarantine files with unexpected paths in the input folder of `table`, warning if any exist."""
    quarantine_table = tables.MISPLACED_FILES[table]
    if count := warehouse.replace(quarantine_table, misplaced_files).count():
        log.warning(
            "%d files of %s have an odd path; see %s", count, table, quarantine_table
        )


def filter_by_leagues(
    downloads: DataFrame, leagues: DataFrame, selected_leagues: DataFrame
) -> DataFrame:
    """Filter `downloads` to `selected_leagues`, whose `league` column holds a code or a name."""
    name_matched_df = leagues.join(
        selected_leagues.selectExpr("league AS league_name"), "league_name", "left_semi"
    )
    codes_df = materialize(
        name_matched_df.select("league_code")
        .union(selected_leagues.select("league"))
        .distinct()
    )
    return downloads.join(broadcast_if_small(codes_df), "league_code", "left_semi")


def ingest_leagues(
    warehouse: Warehouse,
    downloads: DataFrame,
    aliases: Mapping[str, str],
    leagues: DataFrame,
    newest_only: bool = False,
) -> DataFrame:
    """Overwrite the raw league table with the matches in `downloads`, including all features.

    Invalid files and lines are quarantined instead of failing the job. With `newest_only`,
    only the latest valid download is loaded for each league and season.
    """
    files_df = league_csv.open_files(downloads, aliases)
    latest_ids_df = (
        materialize(league_csv.newest_files(files_df).select("file_id"))
        if newest_only
        else None
    )
    lines_df = add_league_features(
        add_league_name(league_csv.read_lines(files_df, latest_ids_df), leagues)
    )
    columns_by_table = {
        tables.RAW_LEAGUE: lines_df.drop("reason", "line").columns,
        tables.REJECTED_LEAGUE_LINES: league_csv.REJECTION,
    }
    warehouse.replace_both(lines_df, "reason IS NULL", columns_by_table)
    return warehouse.read(tables.RAW_LEAGUE)


def ingest_cup(warehouse: Warehouse, boards: DataFrame) -> DataFrame:
    """Overwrite the raw cup table with one row per completed event in `boards`."""
    return warehouse.replace(tables.RAW_CUP, cup_json.read_matches(boards))


def audit_league_files(
    warehouse: Warehouse, downloads: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Audit every line of every download and quarantine the records that ingestion would reject."""
    classified_df = materialize(
        league_csv.judge_lines(league_csv.open_files(downloads, aliases))
    )
    warehouse.replace(
        tables.REJECTED_LEAGUE_LINES, league_csv.rejections(classified_df)
    )
    return league_csv.audit_files(classified_df)


def audit_cup_boards(warehouse: Warehouse, boards: DataFrame) -> DataFrame:
    """Audit every scoreboard event and quarantine the records that ingestion would reject."""
    classified_df = materialize(cup_json.classify_events(boards))
    warehouse.replace(tables.REJECTED_CUP_EVENTS, cup_json.rejections(classified_df))
    return cup_json.audit_scoreboards(classified_df)
