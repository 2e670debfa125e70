"""Load the raw tables from folders of downloaded files.

Malformed and misplaced files are quarantined, and a report table summarizes the load. If a folder
yields no matches, the existing raw table is left unchanged, so a failed download cannot empty it.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from matchsieve.jobs import ingest, tables
from matchsieve.operators.features import add_league_features, add_league_name
from matchsieve.operators.frames import (
    with_exprs,
    create_local_df,
    materialize,
    aggregate_exprs,
)
from matchsieve.operators.joins import broadcast_if_small
from matchsieve.sources import cup_json, landing, league_csv, manifests
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUP_MODES = ("quick", "thorough")
DEFAULT_SEASONS = 5
FALLBACK_SEASONS = 2


@dataclass(frozen=True)
class FolderIngestResult:
    """The matches loaded by one run (possibly empty) and its persisted load report."""

    matches: DataFrame
    report: DataFrame


def ingest_league_folder(
    warehouse: Warehouse,
    folder: str,
    aliases: Mapping[str, str],
    leagues: DataFrame,
    run_date: date,
    num_seasons: int = DEFAULT_SEASONS,
    league_codes: Sequence[str] = (),
) -> FolderIngestResult:
    """Overwrite the raw league table with the last `num_seasons` seasons of the selected leagues.

    If `league_codes` is empty, all `leagues` are selected. The report has one row per selected
    league and season with its match count, marked `unavailable` if the file is missing or invalid.
    """
    spark = warehouse.spark
    files_df = landing.read_files(spark, folder)
    ingest.quarantine_misplaced_files(
        warehouse,
        "league_files",
        landing.find_misplaced_files(files_df, "league_files"),
    )

    recent_seasons = manifests.get_recent_seasons(
        run_date, num_seasons, manifests.FIRST_LEAGUE_YEAR
    )
    landed_df = landing.parse_league_downloads(files_df)
    landed_df = landed_df.filter(
        landed_df.season.isin([season.label for season in recent_seasons])
    )
    if league_codes:
        selected_df = add_league_name(
            create_local_df(spark, zip(set(league_codes)), "league_code string"),
            leagues,
        )
        downloads_df = landed_df.filter(landed_df.league_code.isin(list(league_codes)))
    else:
        selected_df = leagues
        codes_df = broadcast_if_small(leagues.select("league_code"))
        downloads_df = landed_df.join(codes_df, "league_code", "left_semi")
    matches_df = _load_leagues(warehouse, downloads_df, aliases, leagues)

    counts_df = aggregate_exprs(
        matches_df.groupBy(*league_csv.LEAGUE_SEASON), matches="count(*)"
    )
    required_files_df = manifests.list_required_league_files(
        selected_df, run_date, num_seasons
    )
    report_df = required_files_df.join(
        counts_df, list(league_csv.LEAGUE_SEASON), "left"
    ).selectExpr(
        *league_csv.LEAGUE_SEASON,
        "league_name",
        "file_path",
        "if(matches IS NULL, 'unavailable', 'loaded') AS status",
        "coalesce(matches, 0) AS matches",
    )
    return FolderIngestResult(
        matches_df, warehouse.replace(tables.LEAGUE_FOLDER_REPORT, report_df)
    )


def ingest_cup_folder(
    warehouse: Warehouse,
    folder: str,
    run_date: date,
    num_seasons: int = DEFAULT_SEASONS,
    mode: str = "quick",
) -> FolderIngestResult:
    """Overwrite the raw cup table with scoreboard matches from the last `num_seasons` seasons.

    `thorough` mode reads every cup day. `quick` mode reads Monday to Thursday and, if that yields
    no matches, falls back to a thorough scan of the last two seasons. The `run_mode` column records
    the mode that found each match, and the report contains match counts per season.
    """
    if mode not in CUP_MODES:
        raise ValueError(f"mode must be one of {CUP_MODES}, not {mode!r}")
    files_df = landing.read_files(warehouse.spark, folder)
    misplaced_df = landing.find_misplaced_files(files_df, "cup_scoreboards")
    ingest.quarantine_misplaced_files(warehouse, "cup_scoreboards", misplaced_df)

    filters_by_mode = {"thorough": manifests.cup_day_condition(run_date, num_seasons)}
    if mode == "quick":
        filters_by_mode = {
            "quick": f"{filters_by_mode['thorough']} AND {manifests.QUICK_MODE_CONDITION}",
            "thorough": manifests.cup_day_condition(
                run_date, min(num_seasons, FALLBACK_SEASONS)
            ),
        }
    for run_mode, date_filter in filters_by_mode.items():
        listings_df = materialize(
            cup_json.read_listings(
                landing.parse_cup_scoreboards(files_df).filter(date_filter)
            )
        )
        matches_df = with_exprs(
            cup_json.deduplicate_listings(listings_df), run_mode=f"'{run_mode}'"
        )
        if not listings_df.filter("fault IS NULL").isEmpty():
            log.info("Cup matches are loaded from %s in %s mode", folder, run_mode)
            matches_df = warehouse.replace(tables.RAW_CUP, matches_df)
            break
    else:
        log.warning(
            "No board in %s gives a match; %s is kept as it is", folder, tables.RAW_CUP
        )

    warehouse.replace(
        tables.REJECTED_CUP_EVENTS, cup_json.get_rejected_listings(listings_df)
    )
    report_df = aggregate_exprs(
        matches_df.groupBy("run_mode", "season"), matches="count(*)"
    )
    return FolderIngestResult(
        matches_df, warehouse.replace(tables.CUP_FOLDER_REPORT, report_df)
    )


def _load_leagues(
    warehouse: Warehouse,
    downloads: DataFrame,
    aliases: Mapping[str, str],
    leagues: DataFrame,
) -> DataFrame:
    files_df = league_csv.open_files(downloads, aliases)
    if not files_df.filter("status = 'ok'").isEmpty():
        return ingest.ingest_leagues(warehouse, downloads, aliases, leagues)
    log.warning(
        "No chosen league file gives a match; %s is kept as it is", tables.RAW_LEAGUE
    )
    rejected_df = league_csv.rejections(league_csv.judge_lines(files_df))
    warehouse.replace(tables.REJECTED_LEAGUE_LINES, rejected_df)
    return add_league_features(
        add_league_name(league_csv.read_matches(files_df.limit(0)), leagues)
    )
