"""Queries that plan, validate and ingest league file downloads."""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.jobs import history, ingest, tables
from matchsieve.operators.frames import aggregate_exprs
from matchsieve.plans import stages
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS
from matchsieve.session import run_concurrently
from matchsieve.sources import csv_exchange, league_csv, manifests
from matchsieve.sources.inputs import read_aliases, read_input
from matchsieve.sources.warehouse import Warehouse


def league_fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the league files required for a five-season run, with the download count of each."""
    leagues = read_input(spark, data_dir, "leagues")
    downloads = read_input(spark, data_dir, "league_files")
    return manifests.build_league_manifest(
        leagues, downloads, stages.RUN_DATE, seasons=5
    )


def league_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from CSV headers to columns per season, to show schema drift."""
    return league_csv.header_usage(
        league_csv.open_files(*_read_downloads_and_aliases(spark, data_dir))
    )


def league_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each download and its lines, and quarantine rejects."""
    return ingest.audit_league_files(
        Warehouse(spark), *_read_downloads_and_aliases(spark, data_dir)
    )


def league_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads and lines that ingestion rejects, with the reason, for follow-up."""
    validated_df = league_csv.judge_lines(
        league_csv.open_files(*_read_downloads_and_aliases(spark, data_dir))
    )
    return league_csv.rejections(validated_df).drop("fetched_at", "line")


def ingest_league_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads, regardless of source schema, into one typed raw table with features."""
    leagues = read_input(spark, data_dir, "leagues")
    return ingest.ingest_leagues(
        Warehouse(spark), *_read_downloads_and_aliases(spark, data_dir), leagues
    ).select(
        "file_id",
        "line_no",
        "season",
        "league_code",
        "league_name",
        *MATCH_KEY,
        *RESULT_COLUMNS,
        "avg_odds_home",
        "result_surprise",
        "odds_movement_abs_max",
        "total_cards",
    )


def ingest_followed_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the leagues referenced by saved searches, and count their files and matches."""
    leagues, searches = (
        read_input(spark, data_dir, table) for table in ("leagues", "saved_searches")
    )
    downloads, aliases = _read_downloads_and_aliases(spark, data_dir)
    followed_leagues = searches.selectExpr("explode(league_names) AS league")
    filtered_downloads = ingest.filter_by_leagues(downloads, leagues, followed_leagues)
    ingested_df = ingest.ingest_leagues(
        Warehouse(spark), filtered_downloads, aliases, leagues
    )
    by_league_season = ingested_df.groupBy("league_code", "league_name", "season")
    return aggregate_exprs(
        by_league_season, files="count(DISTINCT file_id)", matches="count(*)"
    )


def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite each downloaded league and season, and return the updated raw history."""
    warehouse = Warehouse(spark)
    history.store_raw_history(warehouse, stages.read_league_history(spark, data_dir))
    refreshed_df = history.refresh_seasons(
        warehouse, *_read_downloads_and_aliases(spark, data_dir)
    )
    lineage_cols = ["row_id", "file_id", "line_no"]
    return refreshed_df.select(
        *lineage_cols, "league_code", "season", *MATCH_KEY, *RESULT_COLUMNS
    )


def merge_landed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected matches by match key, and return the updated clean history."""
    warehouse = Warehouse(spark)
    incoming_df, _ = run_concurrently(
        spark,
        lambda: history.incoming_matches(*_read_downloads_and_aliases(spark, data_dir)),
        lambda: history.store_clean_history(
            warehouse, stages.read_league_history(spark, data_dir)
        ),
    )
    merged_df = history.merge_matches(warehouse, incoming_df)
    return merged_df.select(
        *MATCH_KEY, "merge_action", "row_id", "season", "league_code", *RESULT_COLUMNS
    )


def csv_hand_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full league history to CSV, and read it back with the original schema."""
    history_df = stages.read_league_history(spark, data_dir)
    export_dir = Warehouse(spark).path(f"{tables.EXPORTS}/league_matches")
    csv_exchange.write_csv(history_df, export_dir)
    match_cols = [
        "row_id",
        "season",
        "league_code",
        *MATCH_KEY,
        "referee",
        *RESULT_COLUMNS,
    ]
    reloaded_df = csv_exchange.read_csv(spark, export_dir, history_df.schema)
    return reloaded_df.select(*match_cols, "ps_home", "ps_close_home")


def _read_downloads_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    return read_input(spark, data_dir, "league_files"), read_aliases(spark, data_dir)
