"""End-to-end pipelines: ingestion and processing, weekly scoring and monthly retraining."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchsieve.errors import UnusableInputError
from matchsieve.jobs import ingest, scoring, tables
from matchsieve.jobs.process import Processed, process_raw_table
from matchsieve.jobs.resume import Run
from matchsieve.models.registry import get_saved_model_path
from matchsieve.operators.frames import (
    has_columns,
    create_local_df,
    count_scan_partitions,
    union_all,
)
from matchsieve.reports.coverage import align_cup_columns
from matchsieve.reports.flags import get_top_flagged
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS
from matchsieve.session import run_concurrently
from matchsieve.sources.inputs import (
    has_input,
    read_aliases,
    read_input,
    read_misplaced_files,
)
from matchsieve.sources.manifests import (
    FIRST_CUP_YEAR,
    FIRST_LEAGUE_YEAR,
    get_recent_seasons,
)
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("ingest", "process", "all")

# Lookback window of each pipeline, in seasons.
FULL_RUN_SEASONS = 5
WEEKLY_SEASONS = 1
MONTHLY_SEASONS = 3


@dataclass(frozen=True)
class DownloadSelection:
    """The downloads in `data_dir` for the most recent `seasons` as of `run_date`.

    If `leagues` is not empty, league files are filtered to those league codes or names.
    """

    data_dir: str
    run_date: date
    seasons: int
    leagues: Sequence[str] = ()

    def read(
        self, warehouse: Warehouse, table: str, id_column: str, first_year: int
    ) -> DataFrame:
        """Read the selected seasons of the input `table` and quarantine files at unexpected paths.

        Downloads are stored in arrival order, so recent seasons are clustered in a few partitions.
        Repartitioning by `id_column` keeps those few tasks from doing all the parsing.
        """
        misplaced_files = read_misplaced_files(warehouse.spark, self.data_dir, table)
        if misplaced_files is not None:
            ingest.quarantine_misplaced_files(warehouse, table, misplaced_files)
        season_labels = [
            season.label
            for season in get_recent_seasons(self.run_date, self.seasons, first_year)
        ]
        input_df = read_input(warehouse.spark, self.data_dir, table)
        num_partitions = max(
            count_scan_partitions(input_df),
            warehouse.spark.sparkContext.defaultParallelism,
        )
        return input_df.filter(col("season").isin(season_labels)).repartition(
            num_partitions, id_column
        )


@dataclass(frozen=True)
class _Source:
    name: str
    input_table: str
    raw_table: str
    processed_table: str
    ingest: Callable[[Warehouse, DownloadSelection], DataFrame]

    def process(self, warehouse: Warehouse) -> Processed:
        return process_raw_table(warehouse, self.raw_table, self.processed_table)


def _ingest_leagues(warehouse: Warehouse, downloads: DownloadSelection) -> DataFrame:
    spark = warehouse.spark
    files = downloads.read(warehouse, "league_files", "file_id", FIRST_LEAGUE_YEAR)
    leagues = read_input(spark, downloads.data_dir, "leagues")
    if downloads.leagues:
        selected_leagues = create_local_df(
            spark, zip(downloads.leagues), "league string"
        )
        files = ingest.filter_by_leagues(files, leagues, selected_leagues)
    aliases = read_aliases(spark, downloads.data_dir)
    return ingest.ingest_leagues(warehouse, files, aliases, leagues, newest_only=True)


def _ingest_cup(warehouse: Warehouse, downloads: DownloadSelection) -> DataFrame:
    scoreboards = downloads.read(
        warehouse, "cup_scoreboards", "board_id", FIRST_CUP_YEAR
    )
    return ingest.ingest_cup(warehouse, scoreboards)


_SOURCES = (
    _Source(
        "league",
        "league_files",
        tables.RAW_LEAGUE,
        tables.PROCESSED_LEAGUE,
        _ingest_leagues,
    ),
    _Source(
        "cup", "cup_scoreboards", tables.RAW_CUP, tables.PROCESSED_CUP, _ingest_cup
    ),
)


def ingest_and_process(
    warehouse: Warehouse,
    data_dir: str,
    run_date: date,
    step: str = "all",
    seasons: int = FULL_RUN_SEASONS,
    leagues: Sequence[str] = (),
) -> DataFrame | None:
    """Run ingestion, processing or both for the league and cup sources, depending on `step`.

    A missing, empty or failing source is logged and skipped; the run fails only if both are
    skipped. Returns the most flagged matches of each source, or None if `step` is "ingest".
    """
    if step not in STEPS:
        raise ValueError(f"step must be one of {STEPS}, not {step!r}")
    downloads = DownloadSelection(data_dir, run_date, seasons, leagues)
    source_errors: dict[str, str] = {}

    def run_source(source: _Source) -> DataFrame | None:
        try:
            if step != "process":
                source.ingest(warehouse, downloads)
            if warehouse.read(source.raw_table).isEmpty():
                raise UnusableInputError("it has no usable rows")
            return (
                None
                if step == "ingest"
                else _get_most_flagged_matches(source, source.process(warehouse))
            )
        except Exception as error:
            log.error("Source %s is skipped: %s", source.name, error)
            source_errors[source.name] = str(error)
            return None

    results = run_concurrently(
        warehouse.spark, *(partial(run_source, source) for source in _SOURCES)
    )
    if len(source_errors) == len(_SOURCES):
        raise UnusableInputError(f"Neither source has data: {source_errors}")
    reports = [result for result in results if result is not None]
    return union_all(reports) if reports else None


def weekly_scoring(
    run: Run,
    data_dir: str,
    run_date: date,
    seasons: int = WEEKLY_SEASONS,
    spec: scoring.ModelSpec = scoring.LEAGUE_MODEL,
) -> DataFrame:
    """Ingest and process the current season, and score it with the saved model."""
    get_saved_model_path(run.warehouse, spec.prefix)
    downloads = DownloadSelection(data_dir, run_date, seasons)
    return _run_scheduled_pipeline(
        run, downloads, spec, "score", scoring.score_with_saved_model
    )


def monthly_retraining(
    run: Run,
    data_dir: str,
    run_date: date,
    seasons: int = MONTHLY_SEASONS,
    spec: scoring.ModelSpec = scoring.LEAGUE_MODEL,
) -> DataFrame:
    """Ingest and process recent seasons, retrain and overwrite the saved model, and score them."""
    downloads = DownloadSelection(data_dir, run_date, seasons)
    return _run_scheduled_pipeline(
        run, downloads, spec, "retrain", scoring.train_and_score
    )


def _run_scheduled_pipeline(
    run: Run,
    downloads: DownloadSelection,
    spec: scoring.ModelSpec,
    step_name: str,
    score_fn: Callable[[Warehouse, scoring.ModelSpec, str], DataFrame],
) -> DataFrame:
    warehouse = run.warehouse

    def prepare_source(source: _Source) -> None:
        if not has_input(warehouse.spark, downloads.data_dir, source.input_table):
            log.warning(
                "Source %s is skipped: %s is missing", source.name, source.input_table
            )
            return
        raw_table = source.raw_table
        processed_table = source.processed_table
        run.step(
            f"ingest-{source.name}",
            [raw_table],
            lambda: source.ingest(warehouse, downloads),
        )
        run.step(
            f"process-{source.name}",
            [raw_table, processed_table],
            lambda: source.process(warehouse),
        )

    run_concurrently(
        warehouse.spark, *(partial(prepare_source, source) for source in _SOURCES)
    )
    step_tables = [spec.matches_table, spec.scores_table]
    run.step(step_name, step_tables, lambda: score_fn(warehouse, spec, run.run_id))
    return warehouse.read(spec.scores_table)


def _get_most_flagged_matches(source: _Source, processed: Processed) -> DataFrame:
    top_flagged = get_top_flagged(processed.matches)
    aligned = (
        top_flagged
        if has_columns(top_flagged, "match_date")
        else align_cup_columns(top_flagged)
    )
    output_columns = [
        "place",
        "season",
        *MATCH_KEY,
        *RESULT_COLUMNS,
        "total_flags",
        "flagged_matches",
    ]
    return aligned.selectExpr(f"'{source.name}' AS source", *output_columns)
