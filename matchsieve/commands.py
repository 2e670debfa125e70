"""CLI command handlers. Each takes the warehouse and the parsed arguments."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from matchsieve.jobs import (
    folders,
    history,
    publishing,
    relational,
    reporting,
    rescoring,
    runs,
    scoring,
    tables,
)
from matchsieve.jobs.process import process_league_history
from matchsieve.jobs.resume import Run
from matchsieve.operators.ensemble import add_scores
from matchsieve.operators.features import add_league_features, add_league_name
from matchsieve.operators.frames import with_exprs, create_local_df
from matchsieve.operators.processing import process_matches
from matchsieve.reports import details, flags, scores
from matchsieve.reports.constraints import audit_constraints
from matchsieve.reports.search import Search, get_cup_pages, get_search_pages
from matchsieve.schemas import MatchKeys
from matchsieve.sources.csv_exchange import write_csv
from matchsieve.sources.inputs import has_input, read_aliases, read_input
from matchsieve.sources.warehouse import Warehouse
from matchsieve.streaming.alerts import (
    get_or_create_anomaly_range,
    maintain_monthly_alerts,
)
from matchsieve.streaming.downloads import maintain_cup_matches, maintain_league_matches
from matchsieve.streaming.runner import read_arrivals
from matchsieve.streaming.scores import maintain_scores
from matchsieve.streaming.team_form import maintain_team_form

# Maps each streaming table to its source input table.
STREAMS = {
    "league": "league_files",
    "cup": "cup_scoreboards",
    "team-form": "league_matches",
    "scores": "league_matches",
    "monthly-alerts": "model_outputs",
}


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load the downloads for the most recent seasons into the raw tables."""
    _run_ingest_step("ingest", warehouse, args)


def ingest_league_folder(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the raw league table from a folder of CSV files and show a per-file load report."""
    aliases = read_aliases(warehouse.spark, args.data)
    leagues_df = _read_input_table(warehouse, args, "leagues")
    filter_args = (args.date, args.seasons, args.code or ())
    result = folders.ingest_league_folder(
        warehouse, args.folder, aliases, leagues_df, *filter_args
    )
    return result.report.orderBy("league_code", "season")


def ingest_cup_folder(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the raw cup table from a folder of JSON files and show match counts per season."""
    filter_args = (args.date, args.seasons, args.mode)
    return folders.ingest_cup_folder(
        warehouse, args.folder, *filter_args
    ).report.orderBy("season")


def process(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Clean the raw tables and add anomaly flags."""
    return runs.ingest_and_process(warehouse, args.data, args.date, "process")


def ingest_and_process(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the ingest step followed by the process step."""
    return _run_ingest_step("all", warehouse, args)


def process_history(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build the processed league table from the stored history instead of from downloads."""
    if args.history:
        matches_df = history.read_history(warehouse, args.history)
    else:
        matches_df = _read_input_table(warehouse, args, "league_matches")
    enriched_df = add_league_name(
        matches_df, _read_input_table(warehouse, args, "leagues")
    )
    return flags.flag_summary(process_league_history(warehouse, enriched_df).matches)


def train(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and save a model on a processed table, then score that table."""
    return scores.top_suspicious(
        scoring.train_and_score(warehouse, scoring.MODELS[args.model])
    )


def score(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score a processed table with the saved model."""
    scores_df = scoring.score_with_saved_model(warehouse, scoring.MODELS[args.model])
    return scores.alert_distribution(scores_df)


def what_if(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score user-entered matches with the saved model."""
    entries_df = _read_input_table(warehouse, args, "whatif_entries")
    return warehouse.replace(
        tables.WHAT_IF_SCORES, scoring.score_what_if(warehouse, entries_df)
    )


def weekly(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest, process and score the current season. Interrupted runs can be resumed."""
    return _run_scheduled_job("weekly", runs.weekly_scoring, warehouse, args)


def monthly(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest and process three seasons, retrain and score. Interrupted runs can be resumed."""
    return _run_scheduled_job("monthly", runs.monthly_retraining, warehouse, args)


def explore(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """Write the exploratory analysis report."""
    return reporting.write_exploratory_report(warehouse)


def dashboard(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """Refresh the dashboard tables."""
    return reporting.refresh_dashboard(warehouse)


def search(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show one page of scored league or cup matches, newest first by default."""
    criteria = Search(0, args.league, args.season, args.level, args.team, args.page)
    scores_df = warehouse.read(scoring.MODELS[args.model].scores_table, args.season)
    page_df = get_search_pages(
        scores_df, [criteria], args.sort, descending=not args.ascending
    )
    return page_df.drop("search_id").orderBy("place")


def browse_cup(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show one page of cup matches with round, venue and attendance, newest first."""
    criteria = Search(seasons=args.season, team_search=args.team, page_no=args.page)
    return (
        get_cup_pages(warehouse.read(tables.RAW_CUP), [criteria])
        .drop("search_id")
        .orderBy("place")
    )


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write match details, notifications and the relational scores table from the stored scores."""
    input_dfs = (
        _read_input_table(warehouse, args, table)
        for table in ("match_lookups", "display_labels")
    )
    publishing.publish_scores(warehouse, *input_dfs)


def show_match(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show a scored league match with its severity bands, statistics and both teams' form."""
    request_rows = [(0, args.day, args.home, args.away)]
    schema = "request_id bigint, match_date date, home_team string, away_team string"
    request_df = create_local_df(warehouse.spark, request_rows, schema)
    scores_df, matches_df = (
        warehouse.read(table).filter(col("match_date") == args.day)
        for table in (tables.LEAGUE_SCORES, tables.PROCESSED_LEAGUE)
    )
    labels_df = _read_input_table(warehouse, args, "display_labels")
    details_df = details.match_details(request_df, scores_df, matches_df, labels_df)
    join_keys = ["request_id", *MatchKeys.of(matches_df).ordinal]
    joined_df = details_df.join(
        details.match_fact_sheets(request_df, matches_df), join_keys
    ).drop(*join_keys)
    string_df = with_exprs(
        joined_df, {column: f"string({column})" for column in joined_df.columns}
    )
    return string_df.unpivot([], None, "fact", "value")


def alerts(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """Record and show league score alerts not yet reported to analysts."""
    return reporting.record_alerts(warehouse).orderBy(desc("integrity_score"))


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """Print a table's unreferenced folders so that a retention job can delete them."""
    for folder in warehouse.unused_folders(args.table):
        print(folder)


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table as CSV files to the warehouse's exports folder."""
    df = warehouse.read(args.table, args.season)
    write_csv(df, warehouse.path(f"{tables.EXPORTS}/{args.table}"))


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the downloaded leagues and seasons in the raw history."""
    if not warehouse.exists(tables.RAW_HISTORY):
        history.store_raw_history(
            warehouse, _read_input_table(warehouse, args, "league_matches")
        )
    history.refresh_seasons(warehouse, *_read_downloads_and_aliases(warehouse, args))


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert new and corrected matches into the clean history."""
    _ensure_clean_history(warehouse, args)
    history.merge_matches(
        warehouse,
        history.incoming_matches(*_read_downloads_and_aliases(warehouse, args)),
    )


def rescore(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Upsert the downloads into the clean history, then process and score it with the saved model."""
    _ensure_clean_history(warehouse, args)
    leagues_df = _read_input_table(warehouse, args, "leagues")
    merged_df = rescoring.merge_and_rescore(
        warehouse, *_read_downloads_and_aliases(warehouse, args), leagues_df
    )
    group_columns = ["merge_action", "alert_level"]
    return merged_df.groupBy(group_columns).count().orderBy(group_columns)


def audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count the stored rows that violate a constraint of the relational tables."""
    matches_df = _read_input_table(warehouse, args, "league_matches")
    return audit_constraints(
        matches_df, _read_input_table(warehouse, args, "model_outputs")
    )


def load_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Load the relational tables from the stored history."""
    matches_df = _read_input_table(warehouse, args, "league_matches")
    relational.load_history(warehouse, matches_df)
    if args.own_scores:
        league_dfs = map(
            warehouse.read, (tables.LEAGUE_SCORES, tables.PROCESSED_LEAGUE)
        )
        relational.load_integrity_scores(warehouse, *league_dfs)
    elif has_input(warehouse.spark, args.data, "model_outputs"):
        external_scores_df = add_scores(
            _read_input_table(warehouse, args, "model_outputs")
        )
        processed_df = process_matches(add_league_features(matches_df))
        relational.load_integrity_scores(warehouse, external_scores_df, processed_df)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update a streaming table from the files arriving in a landing folder."""
    _start_stream(warehouse, args).awaitTermination()


def _ensure_clean_history(warehouse: Warehouse, args: Namespace) -> None:
    if not warehouse.exists(tables.CLEAN_HISTORY):
        history.store_clean_history(
            warehouse, _read_input_table(warehouse, args, "league_matches")
        )


def _start_stream(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    spark, interval = warehouse.spark, args.interval
    stream_df = read_arrivals(spark, args.landing, STREAMS[args.live_table])
    match args.live_table:
        case "league":
            aliases = read_aliases(spark, args.data)
            return maintain_league_matches(warehouse, stream_df, aliases, interval)
        case "cup":
            return maintain_cup_matches(warehouse, stream_df, interval)
        case "team-form":
            return maintain_team_form(warehouse, stream_df, interval)
        case "scores":
            return maintain_scores(
                warehouse, stream_df, scoring.LEAGUE_MODEL.prefix, interval
            )
        case _:
            anomaly_range = get_or_create_anomaly_range(
                warehouse, _read_input_table(warehouse, args, "model_outputs")
            )
            return maintain_monthly_alerts(
                warehouse, stream_df, anomaly_range, interval
            )


def _run_ingest_step(
    step: str, warehouse: Warehouse, args: Namespace
) -> DataFrame | None:
    filter_args = (args.seasons, args.league or ())
    return runs.ingest_and_process(warehouse, args.data, args.date, step, *filter_args)


def _run_scheduled_job(
    name: str, job: Callable[..., DataFrame], warehouse: Warehouse, args: Namespace
) -> DataFrame:
    run = Run(warehouse, args.run_id or f"{name}-{args.date}")
    return scores.alert_distribution(job(run, args.data, args.date, args.seasons))


def _read_input_table(warehouse: Warehouse, args: Namespace, table: str) -> DataFrame:
    return read_input(warehouse.spark, args.data, table)


def _read_downloads_and_aliases(
    warehouse: Warehouse, args: Namespace
) -> tuple[DataFrame, dict[str, str]]:
    downloads_df = _read_input_table(warehouse, args, "league_files")
    return downloads_df, read_aliases(warehouse.spark, args.data)
