"""Dashboard queries on scores derived from an external model's stored outputs."""

from functools import partial
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from matchsieve.jobs import reporting, run_log, tables
from matchsieve.operators.ensemble import filter_complete_outputs
from matchsieve.operators.frames import materialize
from matchsieve.plans import stages
from matchsieve.reports import alerts, details, scores, search
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS, SCORE_COLUMNS
from matchsieve.session import run_concurrently
from matchsieve.sources.inputs import has_input, read_input
from matchsieve.sources.warehouse import Warehouse


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three model outputs into a 0-100 integrity score and alert level, and write them."""
    scores_df = _store_external_scores(Warehouse(spark), data_dir)
    return scores_df.select(
        "output_id",
        *MATCH_KEY,
        *SCORE_COLUMNS,
        *RESULT_COLUMNS,
        "season",
        "league_name"
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's input and chart tables, and return its summary metrics."""
    warehouse = Warehouse(spark)
    loaders = [_store_external_scores, stages.store_unnamed_league]
    if has_input(spark, data_dir, "cup_scoreboards"):
        loaders.append(stages.store_raw_cup)
    run_concurrently(
        spark, *(partial(loader, warehouse, data_dir) for loader in loaders)
    )
    return reporting.refresh_dashboard(warehouse, tables.EXTERNAL_MODEL_SCORES)


def scoring_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append alert counts and the mean and max score to the run log, and return those entries."""
    warehouse = Warehouse(spark)
    metrics = scores.compute_run_metrics(stages.build_external_scores(spark, data_dir))
    return run_log.logged_metrics(
        warehouse, run_log.log_run(warehouse, "scoring", {}, metrics)
    )


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, share and display labels for each alert level."""
    distribution_df = scores.alert_distribution(
        stages.build_external_scores(spark, data_dir)
    )
    return scores.add_level_labels(
        distribution_df, read_input(spark, data_dir, "display_labels")
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analyst notifications for each match's first alert and any escalation."""
    return alerts.notifications(stages.build_external_scores(spark, data_dir))


def league_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leagues by mean score, max score and share of high alerts."""
    return scores.league_comparison(stages.build_external_scores(spark, data_dir))


def monthly_score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly time series of mean score and high alerts."""
    return scores.monthly_series(stages.build_external_scores(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league and season filter options in display order."""
    return scores.filter_domains(
        filter_complete_outputs(read_input(spark, data_dir, "model_outputs"))
    )


def score_histogram_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of integrity scores, stacked by alert level."""
    return scores.score_histogram(stages.build_external_scores(spark, data_dir))


def top_suspicious_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 matches with the highest integrity score."""
    return scores.top_suspicious(stages.build_external_scores(spark, data_dir))


def odds_goals_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of scored matches for plotting odds movement against goals."""
    matches = stages.build_clean_league(spark, data_dir)
    return scores.movement_goals_sample(
        matches, stages.build_external_scores(spark, data_dir)
    )


def match_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of scored matches for each saved search, newest first."""
    searches = search.load_searches(read_input(spark, data_dir, "saved_searches"))
    return search.get_search_pages(
        stages.build_external_scores(spark, data_dir), searches
    )


def match_search_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of matches for each saved search, by descending integrity score."""
    searches = search.load_searches(read_input(spark, data_dir, "saved_searches"))
    return search.get_search_pages(
        stages.build_external_scores(spark, data_dir), searches, "integrity_score"
    )


def match_table_sorting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's requested page for every sort column and direction of the match table."""
    searches = search.load_searches(read_input(spark, data_dir, "saved_searches"))
    orderings = list(
        starmap(search.Ordering, product(search.TABLE_COLUMNS, (False, True)))
    )
    return search.get_sorted_pages(
        stages.build_external_scores(spark, data_dir), searches, orderings
    )


def cup_match_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's requested page of cup matches, with round, venue and attendance."""
    searches = search.load_searches(read_input(spark, data_dir, "saved_searches"))
    return search.get_cup_pages(
        materialize(stages.build_cup_results(spark, data_dir)), searches
    )


def match_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match's score, severity bands and flag count for each lookup request."""
    return details.match_details(
        read_input(spark, data_dir, "match_lookups"),
        stages.build_external_scores(spark, data_dir),
        stages.build_processed_league(spark, data_dir),
        read_input(spark, data_dir, "display_labels"),
    )


def match_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match's key metrics for each lookup request, highlighting unusual values."""
    requests = read_input(spark, data_dir, "match_lookups")
    return details.match_highlights(
        requests, stages.build_processed_league(spark, data_dir)
    )


def match_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' goals, shots, corners, cards and form for each lookup request."""
    requests = read_input(spark, data_dir, "match_lookups")
    return details.match_fact_sheets(
        requests, stages.build_processed_league(spark, data_dir)
    )


def _store_external_scores(warehouse: Warehouse, data_dir: str) -> DataFrame:
    scores_df = stages.build_external_scores(warehouse.spark, data_dir)
    return warehouse.replace(tables.EXTERNAL_MODEL_SCORES, scores_df, by_season=True)
