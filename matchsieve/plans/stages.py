"""Intermediate pipeline stages shared by multiple queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchsieve.jobs import ingest, tables
from matchsieve.jobs.process import process_raw_table
from matchsieve.jobs.scoring import LEAGUE_MODEL
from matchsieve.models.integrity import Training, train
from matchsieve.models.labels import LABEL_INPUTS
from matchsieve.models.registry import save_model
from matchsieve.operators.cleaning import clean_matches
from matchsieve.operators.ensemble import add_scores
from matchsieve.operators.features import add_league_features, add_league_name
from matchsieve.operators.frames import existing_columns
from matchsieve.operators.processing import process_matches
from matchsieve.schemas import MATCH_KEY, OUTCOMES, RESULT_COLUMNS
from matchsieve.sources import cup_json
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse

# Fixed as-of date for selecting seasons, so that query results are reproducible.
RUN_DATE = date(2025, 5, 12)

_ANALYSED_COLUMNS = (
    *("row_id", "season", "league_code", *MATCH_KEY, *RESULT_COLUMNS, "referee"),
    *(f"avg_odds_{outcome}" for outcome in OUTCOMES),
    *("total_fouls", "total_corners", *LEAGUE_MODEL.features, "total_flags"),
)


def read_league_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `league_matches` input table."""
    return read_input(spark, data_dir, "league_matches")


def build_raw_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw league history with feature columns added."""
    return add_league_features(read_league_history(spark, data_dir))


def build_clean_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated league matches, with features computed before cleaning."""
    return clean_matches(build_raw_league(spark, data_dir))


def build_processed_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned league matches with team form and flags."""
    return process_matches(build_raw_league(spark, data_dir))


def build_league_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed league matches, pruned to the columns used by models and reports."""
    matches = build_processed_league(spark, data_dir)
    return matches.select(existing_columns(matches, _ANALYSED_COLUMNS))


def with_league_name(matches: DataFrame, data_dir: str) -> DataFrame:
    """Add `league_name` from the `leagues` lookup table."""
    return add_league_name(
        matches, read_input(matches.sparkSession, data_dir, "leagues")
    )


def build_raw_cup(
    spark: SparkSession, data_dir: str, timeline: bool = True, statistics: bool = True
) -> DataFrame:
    """Parse the cup scoreboards into one row per completed event."""
    scoreboards_df = read_input(spark, data_dir, "cup_scoreboards")
    return cup_json.read_matches(scoreboards_df, timeline, statistics)


def build_cup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and context columns of each completed cup event."""
    return build_raw_cup(spark, data_dir, timeline=False, statistics=False)


def build_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from an external model's stored outputs."""
    return add_scores(read_input(spark, data_dir, "model_outputs"))


def materialize_model_inputs(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Write the label inputs and additional `columns` of the processed matches to a table.

    Training scans this data about a dozen times, usually for one or two columns. A table allows
    column pruning, whereas a checkpoint would deserialize full rows on every scan.
    """
    matches = build_processed_league(spark, data_dir)
    inputs = matches.select(
        existing_columns(matches, ["row_id", *LABEL_INPUTS, *columns])
    )
    return Warehouse(spark).replace(tables.MODEL_INPUTS, inputs)


def train_league_model(spark: SparkSession, data_dir: str) -> Training:
    """Train a new league model on the league history."""
    features = LEAGUE_MODEL.features
    return train(materialize_model_inputs(spark, data_dir, features), features)


def create_warehouse_with_model(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing a league model trained on the league history."""
    warehouse = Warehouse(spark)
    store_league_model(warehouse, data_dir)
    return warehouse


def store_league_model(warehouse: Warehouse, data_dir: str) -> None:
    """Train the league model on the league history and save it."""
    save_model(
        warehouse,
        LEAGUE_MODEL.prefix,
        train_league_model(warehouse.spark, data_dir).model,
    )


def store_processed_league(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Write the processed league columns used by models and reports, with league names."""
    matches = with_league_name(
        build_league_for_analysis(warehouse.spark, data_dir), data_dir
    )
    return warehouse.replace(tables.PROCESSED_LEAGUE, matches)


def store_unnamed_league(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Write the same table as `store_processed_league`, for jobs that do not need league names."""
    return warehouse.replace(
        tables.PROCESSED_LEAGUE, build_league_for_analysis(warehouse.spark, data_dir)
    )


def store_raw_cup(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Write the raw cup table."""
    return ingest.ingest_cup(
        warehouse, read_input(warehouse.spark, data_dir, "cup_scoreboards")
    )


def store_processed_cup(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Write the raw cup table and the processed table derived from it."""
    store_raw_cup(warehouse, data_dir)
    return process_raw_table(warehouse, tables.RAW_CUP, tables.PROCESSED_CUP).matches
