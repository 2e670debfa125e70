"""Read input tables from a data directory.

Each table is a Parquet file or directory named `<table>.parquet`. The two download tables may
instead be a `<table>/` landing directory of raw files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchsieve.errors import MissingTableError
from matchsieve.functions.text import as_count, as_date
from matchsieve.operators.frames import collect_lookup, with_exprs
from matchsieve.schemas import INPUT_SCHEMAS
from matchsieve.sources.files import FileSystemClient
from matchsieve.sources.headers import STANDARD_ALIASES
from matchsieve.sources.landing import (
    find_misplaced_files,
    read_cup_folder,
    read_files,
    read_league_folder,
)

_FOLDER_READERS = {
    "league_files": read_league_folder,
    "cup_scoreboards": read_cup_folder,
}
_STRING_PARSERS = {"int": as_count, "date": as_date}


def input_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of `table` in `data_dir`."""
    return f"{_table_base_path(data_dir, table)}.parquet"


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Check whether `table` exists in `data_dir` as Parquet or as a landing directory."""
    fs = FileSystemClient(spark)
    if fs.exists(input_path(data_dir, table)):
        return True
    return table in _FOLDER_READERS and fs.exists(_table_base_path(data_dir, table))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table declared in `INPUT_SCHEMAS` from `data_dir`.

    `league_matches` keeps its source columns, because they determine which flags apply.
    """
    path = input_path(data_dir, table)
    if FileSystemClient(spark).exists(path):
        if table == "league_matches":
            return _cast_to_schema(spark.read.parquet(path), INPUT_SCHEMAS[table])
        return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    if has_input(spark, data_dir, table):
        return _FOLDER_READERS[table](spark, _table_base_path(data_dir, table))
    raise MissingTableError(f"Input table {table} not found at {path}")


def read_misplaced_files(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Return the landing files that `read_input` skips, or None if it reads no landing directory."""
    if FileSystemClient(spark).exists(input_path(data_dir, table)) or not has_input(
        spark, data_dir, table
    ):
        return None
    return find_misplaced_files(
        read_files(spark, _table_base_path(data_dir, table)), table
    )


def read_aliases(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the CSV header-to-column mapping, or `STANDARD_ALIASES` if there is no alias table."""
    if not has_input(spark, data_dir, "header_aliases"):
        return STANDARD_ALIASES
    return dict(
        collect_lookup(read_input(spark, data_dir, "header_aliases"), "header_aliases")
    )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns whose type differs from `schema`. Values that cannot be cast become null."""
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def cast_expr(column: str, source_type: str) -> str:
        if source_type == "string" and target_types[column] in _STRING_PARSERS:
            return _STRING_PARSERS[target_types[column]](column)
        return f"try_cast({column} AS {target_types[column]})"

    mismatched = [
        (name, dtype)
        for name, dtype in df.dtypes
        if target_types.get(name, dtype) != dtype
    ]
    return with_exprs(df, {name: cast_expr(name, dtype) for name, dtype in mismatched})


def _table_base_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}"
