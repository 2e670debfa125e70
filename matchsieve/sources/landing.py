"""Read raw downloads from a landing directory into the input table schemas.

A file's league, season or match day is parsed from its path, and its fetch time is its
modification time. Unless the file name provides an id, the id is a hash of the path and fetch
time: it is stable across runs and changes when the file is fetched again. Filters on path-derived
columns prune all other files without opening them.
"""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.errors import MissingTableError
from matchsieve.operators.frames import create_local_df, materialize
from matchsieve.sources.files import FileSystemClient
from matchsieve.sources.manifests import SEASON_ROLLOVER_MONTH

_LEAGUE_PATH_PATTERN = r"^(\d\d)(\d\d)/([^/]+)\.csv\z"
_SCOREBOARD_PATH_PATTERN = r"(?:^|/)(\d{4})-?(\d\d)-?(\d\d)(?:/(-?\d+)|[^/]*)\.json\z"


def _path_group_expr(pattern: str, group: int) -> str:
    return f"regexp_extract(file_path, r'{pattern}', {group})"


_FIRST_YEAR, _SECOND_YEAR = (
    f"try_cast({_path_group_expr(_LEAGUE_PATH_PATTERN, n)} AS int)" for n in (1, 2)
)
_SCOREBOARD_DATE_EXPR = "try_cast(concat_ws('-', {}) AS date)".format(
    ", ".join(_path_group_expr(_SCOREBOARD_PATH_PATTERN, group) for group in (1, 2, 3))
)
_VALID_PATH_CONDITIONS = {
    "league_files": f"({_FIRST_YEAR} + 1) % 100 = {_SECOND_YEAR}",
    "cup_scoreboards": f"{_SCOREBOARD_DATE_EXPR} IS NOT NULL",
}


def read_league_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the league downloads under `folder` into the `league_files` schema."""
    return parse_league_downloads(read_files(spark, folder))


def read_cup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scoreboards under `folder` into the `cup_scoreboards` schema."""
    return parse_cup_scoreboards(read_files(spark, folder)).drop("file_path")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as one row with its relative `file_path` and its `text`.

    Content that is not valid UTF-8 is decoded as Latin-1. Spark lists empty files but returns no
    rows for them, so they are added from the file listing with a null `fetched_at`.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(folder):
        raise MissingTableError(f"No downloads found at {folder}")
    start_pos = len(fs.absolute(folder).rstrip("/")) + 2

    def relative_path_expr(uri: str) -> str:
        absolute_path = f"regexp_replace({uri}, '^[^:/]+:(//[^/]*)?', '')"
        return f"substr(url_decode(replace({absolute_path}, '+', '%2B')), {start_pos}) AS file_path"

    raw_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    non_empty_files = raw_df.selectExpr(
        relative_path_expr("_metadata.file_path"),
        "modificationTime AS fetched_at",
        "coalesce(try_validate_utf8(string(content)), decode(content, 'ISO-8859-1')) AS text",
    )
    all_paths = create_local_df(
        spark, zip(raw_df.inputFiles()), "uri string"
    ).selectExpr(relative_path_expr("uri"))
    empty_files = materialize(
        all_paths.join(non_empty_files.select("file_path"), "file_path", "left_anti")
    )
    all_files = non_empty_files.union(
        empty_files.selectExpr("file_path", "timestamp(NULL)", "''")
    )
    return all_files.selectExpr("*", "xxhash64(file_path, fetched_at) AS id")


def parse_league_downloads(files: DataFrame) -> DataFrame:
    """Parse files whose path matches `<season code>/<league code>.csv`, such as `2425/AB1.csv`."""
    return files.filter(_VALID_PATH_CONDITIONS["league_files"]).selectExpr(
        "id AS file_id",
        f"{_path_group_expr(_LEAGUE_PATH_PATTERN, 3)} AS league_code",
        f"{_season_expr(f'2000 + {_FIRST_YEAR}')} AS season",
        "fetched_at",
        "text AS csv_text",
    )


def parse_cup_scoreboards(files: DataFrame) -> DataFrame:
    """Parse files whose path matches `<day>/<board id>.json` or whose name starts with the day.

    Board ids must be numeric and unique within the landing directory.
    """
    valid_files = files.filter(_VALID_PATH_CONDITIONS["cup_scoreboards"]).selectExpr(
        "*", f"{_SCOREBOARD_DATE_EXPR} match_day"
    )
    start_year = f"year(match_day) - int(month(match_day) < {SEASON_ROLLOVER_MONTH})"
    return valid_files.selectExpr(
        f"coalesce(try_cast({_path_group_expr(_SCOREBOARD_PATH_PATTERN, 4)} AS bigint), id) AS board_id",
        f"{_season_expr(start_year)} AS season",
        "match_day",
        "fetched_at",
        "200 AS http_status",
        "text AS json_text",
        "file_path",
    )


def find_misplaced_files(files: DataFrame, table: str) -> DataFrame:
    """Return the files whose path does not follow the naming convention for `table`."""
    invalid_files = files.filter(f"({_VALID_PATH_CONDITIONS[table]}) IS NOT TRUE")
    return invalid_files.selectExpr(
        "file_path AS path", "fetched_at", "'odd_path' AS reason"
    )


def _season_expr(start_year: str) -> str:
    return f"format_string('%d-%d', {start_year}, {start_year} + 1)"
