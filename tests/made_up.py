"""Small synthetic input tables for the tests, with deliberately invalid or corrupted values."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchsieve.schemas import INPUT_SCHEMAS

LOAD_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
CSV_HEADER = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"

_TEAMS = [*(f"Club {letter}" for letter in "ABCDEFGHIJKL"), *["Busy FC"] * 9]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "\tClub A ",
    "　Club B ",
    "CLUB A",
    'Quote "B", Old Boys',
    "Back\\slash\\",
    "Élan Žižkov",
    "😀" * 100,
    "Ａ wide",
    "x" * 101,
]
_CSV_SPECIAL_STRINGS = [
    "Two\nlines",
    "Carriage\rreturn",
    "Both\r\nkinds",
    '"',
    '""',
    "#note",
    "a\x00b",
]
_SEASONS = ["2022-2023", "2023-2024", "2024-2025"]
_EDGE_CASE_SEASONS = [
    "",
    "2024",
    "../up/é=1",
    "2019-2020",
    "a season with too long a name",
]
_EDGE_CASE_RESULTS = [None, "", "h", " A ", "d ", "X", "HH"]
_EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, -250.0]
_EDGE_CASE_CELLS = [
    "",
    " ",
    "#N/A",
    " 2 ",
    "2.0",
    "2.00",
    "-1",
    "+3",
    ".5",
    "4.",
    "1e2",
    "12345",
    "٣",
]
_EDGE_CASE_SCORES = ["", "1.0", " 1", "0011", "12345", "1\n"]
_EDGE_CASE_DATES = [
    "",
    "TBC",
    "31/02/2024",
    "29/02/24",
    " 3/8/2023 ",
    "1/2/99",
    "2024-2-3",
    "3/8/202",
]


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the input table's schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write `rows` to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def match(
    row_id: int, day: int | None, home: str, away: str, score=(1, 0), **overrides
) -> dict:
    """Build a league match row dated `day` days after 2024-01-01."""
    home_goals, away_goals = score
    return {
        "row_id": row_id,
        "landed_at": LOAD_TIMESTAMP,
        "league_code": "L1",
        "season": "2023-2024",
        "match_date": None if day is None else date(2024, 1, 1) + timedelta(day),
        "home_team": home,
        "away_team": away,
        "home_goals": home_goals,
        "away_goals": away_goals,
        "ft_result": (
            "H" if home_goals > away_goals else "A" if home_goals < away_goals else "D"
        ),
        **overrides,
    }


def make_download(
    file_id: int, *lines: str, league="L1", season="2023-2024", hour=0
) -> dict:
    """Build a league download row whose CSV text consists of `lines`."""
    return {
        "file_id": file_id,
        "league_code": league,
        "season": season,
        "fetched_at": LOAD_TIMESTAMP + timedelta(hours=hour),
        "csv_text": "\n".join(lines),
    }


def make_event(
    event_id: str, kickoff: str, score=("1", "0"), completed=True, **overrides
) -> dict:
    """Build a scoreboard event between two fixed teams; `overrides` apply to its competition."""
    competitors = [
        {
            "id": side,
            "homeAway": side,
            "score": goals,
            "team": {"displayName": f"{side} team"},
        }
        for side, goals in zip(("home", "away"), score, strict=True)
    ]
    competition = {
        "status": {"type": {"completed": completed}},
        "competitors": competitors,
        **overrides,
    }
    return {"id": event_id, "date": kickoff, "competitions": [competition]}


def make_scoreboard(
    board_id: int, *events: dict, season="2023-2024", **overrides
) -> dict:
    """Build a row for a successfully fetched scoreboard containing `events`."""
    return {
        "board_id": board_id,
        "season": season,
        "match_day": date(2023, 9, 21),
        "fetched_at": LOAD_TIMESTAMP,
        "http_status": 200,
        "json_text": json.dumps({"events": events}),
        **overrides,
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )
