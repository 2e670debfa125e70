"""Column groups, input table schemas and match key definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchsieve.errors import UnusableInputError

SIDES = ("home", "away")
OUTCOMES = ("home", "draw", "away")

# Price sources: opening prices by bookmaker, one closing price, and market summaries.
BOOKMAKERS = ("b365", "bw", "iw", "ps", "wh", "vc")
OPENING_SOURCE = "ps"
CLOSING_SOURCE = "ps_close"
MARKETS = ("max", "avg", "bb_max", "bb_avg")
PRICE_SOURCES = (*BOOKMAKERS, CLOSING_SOURCE, *MARKETS)

OUTCOME_PRICES = tuple(
    f"{source}_{outcome}" for source in PRICE_SOURCES for outcome in OUTCOMES
)
GOAL_LINE_PRICES = tuple(
    f"{market}_{line}" for market in MARKETS for line in ("over25", "under25")
)
MATCH_STATS = tuple(
    f"{side}_{stat}"
    for stat in (
        "shots",
        "shots_on_target",
        "corners",
        "fouls",
        "yellow_cards",
        "red_cards",
    )
    for side in SIDES
)

TEAM_COLUMNS = ("home_team", "away_team")
RESULT_COLUMNS = ("home_goals", "away_goals", "ft_result")
MATCH_KEY = ("match_date", *TEAM_COLUMNS)
SCORE_COLUMNS = ("integrity_score", "alert_level", "iso_score", "rf_score", "lr_score")

# The match key as a struct, for null-safe joins in which null dates compare equal.
MATCH_STRUCT = f"struct({', '.join(MATCH_KEY)})"

# League file columns other than the match date, grouped by data type.
LEAGUE_STRING_COLUMNS = (
    "division",
    "kickoff_time",
    *TEAM_COLUMNS,
    "ft_result",
    "ht_result",
    "referee",
)
LEAGUE_COUNT_COLUMNS = (
    "home_goals",
    "away_goals",
    "ht_home_goals",
    "ht_away_goals",
    *MATCH_STATS,
    "bb_num_ou_bookmakers",
    "bb_num_1x2_bookmakers",
)
LEAGUE_PRICE_COLUMNS = (*OUTCOME_PRICES, *GOAL_LINE_PRICES)


def columns_ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build a DDL schema string that declares all `columns` as `data_type`."""
    return ", ".join(f"{column} {data_type}" for column in columns)


INPUT_SCHEMAS = {
    "league_matches": (
        "row_id bigint, landed_at timestamp, league_code string, season string, match_date date, "
        f"{columns_ddl(LEAGUE_STRING_COLUMNS, 'string')}, {columns_ddl(LEAGUE_COUNT_COLUMNS, 'int')}, "
        f"{columns_ddl(LEAGUE_PRICE_COLUMNS, 'double')}"
    ),
    "league_files": (
        "file_id bigint, league_code string, season string, fetched_at timestamp, csv_text string"
    ),
    "cup_scoreboards": (
        "board_id bigint, season string, match_day date, fetched_at timestamp, http_status int, "
        "json_text string"
    ),
    "model_outputs": (
        "output_id bigint, scored_at timestamp, match_date date, home_team string, "
        "away_team string, home_goals int, away_goals int, ft_result string, season string, "
        "league_name string, iso_raw double, rf_proba double, lr_proba double"
    ),
    "leagues": "league_code string, league_name string",
    "match_lookups": (
        "request_id bigint, requested_at timestamp, match_date date, home_team string, "
        "away_team string"
    ),
    "whatif_entries": (
        "entry_id bigint, entered_at timestamp, home_team string, away_team string, "
        "home_goals int, away_goals int, total_cards int, ht_result_changed int, "
        "result_surprise int, streak_break int, odds_movement_pct double"
    ),
    "header_aliases": "source_header string, target_column string",
    "saved_searches": (
        "search_id bigint, league_names array<string>, seasons array<string>, "
        "alert_levels array<string>, team_search string, page_no int"
    ),
    "display_labels": (
        "label_code string, caption string, explanation string, icon string, colour string"
    ),
}


@dataclass(frozen=True)
class MatchKeys:
    """The event-time column and input-order key of a match table.

    `ordinal` is unique and non-null; rows with a lower ordinal came earlier in the input.
    """

    played: str
    ordinal: tuple[str, ...]

    @property
    def match(self) -> tuple[str, ...]:
        """The natural key shared by duplicate records of a match."""
        return (self.played, *TEAM_COLUMNS)

    @staticmethod
    def of(matches: DataFrame) -> MatchKeys:
        """Infer the keys of stored history, downloaded league rows or cup rows from the schema."""
        for keys in _KNOWN_KEYS:
            if set(keys.ordinal) <= set(matches.columns):
                return keys
        expected_columns = " or ".join(str(list(keys.ordinal)) for keys in _KNOWN_KEYS)
        raise UnusableInputError(f"A match table needs the columns {expected_columns}")


_KNOWN_KEYS = (
    MatchKeys("match_date", ("row_id",)),
    MatchKeys("match_date", ("file_id", "line_no")),
    MatchKeys("kickoff", ("board_id", "event_no")),
)


def get_score_key(scores: DataFrame) -> tuple[str, ...]:
    """Return the key columns: `output_id` for external model outputs, else the scored row's key."""
    return (
        ("output_id",)
        if "output_id" in scores.columns
        else MatchKeys.of(scores).ordinal
    )
