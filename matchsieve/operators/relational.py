"""Schemas and transformations for the five relational tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchsieve.errors import UnusableInputError
from matchsieve.functions.numbers import finite_or_null, clip_non_negative
from matchsieve.functions.odds import movement
from matchsieve.functions.text import is_valid_result, normalize_result
from matchsieve.operators.cleaning import filter_complete_matches, deduplicate_matches
from matchsieve.operators.flags import flag_bitmask, flags_as_json
from matchsieve.operators.form import compute_team_records
from matchsieve.operators.frames import with_exprs, has_columns
from matchsieve.operators.joins import salted_join, hint_shuffle_join
from matchsieve.operators.ordering import first_per_key_low_shuffle
from matchsieve.operators.slices import group_hash
from matchsieve.schemas import (
    BOOKMAKERS,
    CLOSING_SOURCE,
    INPUT_SCHEMAS,
    MARKETS,
    MATCH_KEY,
    MATCH_STATS,
    OPENING_SOURCE,
    OUTCOMES,
    RESULT_COLUMNS,
    TEAM_COLUMNS,
    get_score_key,
    columns_ddl,
)

MATCH_DETAILS = ("kickoff_time", "ht_home_goals", "ht_away_goals", "ht_result")

_OPENING_ODDS_COLUMNS = ("home_win_odds", "draw_odds", "away_win_odds")
_GOAL_LINE_COLUMNS = ("over25_odds", "under25_odds")
_CLOSING_ODDS_COLUMNS = ("home_win_close", "draw_close", "away_win_close")
_MOVEMENT_COLUMNS = tuple(f"odds_movement_{outcome}" for outcome in OUTCOMES)

# Reserved for future, more granular models; currently stored as 0.
_SUB_SCORES = tuple(
    f"{category}_anomaly_score"
    for category in ("odds", "performance", "historical", "referee", "betting_volume")
)

MATCHES_SCHEMA = (
    "match_id bigint, season string, match_date date, kickoff_time string, home_team string, "
    "away_team string, home_goals int, away_goals int, ht_home_goals int, ht_away_goals int, "
    "ft_result string, ht_result string, referee string"
)
BETTING_ODDS_SCHEMA = (
    "match_id bigint, bookmaker string, "
    f"{columns_ddl((*_OPENING_ODDS_COLUMNS, *_GOAL_LINE_COLUMNS, *_CLOSING_ODDS_COLUMNS, *_MOVEMENT_COLUMNS), 'double')}"
)
MATCH_STATS_SCHEMA = f"match_id bigint, {columns_ddl(MATCH_STATS, 'int')}"
INTEGRITY_SCORES_SCHEMA = (
    f"match_id bigint, output_id bigint, integrity_score double, {columns_ddl(_SUB_SCORES, 'double')}, "
    "alert_level string, alert_reasons string, reviewed boolean"
)
TEAM_FORM_SCHEMA = (
    "team string, season string, matches_played bigint, wins bigint, draws bigint, losses bigint, "
    "goals_scored bigint, goals_conceded bigint, current_win_streak int, current_loss_streak int, "
    "current_unbeaten_streak int, last5_results string, avg_goals_scored double, "
    "avg_goals_conceded double"
)

# Maximum lengths of string columns, in characters.
MAX_LENGTHS = {"season": 20, "home_team": 100, "away_team": 100, "referee": 100}
TEXT_TOO_LONG = " OR ".join(
    f"length({column}) > {max_length}" for column, max_length in MAX_LENGTHS.items()
)

_REJECTION_REASON = f"""CASE WHEN match_date IS NULL THEN 'date_null'
                      WHEN {TEXT_TOO_LONG} THEN 'text_too_long' END"""


def build_candidate_matches(
    history: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Return one row per complete match in the stored history, with `extra_columns` left raw.

    Columns missing from the history are null, just as for a season published without them.
    """
    input_schema = StructType.fromDDL(INPUT_SCHEMAS["league_matches"])
    names = ["row_id", "season", *MATCH_KEY, *RESULT_COLUMNS, "referee", *extra_columns]
    return deduplicate_matches(
        filter_complete_matches(
            history.to(StructType([input_schema[n] for n in names]))
        )
    )


def filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Return the matches that satisfy the table constraints, with `row_id` renamed to `match_id`.

    Every table that references a match is built from these rows, ensuring referential integrity.
    """
    return matches.filter(f"{_REJECTION_REASON} IS NULL").withColumnRenamed(
        "row_id", "match_id"
    )


def rejected(matches: DataFrame) -> DataFrame:
    """Return the matches that violate a table constraint, with the rejection `reason`."""
    validated_df = with_exprs(
        matches.select("row_id", "season", *MATCH_KEY, "referee"),
        reason=_REJECTION_REASON,
    )
    return validated_df.filter("reason IS NOT NULL")


def match_rows(matches: DataFrame) -> DataFrame:
    """Build the matches table, setting invalid kick-off times and half-time results to null."""
    is_valid_time = r"kickoff_time RLIKE r'^([01]\d|2[0-3]):[0-5]\d\z'"
    ht_result = normalize_result("ht_result")
    df = with_exprs(
        filter_valid_matches(matches),
        kickoff_time=f"if({is_valid_time}, kickoff_time, NULL)",
        ht_result=f"if({is_valid_result(ht_result)}, {ht_result}, NULL)",
    )
    return _conform_to_schema(df, MATCHES_SCHEMA)


def betting_odds_rows(matches: DataFrame) -> DataFrame:
    """Build the betting odds table: one row per match and bookmaker with at least one price."""
    price_cols = (*_OPENING_ODDS_COLUMNS, *_GOAL_LINE_COLUMNS, *_CLOSING_ODDS_COLUMNS)
    stack_rows = [
        f"'{bookmaker}', {', '.join(_price_columns(bookmaker))}"
        for bookmaker in (*BOOKMAKERS, *MARKETS)
    ]
    unpivoted_df = filter_valid_matches(matches).selectExpr(
        "match_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (bookmaker, {', '.join(price_cols)})",
    )
    df = with_exprs(
        unpivoted_df,
        {
            **{
                price: clip_non_negative(price)
                for price in (*_OPENING_ODDS_COLUMNS, *_CLOSING_ODDS_COLUMNS)
            },
            **{price: finite_or_null(price) for price in _GOAL_LINE_COLUMNS},
            **dict(
                zip(
                    _MOVEMENT_COLUMNS,
                    map(movement, _OPENING_ODDS_COLUMNS, _CLOSING_ODDS_COLUMNS),
                    strict=True,
                )
            ),
        },
    )
    return _conform_to_schema(
        df.filter(f"coalesce({', '.join(price_cols)}) IS NOT NULL"), BETTING_ODDS_SCHEMA
    )


def match_stats_rows(matches: DataFrame) -> DataFrame:
    """Build the match statistics table: one row per match with at least one non-null statistic."""
    stats_df = filter_valid_matches(matches).filter(
        f"coalesce({', '.join(MATCH_STATS)}) IS NOT NULL"
    )
    return _conform_to_schema(stats_df, MATCH_STATS_SCHEMA)


def require_match_ids(processed_df: DataFrame) -> None:
    """Raise unless `processed_df` has `row_id`, which the relational tables use as `match_id`."""
    if not has_columns(processed_df, "row_id"):
        raise UnusableInputError(
            "Only scores of the stored league history have a match id"
        )


def join_scores_to_matches(scores: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Left-join each score to its match's `match_id` and `flag_bits`, which are null if unmatched.

    Many matches share a date, so the join key starts with a hash to avoid sorting by team name.
    """
    require_match_ids(processed_df)
    flags_df = filter_valid_matches(processed_df).selectExpr(
        *MATCH_KEY, "match_id", f"{flag_bitmask(processed_df)} AS flag_bits"
    )
    score_key = get_score_key(scores)
    scores_df = scores.select(
        *MATCH_KEY, *score_key, "scored_at", "integrity_score", "alert_level"
    )
    teams_hash = group_hash([f"string({team})" for team in TEAM_COLUMNS])
    scores_df, flags_df = (
        with_exprs(side, _teams=teams_hash) for side in (scores_df, flags_df)
    )
    joined_df = salted_join(
        scores_df,
        [hint_shuffle_join(flags_df)],
        ["_teams", *MATCH_KEY],
        score_key,
        "left",
    )
    return joined_df.drop("_teams")


def build_integrity_scores(joined_scores: DataFrame) -> DataFrame:
    """Build the integrity scores table: the latest score for each match, marked as unreviewed.

    Only scores from an external model have an `output_id`. To avoid shuffling matches with a single
    score, `joined_scores` is scanned three times, so it should be stored or checkpointed.
    """
    matched_df = joined_scores.filter("match_id IS NOT NULL")
    latest_first = [
        f"{column} DESC" for column in ("scored_at", *get_score_key(matched_df))
    ]
    latest_df = first_per_key_low_shuffle(matched_df, ["match_id"], latest_first)
    output_id = "output_id" if has_columns(latest_df, "output_id") else "bigint(NULL)"
    df = with_exprs(
        latest_df,
        dict.fromkeys(_SUB_SCORES, "0D"),
        output_id=output_id,
        reviewed="false",
    )
    with_reasons_df = with_exprs(df, alert_reasons=flags_as_json("flag_bits"))
    return _conform_to_schema(with_reasons_df, INTEGRITY_SCORES_SCHEMA)


def team_form_rows(matches: DataFrame) -> DataFrame:
    """Build the team form table from checkpointed `matches`: totals and final streaks per season."""
    df = with_exprs(
        compute_team_records(matches, matches.count(), per=["season"]),
        current_win_streak="int(win_streak)",
        current_loss_streak="int(loss_streak)",
        current_unbeaten_streak="int(unbeaten_streak)",
        avg_goals_scored="goals_scored / matches_played",
        avg_goals_conceded="goals_conceded / matches_played",
    )
    return _conform_to_schema(df, TEAM_FORM_SCHEMA)


def _price_columns(bookmaker: str) -> list[str]:
    """Return a bookmaker's wide-format opening, goal line and closing columns, NULL if absent."""
    null_expr = "double(NULL)"
    return [
        *(f"{bookmaker}_{outcome}" for outcome in OUTCOMES),
        *(
            f"{bookmaker}_{line}" if bookmaker in MARKETS else null_expr
            for line in ("over25", "under25")
        ),
        *(
            f"{CLOSING_SOURCE}_{o}" if bookmaker == OPENING_SOURCE else null_expr
            for o in OUTCOMES
        ),
    ]


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.to(StructType.fromDDL(schema))
