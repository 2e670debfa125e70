"""Parse cup scoreboards: nested JSON documents that list the events of a match day."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from matchsieve.functions.odds import result_from_goals
from matchsieve.functions.text import parse_decimal, parse_utc_timestamp
from matchsieve.operators.features import add_cup_features
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    aggregate_exprs,
    ensure_min_parallelism,
)
from matchsieve.operators.ordering import first_per_key
from matchsieve.schemas import SIDES

_VENUE_SCHEMA = (
    "struct<fullName: string, address: struct<city: string, country: string>>"
)
_STATISTIC_SCHEMA = "struct<name: string, displayValue: string, value: double>"
_DETAIL_SCHEMA = """struct<
    type: struct<text: string>, team: struct<id: string>, scoringPlay: boolean,
    clock: struct<value: double, displayValue: string>>"""

# Marks the end of the array that wraps each JSON document. Random, so input cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps each extracted team statistic to its name in the scoreboard JSON.
STATISTIC_SOURCE_NAMES = {
    "fouls": "foulsCommitted",
    "corners": "wonCorners",
    "shots_on_target": "shotsOnTarget",
    "possession": "possessionPct",
}

FIRST_HALF_SECONDS = 2700

# Sort order for deduplication: the first listing of each event is kept.
LISTING_ORDER = ("kickoff NULLS LAST", "board_id", "event_no")

# Scoreboard columns propagated to each event. Only scoreboards read from a directory have a path.
_SCOREBOARD_METADATA_COLUMNS = ("season", "file_path")

_EVENT_OUTCOMES = ("too_few_sides", "not_completed", "bad_score", "repeated", "kept")


def event_schema(timeline: bool = True, statistics: bool = True) -> str:
    """Return the event DDL schema, optionally with the large timeline and statistics arrays."""
    competitor_schema = f"""struct<
        id: string, homeAway: string, score: string, form: string, team: struct<displayName: string>
        {f", statistics: array<{_STATISTIC_SCHEMA}>" if statistics else ""}>"""
    competition_schema = f"""struct<
        status: struct<type: struct<completed: boolean>>, attendance: bigint, venue: {_VENUE_SCHEMA},
        series: struct<title: string>, leg: struct<displayValue: string>,
        competitors: array<{competitor_schema}> {f", details: array<{_DETAIL_SCHEMA}>" if timeline else ""}>"""
    return f"""struct<
        id: string, date: string, season: struct<displayName: string>, venue: {_VENUE_SCHEMA},
        competitions: array<{competition_schema}>>"""


def read_matches(
    scoreboards: DataFrame, timeline: bool = True, statistics: bool = True
) -> DataFrame:
    """Return one row per completed event, with its context, `timeline`, `statistics` and features.

    Spark cannot prune the JSON schema through the events array. Disabling both optional parts
    when a job does not need them halves the parsing time.
    """
    return deduplicate_listings(read_listings(scoreboards, timeline, statistics))


def read_listings(
    scoreboards: DataFrame, timeline: bool = True, statistics: bool = True
) -> DataFrame:
    """Return every listed event with its scoreboard `status` and validation error (`fault`).

    A scoreboard without events produces one placeholder row.
    """
    events = _explode_events(scoreboards, event_schema(timeline, statistics))
    column_exprs = _result_exprs() | _context_exprs()
    if timeline:
        events = _with_plays_by_side(events)
        column_exprs |= _timeline_exprs()
    if statistics:
        column_exprs |= _statistic_exprs()
    return events.selectExpr(
        "event_id",
        "board_id",
        "event_no",
        *existing_columns(scoreboards, _SCOREBOARD_METADATA_COLUMNS),
        "kickoff",
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
        "status",
        "fault",
    )


def get_rejected_listings(listings: DataFrame) -> DataFrame:
    """Return the `rejections` in `listings`, without treating duplicate events as rejected."""
    return rejections(
        with_exprs(listings, fate="if(event_no IS NULL, NULL, coalesce(fault, 'kept'))")
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first valid listing of each event and add the match features."""
    valid_listings = listings.filter("fault IS NULL").drop("status", "fault")
    matches = first_per_key(valid_listings, ["event_id"], LISTING_ORDER)
    return add_cup_features(
        with_exprs(matches, ft_result=result_from_goals("home_goals", "away_goals"))
    )


def classify_events(scoreboards: DataFrame) -> DataFrame:
    """Label each listed event with its validation and deduplication outcome (`fate`).

    A scoreboard without events produces one row with a null `fate`.
    """
    listing_key = ["board_id", "event_no"]
    events = _explode_events(
        scoreboards, event_schema(timeline=False, statistics=False)
    )
    events = materialize(
        events.select(*listing_key, "status", "event_id", "kickoff", "fault")
    )
    deduplicated = first_per_key(
        events.filter("fault IS NULL"), ["event_id"], LISTING_ORDER
    )
    return events.join(
        deduplicated.selectExpr(*listing_key, "'kept' AS won"), listing_key, "left"
    ).selectExpr(
        *listing_key,
        "status",
        "event_id",
        "if(event_no IS NULL, NULL, coalesce(fault, won, 'repeated')) AS fate",
    )


def audit_scoreboards(classified_events: DataFrame) -> DataFrame:
    """Return each scoreboard's status and event counts by outcome."""
    return aggregate_exprs(
        classified_events.groupBy("board_id", "status"),
        listed_events="count(fate)",
        **{outcome: f"count_if(fate = '{outcome}')" for outcome in _EVENT_OUTCOMES},
    )


def rejections(classified_events: DataFrame) -> DataFrame:
    """Return one row per rejected event, plus one with a null `event_no` per invalid scoreboard."""
    return classified_events.filter("status <> 'ok' OR fate <> 'kept'").selectExpr(
        "board_id",
        "event_no",
        "if(event_no IS NULL, NULL, event_id) AS event_id",
        "coalesce(fate, status) AS reason",
        *existing_columns(classified_events, ["file_path"]),
    )


def _parse_scoreboards(scoreboards: DataFrame, event_ddl: str) -> DataFrame:
    """Parse each scoreboard into a `status` and, if it is valid, its `events`.

    `from_json` ignores trailing content after the first JSON value. Wrapping the document in an
    array with a sentinel element verifies in the same pass that it is exactly one object.
    """
    sentinel_suffix = f',{{"_end":"{_END_SENTINEL}"}}]'
    wrapped_json = expr(
        f"if(http_status = 200, concat('[', json_text, '{sentinel_suffix}'), NULL)"
    )
    schema = f"array<struct<events: array<{event_ddl}>, _end: string>>"
    parts = from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    parsed = ensure_min_parallelism(scoreboards, "board_id").withColumn("parts", parts)
    has_sentinel = f"get(parts, 1)._end = '{_END_SENTINEL}'"
    is_valid_json = f"size(parts) = 2 AND get(parts, 0) IS NOT NULL AND {has_sentinel}"
    return parsed.selectExpr(
        "board_id",
        *existing_columns(scoreboards, _SCOREBOARD_METADATA_COLUMNS),
        f"""CASE WHEN {is_valid_json} THEN 'ok'
                 WHEN http_status = 200 THEN 'unreadable' ELSE 'failed' END AS status""",
        f"if({is_valid_json}, get(parts, 0).events, NULL) AS events",
    )


def _explode_events(scoreboards: DataFrame, event_ddl: str) -> DataFrame:
    """Return one row per event, with both competitors and any validation error (`fault`)."""
    events = _parse_scoreboards(scoreboards, event_ddl).selectExpr(
        "board_id",
        *existing_columns(scoreboards, _SCOREBOARD_METADATA_COLUMNS),
        "status",
        "posexplode_outer(events) AS (index, event)",
    )
    events = with_exprs(
        events,
        event_no="index + 1",
        event_id="coalesce(event.id, '')",
        kickoff=parse_utc_timestamp("event.date"),
        game="get(event.competitions, 0)",
    )
    competitor_template = (
        "get(filter(game.competitors, team -> team.homeAway = '{}'), 0)"
    )
    events = with_exprs(
        events,
        {
            side: f"coalesce({competitor_template.format(side)}, get(game.competitors, {position}))"
            for position, side in enumerate(SIDES)
        },
    )
    has_invalid_score = " OR ".join(
        rf"{side}.score NOT RLIKE r'^\d{{1,4}}\z'" for side in SIDES
    )
    return with_exprs(
        events,
        fault=f"""CASE WHEN coalesce(array_size(game.competitors), 0) < 2 THEN 'too_few_sides'
                       WHEN game.status.type.completed IS NOT TRUE THEN 'not_completed'
                       WHEN {has_invalid_score} THEN 'bad_score' END""",
    )


def _with_plays_by_side(events: DataFrame) -> DataFrame:
    """Split the timeline by side. Plays not attributed to the home team count as away plays."""
    plays = "coalesce(game.details, array())"
    return with_exprs(
        events,
        home_plays=f"filter({plays}, play -> play.team.id <=> home.id)",
        away_plays=f"filter({plays}, play -> NOT play.team.id <=> home.id)",
    )


def _result_exprs() -> dict[str, str]:
    return {
        **{f"{side}_team": f"nullif({side}.team.displayName, '')" for side in SIDES},
        **{
            f"{side}_goals": f"coalesce(try_cast({side}.score AS int), 0)"
            for side in SIDES
        },
    }


def _context_exprs() -> dict[str, str]:
    venue = "coalesce(game.venue, event.venue)"
    return {
        "stadium": f"nullif({venue}.fullName, '')",
        "city": f"nullif({venue}.address.city, '')",
        "country": f"nullif({venue}.address.country, '')",
        "attendance": "game.attendance",
        "round_title": "nullif(game.series.title, '')",
        "leg": "nullif(game.leg.displayValue, '')",
        "season_name": "nullif(event.season.displayName, '')",
        **{f"{side}_form": f"nullif({side}.form, '')" for side in SIDES},
    }


def _timeline_exprs() -> dict[str, str]:
    is_red_card = "play.type.text RLIKE '(?i)red'"
    is_yellow_card = f"play.type.text RLIKE '(?i)yellow' AND NOT {is_red_card}"
    is_first_half_goal = (
        f"play.scoringPlay AND coalesce(play.clock.value, 0) <= {FIRST_HALF_SECONDS}"
    )
    goals_template = "filter({}, play -> play.scoringPlay)"
    aggregate_templates = {
        "{}_yellow_cards": f"size(filter({{}}, play -> {is_yellow_card}))",
        "{}_red_cards": f"size(filter({{}}, play -> {is_red_card}))",
        "goal_minutes_{}": f"array_join({goals_template}.clock.displayValue, ',', '')",
        "ht_{}_goals": f"size(filter({{}}, play -> {is_first_half_goal}))",
    }
    return {
        name.format(side): sql.format(f"{side}_plays")
        for name, sql in aggregate_templates.items()
        for side in SIDES
    }


def _statistic_exprs() -> dict[str, str]:
    value_expr = f"if(stat.displayValue IS NULL, stat.value, {parse_decimal('stat.displayValue')})"
    return {
        f"{side}_{column}": f"""get(transform(
            filter({side}.statistics, stat -> stat.name = '{source_name}'), stat -> {value_expr}), 0)"""
        for column, source_name in STATISTIC_SOURCE_NAMES.items()
        for side in SIDES
    }


CONTEXT_COLUMNS = tuple(_context_exprs())
TIMELINE_COLUMNS = tuple(_timeline_exprs())
STATISTIC_COLUMNS = tuple(_statistic_exprs())
