"""Coverage statistics for match tables: teams, seasons, competitions and date range."""

from pyspark.sql import DataFrame

from matchsieve.config import CUP_NAME
from matchsieve.functions.dates import to_utc_date
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    group_by_sketch_shard,
    aggregate_exprs,
)
from matchsieve.schemas import MATCH_KEY, RESULT_COLUMNS, MatchKeys

# 2^14 registers per HyperLogLog sketch, for a standard error under 1%.
_SKETCH_BITS = 14


def align_cup_columns(cup_matches: DataFrame) -> DataFrame:
    """Add the `league_name` and `match_date` columns that reports expect to cup matches."""
    return with_exprs(
        cup_matches, league_name=f"'{CUP_NAME}'", match_date=to_utc_date("kickoff")
    )


def union_competitions(league_matches: DataFrame, cup_matches: DataFrame) -> DataFrame:
    """Union league and cup matches, filling columns missing from either source with nulls."""
    common_cols = ["league_name", "season", *MATCH_KEY, *RESULT_COLUMNS]
    ordinal_exprs = ", ".join(
        f"string({column})" for column in MatchKeys.of(league_matches).ordinal
    )
    league_df = league_matches.selectExpr(
        "'league' AS source",
        f"concat_ws('-', {ordinal_exprs}) AS match_ref",
        *common_cols,
        *existing_columns(league_matches, ["referee"]),
    )
    cup_df = align_cup_columns(cup_matches).selectExpr(
        "'cup' AS source",
        "event_id AS match_ref",
        *common_cols,
        "stadium",
        "attendance",
    )
    return league_df.unionByName(cup_df, allowMissingColumns=True)


def coverage(matches: DataFrame, source: str) -> DataFrame:
    """Return a single row of exact coverage statistics for `matches`."""
    teams_df = matches.selectExpr(
        "*", "posexplode(array(home_team, away_team)) AS (side, team)"
    )
    return aggregate_exprs(
        teams_df,
        source=f"'{source}'",
        matches="count_if(side = 0)",
        teams="count(DISTINCT team)",
        seasons="count(DISTINCT season)",
        competitions="count(DISTINCT league_name)",
        first_date="min(match_date)",
        last_date="max(match_date)",
        mean_total_goals="avg(total_goals)",
    )


def estimate_coverage(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct teams, referees and leagues in raw data, per season and overall (`all`).

    A single scan builds fixed-size HyperLogLog sketches, merged per season and then overall.
    """
    sketch_cols = ("home_team", "away_team", "referee", "league_code")
    # Hash the values first because hll_sketch_agg ignores empty strings.
    sketch_template = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_SKETCH_BITS})"
    )
    shards_df = aggregate_exprs(
        group_by_sketch_shard(
            raw_df.select("season", "match_date", *sketch_cols), "season"
        ),
        row_count="count(*)",
        first_date="min(match_date)",
        last_date="max(match_date)",
        **{column: sketch_template.format(column) for column in sketch_cols},
    )
    merge_exprs = {
        "row_count": "coalesce(sum(row_count), 0)",
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
        **{column: f"hll_union_agg({column})" for column in sketch_cols},
    }
    seasons_df = materialize(
        aggregate_exprs(shards_df.groupBy("season"), **merge_exprs)
    )
    overall_df = aggregate_exprs(seasons_df, season="'all'", **merge_exprs)
    return seasons_df.union(overall_df).selectExpr(
        "season",
        "row_count",
        "first_date",
        "last_date",
        "hll_sketch_estimate(hll_union(home_team, away_team)) AS teams",
        "hll_sketch_estimate(referee) AS referees",
        "hll_sketch_estimate(league_code) AS league_codes",
    )
