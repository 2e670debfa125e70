"""Team form: running records, streaks and recent results.

A *record* is a mergeable aggregate over a contiguous range of a team's matches: its totals, ending
streaks and last five results. A single match is also a record, and consecutive records merge into
one. The same window expressions therefore apply to the matches within a slice of a very long
history, to the slices themselves, and to the monthly records stored by the streaming jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from matchsieve.operators.frames import with_exprs
from matchsieve.operators.slices import IN_LARGE_GROUP, SLICE, slice_large_groups
from matchsieve.schemas import SIDES, MatchKeys

NUM_RECENT_RESULTS = 5

_TOTAL_COLUMNS = (
    "matches_played",
    "wins",
    "draws",
    "losses",
    "goals_scored",
    "goals_conceded",
)
_STREAK_COLUMNS = ("win_streak", "loss_streak", "unbeaten_streak")
RECORD_COLUMNS = (*_TOTAL_COLUMNS, *_STREAK_COLUMNS, "last5_results")

# Maps each form column to the side it describes and a SQL expression over that side's record.
_FORM_FEATURES = {
    "home_win_streak": ("home", "int(win_streak)"),
    "away_loss_streak": ("away", "int(loss_streak)"),
    **{f"{side}_form_last5": (side, "last5_results") for side in SIDES},
    **{
        f"{side}_avg_{goals}": (side, f"{goals} / greatest(matches_played, 1)")
        for side in SIDES
        for goals in ("goals_scored", "goals_conceded")
    },
}
FORM_SIDES = {column: side for column, (side, _) in _FORM_FEATURES.items()}


def compute_pre_match_form(
    matches: DataFrame,
    match_count: int,
    initial_records: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute both teams' form before each of the cleaned `matches`, keyed by match ordinal.

    A team's history covers all leagues and seasons, home and away, ordered by date with nulls last.
    It starts from the team's row in `initial_records`, if any. The `keep` columns are passed
    through. `matches` is scanned up to four times, so it should be stored or checkpointed.

    With `initial_records`, a team name may be null if that side's form is not needed. Such entries
    are excluded from every team's history.
    """
    keys = MatchKeys.of(matches)
    flagged_df = with_exprs(matches, faces_itself="home_team = away_team")
    entries = _explode_team_entries(flagged_df, ["faces_itself", *keep])
    if initial_records is None:
        prior_df = _compute_prior_records(
            entries, _entry_sort_keys(keys), 2 * match_count
        )
    else:
        # Initial records are null in every sort column, so they sort first.
        team_entries = entries.filter("team IS NOT NULL").unionByName(
            initial_records, allowMissingColumns=True
        )
        null_team_entries = entries.filter("team IS NULL").drop(*RECORD_COLUMNS)
        prior_df = _compute_prior_records(
            team_entries, _entry_sort_keys(keys), 2 * match_count
        )
        prior_df = prior_df.filter("is_away IS NOT NULL").unionByName(
            null_team_entries, allowMissingColumns=True
        )

    # If the home and away teams are the same, use the home entry's history for both sides.
    match_window = f"PARTITION BY {', '.join(keys.ordinal)} ORDER BY is_away"
    form_exprs = {
        column: (
            f"if(faces_itself, {expr}, lead({expr}) OVER ({match_window}))"
            if side == "away"
            else expr
        )
        for column, (side, expr) in _FORM_FEATURES.items()
    }
    return (
        with_exprs(prior_df, form_exprs)
        .filter("NOT is_away")
        .select(*keys.ordinal, *keep, *_FORM_FEATURES)
    )


def compute_team_records(
    matches: DataFrame, match_count: int, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the cleaned `matches` into one record per non-null team and value of `per`."""
    group_by = ["team", *per]
    order_by = _entry_sort_keys(MatchKeys.of(matches))
    entries = _explode_team_entries(matches, per).filter("team IS NOT NULL")
    sliced_df = slice_large_groups(entries, group_by, order_by, 2 * match_count)
    if sliced_df is None:
        return merge_records(entries, group_by, order_by)
    return merge_records(
        merge_records(sliced_df, [*group_by, SLICE], order_by), group_by, [SLICE]
    )


def merge_records(
    records: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge the consecutive records of each group into one. Groups must be of bounded size."""
    lead_expr = f"lead(matches_played) OVER ({_window(group_by, order_by)})"
    flagged_df = with_exprs(records, _is_last=f"{lead_expr} IS NULL")
    cumulative_df = _accumulate_records(
        flagged_df, group_by, order_by, skip_current=False
    )
    return cumulative_df.filter("_is_last").select(*group_by, *RECORD_COLUMNS)


def _entry_sort_keys(keys: MatchKeys) -> list[str]:
    return ["undated", keys.played, *keys.ordinal, "is_away"]


def _explode_team_entries(matches: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each match into two single-match records, one for each team."""
    keys = MatchKeys.of(matches)
    exploded_df = matches.selectExpr("*", "explode(array(false, true)) AS is_away")
    outcomes = with_exprs(
        exploded_df,
        won="ft_result = if(is_away, 'A', 'H')",
        lost="ft_result = if(is_away, 'H', 'A')",
    )
    return outcomes.selectExpr(
        "if(is_away, away_team, home_team) AS team",
        f"{keys.played} IS NULL AS undated",
        keys.played,
        *keys.ordinal,
        "is_away",
        *keep,
        "1 AS matches_played",
        "int(won) AS wins",
        "int(NOT won AND NOT lost) AS draws",
        "int(lost) AS losses",
        "if(is_away, away_goals, home_goals) AS goals_scored",
        "if(is_away, home_goals, away_goals) AS goals_conceded",
        "int(won) AS win_streak",
        "int(lost) AS loss_streak",
        "int(NOT lost) AS unbeaten_streak",
        "CASE WHEN won THEN 'W' WHEN lost THEN 'L' ELSE 'D' END AS last5_results",
    )


def _compute_prior_records(
    entries: DataFrame, order_by: Sequence[str], entry_count: int
) -> DataFrame:
    """Replace each entry's record with the aggregate of all preceding entries for its team."""
    sliced_df = slice_large_groups(entries, ["team"], order_by, entry_count)
    if sliced_df is None:
        return _accumulate_records(entries, ["team"], order_by, skip_current=True)

    partition_by = ["team", SLICE]
    slice_records = merge_records(
        sliced_df.filter(IN_LARGE_GROUP), partition_by, order_by
    )
    prior_slices_df = _accumulate_records(
        slice_records, ["team"], [SLICE], skip_current=True
    ).selectExpr(
        *partition_by, *(f"{field} AS earlier_{field}" for field in RECORD_COLUMNS)
    )
    within_slice_df = _accumulate_records(
        sliced_df, partition_by, order_by, skip_current=True
    )
    totals = {
        field: f"{field} + coalesce(earlier_{field}, 0)" for field in _TOTAL_COLUMNS
    }
    streaks = {
        field: f"{field} + if({field} = matches_played, coalesce(earlier_{field}, 0), 0)"
        for field in _STREAK_COLUMNS
    }
    return with_exprs(
        within_slice_df.join(broadcast(prior_slices_df), partition_by, "left"),
        {**totals, **streaks},
        last5_results=_concat_recent_results(
            ["earlier_last5_results", "last5_results"]
        ),
    )


def _accumulate_records(
    records: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    skip_current: bool,
) -> DataFrame:
    """Replace each record with the cumulative record of its window partition.

    A streak is computed as the number of matches since the last one that broke it.
    """
    window = _window(partition_by, order_by)
    frame_end = "1 PRECEDING" if skip_current else "CURRENT ROW"
    over_clause = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    totals = {
        field: f"coalesce(sum({field}) {over_clause}, 0)" for field in _TOTAL_COLUMNS
    }
    break_positions = {
        field: f"if({field} < matches_played, _reached - {field}, 0)"
        for field in _STREAK_COLUMNS
    }
    streaks = {
        field: f"{totals['matches_played']} - coalesce(max({position}) {over_clause}, 0)"
        for field, position in break_positions.items()
    }
    lags = reversed(range(skip_current, skip_current + NUM_RECENT_RESULTS))
    recent_results = [f"lag(last5_results, {lag}) OVER ({window})" for lag in lags]

    running_count = f"sum(matches_played) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    counted_df = with_exprs(records, _reached=running_count)
    return with_exprs(
        counted_df,
        {**totals, **streaks},
        last5_results=_concat_recent_results(recent_results),
    )


def _window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def _concat_recent_results(results: Sequence[str]) -> str:
    return f"right(concat_ws('', {', '.join(results)}), {NUM_RECENT_RESULTS})"
