"""Transform raw rows into processed matches: cleaning, team form and flags.

Deduplication and form run on a narrow projection of the columns they need. Joining the result back
on the unique ordinal removes the duplicates from the full-width rows, which are shuffled only once.
"""

import math

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_FLAG_RULES, FlagRules
from matchsieve.errors import UnusableInputError
from matchsieve.operators.cleaning import (
    filter_complete_matches,
    deduplicate_matches,
    normalize_matches,
)
from matchsieve.operators.distribution import SummaryStats
from matchsieve.operators.features import add_league_features, add_match_totals
from matchsieve.operators.flags import add_flags
from matchsieve.operators.form import compute_pre_match_form
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    aggregate_exprs,
)
from matchsieve.schemas import RESULT_COLUMNS, MatchKeys
from matchsieve.session import run_concurrently
from matchsieve.sources.layout import SEASON_START_YEAR_EXPR

_MIN_ROWS_PER_TASK = 10_000


def process_matches(
    raw_df: DataFrame, rules: FlagRules = DEFAULT_FLAG_RULES, by_season: bool = False
) -> DataFrame:
    """Clean league or cup rows that already have features, and add team form and anomaly flags.

    With `by_season`, each partition holds few seasons, ready for a write partitioned by season.
    Raises `UnusableInputError` if a match has a null ordinal.
    """
    with_form_df, card_stats = _clean_and_add_form(
        normalize_matches(raw_df), raw_df, by_season
    )
    return add_flags(with_form_df, card_stats, rules)


def process_history(
    history: DataFrame, rules: FlagRules = DEFAULT_FLAG_RULES, by_season: bool = False
) -> DataFrame:
    """Like `process_matches`, but for league rows that have no features yet.

    Features are added after the shuffle, which cuts its size by a third when all columns are kept.
    A query that needs only a few columns is better off adding the features first.
    """
    with_form_df, card_stats = _clean_and_add_form(
        history, add_match_totals(history), by_season
    )
    return add_flags(
        normalize_matches(add_league_features(with_form_df)), card_stats, rules
    )


def _clean_and_add_form(
    df: DataFrame, with_totals_df: DataFrame, by_season: bool
) -> tuple[DataFrame, SummaryStats]:
    """Return the complete, deduplicated rows of `df` with team form, and their card statistics."""
    keys = MatchKeys.of(df)
    season_cols = ["season"] * by_season
    columns = existing_columns(
        with_totals_df,
        [*keys.ordinal, *keys.match, *RESULT_COLUMNS, "total_cards", *season_cols],
    )
    results = materialize(
        deduplicate_matches(filter_complete_matches(with_totals_df.select(columns)))
    )
    match_counts, card_stats = run_concurrently(
        df.sparkSession,
        lambda: _count_matches(
            results, SEASON_START_YEAR_EXPR if by_season else "int(0)"
        ),
        lambda: SummaryStats.of(results, "total_cards"),
    )
    form_df = compute_pre_match_form(
        results, sum(match_counts.values()), keep=season_cols
    )
    if by_season:
        return _join_form_by_season(df, form_df, match_counts), card_stats
    # Both sides grow with the data, so prevent a low size estimate from triggering a broadcast.
    return df.join(form_df.hint("merge"), list(keys.ordinal)), card_stats


def _count_matches(results: DataFrame, group_expr: str) -> dict[int, int]:
    ordinal = MatchKeys.of(results).ordinal
    has_null_ordinal = " OR ".join(f"{column} IS NULL" for column in ordinal)
    grouped = with_exprs(results, _group=group_expr).groupBy("_group")
    counts = aggregate_exprs(
        grouped, matches="count(*)", unplaced=f"count_if({has_null_ordinal})"
    ).collect()
    if null_count := sum(row.unplaced for row in counts):
        raise UnusableInputError(
            f"{null_count} matches have no {' or no '.join(ordinal)}"
        )
    return {year: match_count for year, match_count, _ in counts}


def _join_form_by_season(
    df: DataFrame, form_df: DataFrame, match_counts: dict[int, int]
) -> DataFrame:
    """Join on the ordinal in single-season partitions, allocated in proportion to `match_counts`."""
    total_matches = max(sum(match_counts.values()), 1)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(total_matches / shuffle_partitions, _MIN_ROWS_PER_TASK)
    ordinal = MatchKeys.of(df).ordinal
    row_hash, cases, num_partitions = f"xxhash64({', '.join(ordinal)})", [], 0
    for year, match_count in sorted(match_counts.items()) or [(0, 1)]:
        season_partitions = math.ceil(match_count / rows_per_task)
        cases.append(
            f"WHEN {year} THEN {num_partitions} + pmod({row_hash}, {season_partitions})"
        )
        num_partitions += season_partitions
    partition_id = f"int(CASE {SEASON_START_YEAR_EXPR} {' '.join(cases)} ELSE pmod({row_hash}, {num_partitions}) END)"

    df, form_df = (
        with_exprs(side, _task=partition_id).repartitionById(num_partitions, "_task")
        for side in (df, form_df)
    )
    return df.join(form_df.drop("season").hint("merge"), [*ordinal, "_task"]).drop(
        "_task"
    )
