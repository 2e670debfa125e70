"""Frequency, league breakdown and correlation of anomaly flags on processed matches."""

from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_LABEL_RULES, FLAGS
from matchsieve.functions.numbers import percent
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    aggregate_exprs,
)
from matchsieve.operators.ordering import top_rows, add_row_number
from matchsieve.schemas import RESULT_COLUMNS, MatchKeys


def get_top_flagged(
    matches: DataFrame, limit: int = 15, min_flags: int = 2
) -> DataFrame:
    """Return the most flagged matches (earliest first on ties) and the total meeting `min_flags`."""
    keys = MatchKeys.of(matches)
    selected_df = matches.select(
        *keys.ordinal, "season", *keys.match, *RESULT_COLUMNS, "total_flags"
    )
    flagged_df = materialize(selected_df.filter(f"total_flags >= {min_flags}"))
    order_by = ["-total_flags", f"{keys.played} IS NULL", keys.played, *keys.ordinal]
    return with_exprs(
        top_rows(flagged_df, order_by, limit), flagged_matches=f"{flagged_df.count()}L"
    )


def flag_summary(matches: DataFrame) -> DataFrame:
    """Return the count and percentage of matches that raise each flag."""
    conditions = {flag: f"{flag} = 1" for flag in existing_columns(matches, FLAGS)}
    return _compute_condition_rates(matches, conditions).toDF(
        "flag_name", "flagged", "pct"
    )


def flag_count_distribution(matches: DataFrame) -> DataFrame:
    """Count matches by number of flags, plus those with enough flags to be labelled suspicious."""
    min_flags = DEFAULT_LABEL_RULES.min_flags
    conditions = {
        str(count): f"total_flags = {count}" for count in range(len(FLAGS) + 1)
    }
    conditions[f"{min_flags}+"] = f"total_flags >= {min_flags}"
    return _compute_condition_rates(matches, conditions).toDF(
        "flag_count", "matches", "pct"
    )


def league_mean_flags(matches: DataFrame, weight: str = "1") -> DataFrame:
    """Rank leagues by mean flags per match, counting each row as `weight` matches."""
    leagues_df = aggregate_exprs(
        matches.groupBy("league_name"),
        matches=f"sum({weight})",
        mean_flags=f"sum(total_flags * {weight}) / sum({weight})",
    )
    return add_row_number(leagues_df, ["-mean_flags", "league_name"])


def flag_correlation(matches: DataFrame) -> DataFrame:
    """Compute each flag pair's Pearson correlation from counts; null if either flag is constant."""
    flags = existing_columns(matches, FLAGS)

    def get_pair_col(flag_a: str, flag_b: str) -> str:
        return "_with_".join(sorted((flag_a, flag_b)))

    counts_df = aggregate_exprs(
        matches,
        matches="double(count(*))",
        **{
            get_pair_col(a, b): f"double(sum({a} * {b}))"
            for a, b in combinations_with_replacement(flags, 2)
        },
    )
    pair_exprs = [
        f"'{a}', '{b}', {get_pair_col(a, a)}, {get_pair_col(b, b)}, {get_pair_col(a, b)}"
        for a, b in product(flags, repeat=2)
    ]
    pairs_df = counts_df.selectExpr(
        "matches",
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (flag_a, flag_b, a, b, ab)",
    )
    denominator = "sqrt((a * (matches - a)) * (b * (matches - b)))"
    return pairs_df.selectExpr(
        "flag_a",
        "flag_b",
        f"try_divide(matches * ab - a * b, {denominator}) AS correlation",
    )


def _compute_condition_rates(
    matches: DataFrame, conditions: dict[str, str]
) -> DataFrame:
    """Compute the count and percentage of matches meeting each named condition in one pass."""
    map_args = ", ".join(
        f"'{name}', count_if({condition})" for name, condition in conditions.items()
    )
    counts_df = aggregate_exprs(matches, matches="count(*)", counts=f"map({map_args})")
    exploded_df = counts_df.selectExpr("explode(counts) AS (name, count)", "matches")
    return exploded_df.selectExpr(
        "name", "count", f"{percent('count', 'matches')} AS pct"
    )
