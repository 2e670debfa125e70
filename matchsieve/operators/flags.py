"""Rule-based anomaly flags and the alert reasons derived from them."""

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_FLAG_RULES, FLAGS, FlagRules
from matchsieve.functions.numbers import double_literal, indicator
from matchsieve.operators.distribution import SummaryStats
from matchsieve.operators.frames import (
    with_exprs,
    has_columns,
    materialize,
    existing_columns,
    aggregate_exprs,
)
from matchsieve.operators.joins import salted_join
from matchsieve.schemas import MatchKeys

# The feature column each flag requires. A flag is skipped if its column is missing.
FLAG_FEATURES = {
    "flag_odds_movement": "odds_movement_abs_max",
    "flag_result_surprise": "result_surprise",
    "flag_streak_break": "home_win_streak",
    "flag_goals_anomaly_home": "home_avg_goals_scored",
    "flag_goals_anomaly_away": "away_avg_goals_scored",
    "flag_ht_result_changed": "ht_result_changed",
    "flag_cards_anomaly": "total_cards",
}

# A referee's threshold must be exceeded by more than floating-point error.
_REFEREE_TOLERANCE = "1e-9"


def add_flags(
    matches: DataFrame, card_stats: SummaryStats, rules: FlagRules = DEFAULT_FLAG_RULES
) -> DataFrame:
    """Add a 0/1 column for each flag whose feature column is present, plus `total_flags`.

    `card_stats` holds the baseline `total_cards` statistics that each match is compared against.
    """
    multiplier = double_literal(rules.goals_multiple)
    conditions = {
        "flag_odds_movement": f"odds_movement_abs_max > {double_literal(rules.movement_limit)}",
        "flag_result_surprise": "result_surprise = 1",
        "flag_streak_break": f"home_win_streak >= {rules.streak_length} AND ft_result = 'A'",
        "flag_goals_anomaly_home": f"home_goals > {multiplier} * home_avg_goals_scored",
        "flag_goals_anomaly_away": f"away_goals > {multiplier} * away_avg_goals_scored",
        "flag_ht_result_changed": "ht_result_changed = 1",
        "flag_cards_anomaly": is_cards_outlier(card_stats, rules),
    }
    applicable_flags = [
        flag for flag in FLAGS if has_columns(matches, FLAG_FEATURES[flag])
    ]
    return add_flag_columns(
        matches, {flag: conditions[flag] for flag in applicable_flags}
    )


def add_flag_columns(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Add a 0/1 column per named SQL condition, and their sum as `total_flags`."""
    flags = {flag: indicator(condition) for flag, condition in conditions.items()}
    return with_exprs(df, flags, total_flags=" + ".join(["0", *flags.values()]))


def is_cards_outlier(
    card_stats: SummaryStats, rules: FlagRules = DEFAULT_FLAG_RULES
) -> str:
    """Return a SQL predicate that is true if the `total_cards` z-score exceeds the threshold."""
    return f"{card_stats.z_score('total_cards')} > {double_literal(rules.cards_deviations)}"


def raised_flag_names(matches: DataFrame) -> str:
    """Return a SQL expression for the array of a match's raised flag names, empty if none."""
    name_exprs = ", ".join(
        f"if({flag} = 1, '{flag}', NULL)" for flag in existing_columns(matches, FLAGS)
    )
    return f"array_compact(array({name_exprs}))"


def flag_bitmask(matches: DataFrame) -> str:
    """Return a SQL expression encoding a match's flags as an int, one bit per entry in `FLAGS`."""
    bit_exprs = (
        f"if({flag} = 1, {1 << FLAGS.index(flag)}, 0)"
        for flag in existing_columns(matches, FLAGS)
    )
    return " + ".join(["0", *bit_exprs])


def flags_as_json(bitmask: str) -> str:
    """Return a SQL expression decoding a `flag_bitmask` into a compact JSON array of flag names."""
    name_exprs = (
        f"""if(bit_get({bitmask}, {i}) = 1, '"{flag}"', NULL)"""
        for i, flag in enumerate(FLAGS)
    )
    return f"concat('[', concat_ws(',', {', '.join(name_exprs)}), ']')"


def flag_cards_by_referee(
    matches: DataFrame, rules: FlagRules = DEFAULT_FLAG_RULES
) -> DataFrame:
    """Flag card outliers against a per-referee baseline instead of the global one.

    Referee statistics are aggregated first and joined back, so a referee with many matches does
    not skew a single task.
    """
    refereed_df = materialize(
        matches.filter("referee IS NOT NULL AND total_cards IS NOT NULL")
    )
    referee_stats = aggregate_exprs(
        refereed_df.groupBy("referee"),
        referee_matches="count(*)",
        referee_mean="avg(total_cards)",
        referee_std="stddev_samp(total_cards)",
    )
    joined_df = salted_join(
        refereed_df, [referee_stats], ["referee"], MatchKeys.of(matches).ordinal
    )
    threshold = f"referee_mean + {double_literal(rules.cards_deviations)} * referee_std"
    return with_exprs(
        joined_df.select(*matches.columns, *referee_stats.columns[1:]),
        flag_cards_anomaly=indicator(
            f"total_cards - ({threshold}) > {_REFEREE_TOLERANCE}"
        ),
    )
