"""Filter, normalize and deduplicate match records."""

from pyspark.sql import DataFrame

from matchsieve.functions.numbers import clip_non_negative
from matchsieve.functions.text import is_valid_result, normalize_result, trim_whitespace
from matchsieve.operators.frames import with_exprs, existing_columns
from matchsieve.operators.ordering import first_per_key
from matchsieve.schemas import (
    OUTCOME_PRICES,
    OUTCOMES,
    RESULT_COLUMNS,
    TEAM_COLUMNS,
    MatchKeys,
)

_NON_NEGATIVE_COLUMNS = (
    *OUTCOME_PRICES,
    *(
        f"{feature}_{outcome}"
        for feature in ("avg_odds", "implied_prob", "norm_prob", "odds_movement")
        for outcome in OUTCOMES
    ),
)


def clean_matches(df: DataFrame) -> DataFrame:
    """Normalize and deduplicate matches, keeping the first complete row per date and teams."""
    return deduplicate_matches(normalize_matches(df))


def drop_missing_teams(df: DataFrame) -> DataFrame:
    """Drop rows with a null home or away team."""
    return df.filter("home_team IS NOT NULL AND away_team IS NOT NULL")


def filter_complete_matches(df: DataFrame) -> DataFrame:
    """Keep rows with both teams, both goal counts and a valid result.

    Also trims the team names and normalizes the result.
    """
    not_null_conditions = [
        f"{column} IS NOT NULL" for column in (*TEAM_COLUMNS, *RESULT_COLUMNS)
    ]
    return with_exprs(
        df.filter(
            " AND ".join(
                [*not_null_conditions, is_valid_result(normalize_result("ft_result"))]
            )
        ),
        home_team=trim_whitespace("home_team"),
        away_team=trim_whitespace("away_team"),
        ft_result=normalize_result("ft_result"),
    )


def normalize_matches(df: DataFrame) -> DataFrame:
    """Keep complete matches and sanitize their odds.

    Home, draw and away odds, and the features derived from them, are set to null if non-finite
    and clipped to 0 if negative.
    """
    odds_columns = existing_columns(df, _NON_NEGATIVE_COLUMNS)
    return with_exprs(
        filter_complete_matches(df),
        {column: clip_non_negative(column) for column in odds_columns},
    )


def deduplicate_matches(df: DataFrame) -> DataFrame:
    """Keep the first row for each match key. Null dates are treated as equal."""
    keys = MatchKeys.of(df)
    return first_per_key(df, keys.match, keys.ordinal)
