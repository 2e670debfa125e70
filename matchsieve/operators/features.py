"""Row-level odds and match features.

The available bookmakers and statistics vary by season, so each feature is added only if its input
columns are present.
"""

from pyspark.sql import DataFrame

from matchsieve.functions.numbers import indicator, total
from matchsieve.functions.odds import favourite, mean_price, movement, result_from_goals
from matchsieve.operators.frames import with_exprs, has_columns, existing_columns
from matchsieve.operators.joins import broadcast_if_small
from matchsieve.schemas import CLOSING_SOURCE, OPENING_SOURCE, OUTCOMES, PRICE_SOURCES

_YELLOW_CARDS = ("home_yellow_cards", "away_yellow_cards")
_RED_CARDS = ("home_red_cards", "away_red_cards")


def add_league_features(df: DataFrame) -> DataFrame:
    """Add all odds and match features, computed from the raw source values.

    Each projection copies the entire wide row, so independent features share a projection.
    """
    df = with_exprs(
        df, _avg_odds_exprs(df) | _odds_movement_exprs(df) | _match_total_exprs(df)
    )
    df = with_exprs(df, _probability_exprs(df) | _max_movement_exprs(df))
    return with_exprs(df, _expected_result_exprs(df))


def add_odds_consensus(df: DataFrame) -> DataFrame:
    """Add the average odds, implied probabilities, overround and expected result.

    `result_surprise` is 1 if the actual and expected results differ or either is null.
    """
    df = with_exprs(df, _avg_odds_exprs(df))
    df = with_exprs(df, _probability_exprs(df))
    return with_exprs(df, _expected_result_exprs(df))


def add_odds_movement(df: DataFrame) -> DataFrame:
    """Add the opening-to-closing odds movement per outcome and the maximum absolute movement."""
    df = with_exprs(df, _odds_movement_exprs(df))
    return with_exprs(df, _max_movement_exprs(df))


def add_match_totals(df: DataFrame) -> DataFrame:
    """Add the goal, shot, foul, card and corner totals; each is null if any input is null."""
    return with_exprs(df, _match_total_exprs(df))


def add_cup_features(matches_df: DataFrame) -> DataFrame:
    """Add totals and the half-time result for cup matches; null fouls and corners count as 0."""
    feature_exprs = {
        "total_goals": total("home_goals", "away_goals"),
        "goal_difference": _difference("home_goals", "away_goals"),
    }
    if has_columns(matches_df, "ht_home_goals", "ht_away_goals"):
        ht_result = result_from_goals("ht_home_goals", "ht_away_goals")
        feature_exprs["ht_total_goals"] = total("ht_home_goals", "ht_away_goals")
        feature_exprs["ht_result"] = ht_result
        feature_exprs["ht_result_changed"] = _differs(ht_result, "ft_result")
    if has_columns(matches_df, *_YELLOW_CARDS, *_RED_CARDS):
        feature_exprs["total_cards"] = total(*_YELLOW_CARDS, *_RED_CARDS)
    for stat in ("fouls", "corners"):
        if has_columns(matches_df, f"home_{stat}", f"away_{stat}"):
            feature_exprs[f"total_{stat}"] = (
                f"coalesce(home_{stat}, 0) + coalesce(away_{stat}, 0)"
            )
    return with_exprs(matches_df, feature_exprs)


def add_league_name(df: DataFrame, leagues_df: DataFrame) -> DataFrame:
    """Look up `league_name` in `leagues_df`, falling back to `league_code` if unmatched."""
    lookup_df = broadcast_if_small(leagues_df.select("league_code", "league_name"))
    joined_df = df.join(lookup_df, "league_code", "left")
    return with_exprs(joined_df, league_name="coalesce(league_name, league_code)")


def _avg_odds_exprs(df: DataFrame) -> dict[str, str]:
    odds_columns = {
        o: existing_columns(df, (f"{source}_{o}" for source in PRICE_SOURCES))
        for o in OUTCOMES
    }
    return {
        f"avg_odds_{o}": mean_price(columns)
        for o, columns in odds_columns.items()
        if columns
    }


def _probability_exprs(df: DataFrame) -> dict[str, str]:
    if not has_columns(df, *(f"avg_odds_{o}" for o in OUTCOMES)):
        return {}
    implied_probs = {o: f"try_divide(1D, avg_odds_{o})" for o in OUTCOMES}
    total_prob = f"({' + '.join(implied_probs.values())})"
    return {
        **{f"implied_prob_{o}": implied_probs[o] for o in OUTCOMES},
        "overround": f"{total_prob} - 1",
        **{
            f"norm_prob_{o}": f"try_divide({implied_probs[o]}, {total_prob})"
            for o in OUTCOMES
        },
    }


def _expected_result_exprs(df: DataFrame) -> dict[str, str]:
    prob_columns = [f"norm_prob_{o}" for o in OUTCOMES]
    if not has_columns(df, *prob_columns):
        return {}
    expected = favourite(*prob_columns)
    return {
        "expected_result": expected,
        "result_surprise": f"if(ft_result = {expected}, 0, 1)",
    }


def _odds_movement_exprs(df: DataFrame) -> dict[str, str]:
    column_pairs = {
        o: (f"{OPENING_SOURCE}_{o}", f"{CLOSING_SOURCE}_{o}") for o in OUTCOMES
    }
    return {
        f"odds_movement_{o}": movement(*pair)
        for o, pair in column_pairs.items()
        if has_columns(df, *pair)
    }


def _max_movement_exprs(df: DataFrame) -> dict[str, str]:
    abs_exprs = [
        f"abs({column})"
        for column in existing_columns(df, (f"odds_movement_{o}" for o in OUTCOMES))
    ]
    return (
        {"odds_movement_abs_max": f"greatest({', '.join(abs_exprs)}, NULL)"}
        if abs_exprs
        else {}
    )


def _match_total_exprs(df: DataFrame) -> dict[str, str]:
    feature_specs = {
        "total_goals": (total, "home_goals", "away_goals"),
        "goal_difference": (_difference, "home_goals", "away_goals"),
        "ht_total_goals": (total, "ht_home_goals", "ht_away_goals"),
        "second_half_home_goals": (_difference, "home_goals", "ht_home_goals"),
        "second_half_away_goals": (_difference, "away_goals", "ht_away_goals"),
        "ht_result_changed": (_differs, "ht_result", "ft_result"),
        "total_shots": (total, "home_shots", "away_shots"),
        "shot_accuracy_home": (_shot_accuracy, "home_shots_on_target", "home_shots"),
        "shot_accuracy_away": (_shot_accuracy, "away_shots_on_target", "away_shots"),
        "total_fouls": (total, "home_fouls", "away_fouls"),
        "total_cards": (total, *_YELLOW_CARDS, *existing_columns(df, _RED_CARDS)),
        "total_corners": (total, "home_corners", "away_corners"),
    }
    return {
        name: build_expr(*columns)
        for name, (build_expr, *columns) in feature_specs.items()
        if has_columns(df, *columns)
    }


def _difference(minuend: str, subtrahend: str) -> str:
    return f"bigint({minuend}) - {subtrahend}"


def _differs(first: str, second: str) -> str:
    return indicator(f"{first} <> {second}")


def _shot_accuracy(on_target: str, shots: str) -> str:
    return f"{on_target} / if({shots} = 0, 1, {shots})"
