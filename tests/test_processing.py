"""Tests for feature engineering, cleaning, team form and anomaly flags."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import takewhile

import pytest

from matchsieve.config import FLAGS, FlagRules
from matchsieve.jobs import relational, tables
from matchsieve.operators.form import compute_pre_match_form
from matchsieve.operators.processing import process_history
from matchsieve.plans import matches as match_plans
from matchsieve.schemas import (
    LEAGUE_PRICE_COLUMNS,
    MATCH_KEY,
    MATCH_STATS,
    RESULT_COLUMNS,
)
from tests.compare import assert_same_rows, rows_of
from tests.made_up import make_input_df, match


def league(spark, rows):
    return make_input_df(spark, "league_matches", rows)


def make_random_matches(count, seed):
    """Generate matches skewed toward one team that nearly always wins, so streaks span many slices."""
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(10_000), count):
        home, away = rng.choices(["Busy", "B", "C", "D"], weights=[4, 1, 1, 1], k=2)
        score = [rng.randrange(3) + 2 * (team == "Busy") for team in (home, away)]
        rows.append(match(row_id, rng.choice([None, *range(12)]), home, away, score))
    return rows


def compute_reference_form(rows):
    histories = defaultdict(list)

    def streak_length(history, outcome):
        return len(
            list(takewhile(lambda entry: entry[0] == outcome, reversed(history)))
        )

    def mean(history, field):
        return sum(entry[field] for entry in history) / max(len(history), 1)

    for row in sorted(
        rows, key=lambda row: (row["match_date"] or date.max, row["row_id"])
    ):
        home, away = histories[row["home_team"]], histories[row["away_team"]]
        recent_form = [
            "".join(entry[0] for entry in history[-5:]) for history in (home, away)
        ]
        means = [mean(history, field) for history in (home, away) for field in (1, 2)]
        yield (
            row["row_id"],
            streak_length(home, "W"),
            streak_length(away, "L"),
            *recent_form,
            *means,
        )

        home_outcome, away_outcome = {"H": "WL", "D": "DD", "A": "LW"}[row["ft_result"]]
        home.append((home_outcome, row["home_goals"], row["away_goals"]))
        away.append((away_outcome, row["away_goals"], row["home_goals"]))


@pytest.mark.parametrize("seed", range(2))
def test_form_matches_reference_implementation(spark, either_plan, seed):
    rows = make_random_matches(400, seed)
    form_df = compute_pre_match_form(league(spark, rows), len(rows))
    assert_same_rows(rows_of(form_df), compute_reference_form(rows))


def test_form_does_not_leak_future_matches(spark):
    early_rows = [row for row in make_random_matches(100, 3) if row["match_date"]]
    later_rows = [
        match(20_000 + day, day, "Busy", "B", (0, 5)) for day in range(50, 60)
    ]
    form_df = compute_pre_match_form(
        league(spark, early_rows + later_rows), 110
    ).filter("row_id < 20000")
    assert_same_rows(
        rows_of(form_df),
        rows_of(compute_pre_match_form(league(spark, early_rows), 100)),
    )


def test_features_use_raw_values_and_output_is_cleaned(spark):
    odds = {"ps_home": 2.0, "ps_close_home": 1.0, "ps_draw": 4.0, "ps_away": 4.0}
    row = match(1, 0, " A", "B", ft_result="h", bw_draw=-1.0, bw_away=math.nan, **odds)
    processed = process_history(league(spark, [row])).first()

    assert (processed.home_team, processed.ft_result) == ("A", "H")
    assert (processed.avg_odds_draw, processed.expected_result) == (1.5, "H")
    assert processed.result_surprise == 1
    assert (processed.odds_movement_home, processed.odds_movement_abs_max) == (0.0, 0.5)
    assert (processed.bw_draw, processed.bw_away) == (0.0, None)


def test_flags_at_threshold_boundaries(spark):
    wins = [match(day, day, "A", f"Rival {day}") for day in range(5)]
    rows = [
        *wins,
        match(10, 10, "A", "B", (0, 1), ps_home=4.0, ps_close_home=4.5),
        match(11, 11, "B", "C", (4, 0), ps_home=4.0, ps_close_home=3.25),
        match(12, 12, "B", "C", (11, 0)),
    ]
    rows_by_id = {
        row.row_id: row for row in process_history(league(spark, rows)).collect()
    }

    assert [rows_by_id[n].flag_goals_anomaly_home for n in (0, 1, 11, 12)] == [
        1,
        0,
        0,
        1,
    ]
    assert [rows_by_id[n].flag_odds_movement for n in (0, 10, 11)] == [0, 0, 1]
    assert [n for n, row in rows_by_id.items() if row.flag_streak_break] == [10]
    assert not any(row.flag_cards_anomaly for row in rows_by_id.values())

    custom_rules_df = process_history(
        league(spark, rows), FlagRules(streak_length=6, movement_limit=0.1)
    )
    upset = custom_rules_df.filter("row_id = 10").first()
    assert (upset.flag_streak_break, upset.flag_odds_movement) == (0, 1)


def test_omits_flags_with_missing_input_columns(spark, tmp_path):
    minimal_df = league(spark, [match(1, 0, "A", "B")]).drop(
        *LEAGUE_PRICE_COLUMNS, *MATCH_STATS, "ht_result"
    )
    minimal_df.write.parquet(str(tmp_path / "league_matches.parquet"))
    processed_df = match_plans.process_league_matches(spark, tmp_path)

    assert [column for column in processed_df.columns if column in FLAGS] == list(
        FLAGS[2:5]
    )
    assert processed_df.first().total_flags == 1


def test_loads_relational_tables_from_minimal_schema(spark, warehouse):
    df = league(spark, [match(1, 0, "A", "B", bw_home=2.5)])
    minimal_df = df.select("row_id", "season", *MATCH_KEY, *RESULT_COLUMNS, "bw_home")
    relational.load_history(warehouse, minimal_df)

    odds_df = warehouse.read(tables.BETTING_ODDS).select(
        "match_id", "bookmaker", "home_win_odds"
    )
    assert rows_of(odds_df) == [(1, "bw", 2.5)]
    assert warehouse.read(tables.MATCHES).count() == 1
    assert warehouse.read(tables.MATCH_STATS).isEmpty()


def test_casts_string_columns_to_expected_types(spark, tmp_path):
    raw_df = league(spark, [match(1, 0, "A", "B"), match(2, 1, "A", "B")]).selectExpr(
        "* EXCEPT (home_goals, away_goals, match_date)",
        "if(row_id = 1, '2.0', 'two') AS home_goals",
        "double(away_goals) AS away_goals",
        "'3/8/22' AS match_date",
    )
    raw_df.write.parquet(str(tmp_path / "league_matches.parquet"))
    cleaned_df = match_plans.clean_league_matches(spark, tmp_path)
    actual_df = cleaned_df.select("row_id", "match_date", "home_goals", "away_goals")
    assert rows_of(actual_df) == [(1, date(2022, 8, 3), 2, 0)]
