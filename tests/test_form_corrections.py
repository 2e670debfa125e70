"""Tests for the team form that each micro-batch of the score stream reads and recomputes."""

from matchsieve.operators.form import compute_pre_match_form, compute_team_records
from tests.compare import assert_same_rows, rows_of
from tests.made_up import make_input_df, match


def test_null_teams_do_not_accumulate_form_history(spark):
    initial_records_df = compute_team_records(
        make_input_df(spark, "league_matches", [match(1, 1, "A", "B")]), 1
    )
    new_matches = [
        match(2, 2, "A", None),
        match(3, 3, None, "A"),
        match(4, 4, "A", None),
    ]
    matches_df = make_input_df(spark, "league_matches", new_matches)

    form_df = compute_pre_match_form(matches_df, 3, initial_records_df)
    last5_df = form_df.select("row_id", "home_form_last5", "away_form_last5")
    assert_same_rows(
        rows_of(last5_df), [(2, "W", None), (3, None, "WW"), (4, "WWL", None)]
    )
    assert rows_of(
        compute_team_records(matches_df, 3).select("team", "last5_results")
    ) == [("A", "WLW")]
