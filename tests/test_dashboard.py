"""Tests for searching scored matches and detecting new or escalated alerts."""

from datetime import timedelta

import pytest

from matchsieve.jobs import tables
from matchsieve.jobs.reporting import record_alerts
from matchsieve.operators.frames import MAX_LOOKUP_ROWS, with_exprs, create_local_df
from matchsieve.reports import search
from matchsieve.reports.alerts import notifications
from matchsieve.reports.search import Search, get_search_pages
from tests.compare import get_physical_plan, rows_of
from tests.made_up import LOAD_TIMESTAMP


def make_scores_df(spark, *scores):
    """Build scores from (home team, alert level) pairs, with one match date and hourly `scored_at`."""
    rows = [
        (i, LOAD_TIMESTAMP + timedelta(hours=i), *score)
        for i, score in enumerate(scores)
    ]
    schema = (
        "output_id bigint, scored_at timestamp, home_team string, alert_level string"
    )
    return create_local_df(spark, rows, schema).selectExpr(
        "*",
        "DATE '2024-01-01' AS match_date",
        *(f"'x' AS {column}" for column in ("away_team", "league_name", "season")),
        *(
            f"1 AS {column}"
            for column in ("home_goals", "away_goals", "integrity_score")
        ),
    )


def test_team_search_supports_regex_and_literal_matching(spark):
    scores_df = make_scores_df(
        spark, ("St. Elm", "normal"), ("Stoat", "normal"), ("Elm (B)", "normal")
    )
    searches = [
        Search(1, team_search="ST."),
        Search(2, team_search="ST.", literal=True),
        Search(3, team_search="(b"),
        Search(4, team_search="(b", literal=True),
    ]
    results_df = get_search_pages(scores_df, searches).select("search_id", "output_id")
    assert sorted(rows_of(results_df)) == [(1, 0), (1, 1), (2, 0), (4, 2)]


def test_returns_all_results_when_searches_span_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "_SEARCHES_PER_PASS", 2)
    scores_df = make_scores_df(spark, *[("Elm", "normal")] * 45)
    pages_df = get_search_pages(
        scores_df, [Search(page, page_no=page) for page in (1, 2, 3)]
    )

    expected = [(i // 20 + 1, i + 1, i) for i in range(45)]
    assert (
        sorted(rows_of(pages_df.select("search_id", "place", "output_id"))) == expected
    )
    assert get_search_pages(scores_df, []).isEmpty()


def test_load_searches_is_not_limited_by_max_lookup_rows(spark):
    saved_searches_df = spark.range(MAX_LOOKUP_ROWS + 5).selectExpr("id AS search_id")
    assert (
        sum(1 for _ in search.load_searches(saved_searches_df)) == MAX_LOOKUP_ROWS + 5
    )


@pytest.mark.parametrize(
    "descending, expected", [(True, [2, 0, 3, 4, 1]), (False, [4, 0, 3, 2, 1])]
)
def test_sorts_results_by_custom_column(spark, monkeypatch, descending, expected):
    monkeypatch.setattr(search, "PAGE_SIZE", 2)
    scores_df = make_scores_df(
        spark, *((team, "normal") for team in ("Elm", None, "Oak", "Elm", "Ash"))
    )
    searches = [Search(page, page_no=page) for page in (1, 2, 3)]
    results_df = get_search_pages(scores_df, searches, "home_team", descending).orderBy(
        "search_id", "place"
    )
    assert [row.output_id for row in results_df.collect()] == expected


def test_ties_sort_newest_first_in_both_directions_and_across_pages(
    spark, monkeypatch, either_plan
):
    monkeypatch.setattr(search, "PAGE_SIZE", 2)
    scores_df = with_exprs(
        make_scores_df(spark, *[("Elm", "normal")] * 5),
        home_goals="get(array(2, 2, 10, 2, 2), int(output_id))",
        match_date="match_date + get(array(1, NULL, 0, 5, 1), int(output_id))",
    )
    orderings = [
        search.Ordering("score_display", descending) for descending in (False, True)
    ]
    pages_df = search.get_sorted_pages(
        scores_df, [Search(n, page_no=n) for n in (1, 2, 3, 4)], orderings
    )
    output_ids = [
        row.output_id for row in pages_df.orderBy("sort_direction", "place").collect()
    ]
    assert output_ids == [2, 3, 0, 4, 1] + [3, 0, 4, 1, 2]


def test_search_supports_cup_matches(spark):
    cup_df = make_scores_df(
        spark, ("Elm", "normal"), ("Oak", "monitor"), ("Elms", "monitor")
    )
    cup_df = cup_df.withColumnsRenamed(
        {"output_id": "event_no", "scored_at": "kickoff"}
    )
    cup_df = cup_df.drop("match_date", "league_name").selectExpr("*", "7 AS board_id")
    results_df = get_search_pages(
        cup_df, [Search(alert_levels=["monitor"], team_search="elm")]
    )
    actual_df = results_df.select("board_id", "event_no", "date_text", "league_name")
    assert rows_of(actual_df) == [(7, 2, "2025-01-01", "Cup")]


def test_page_query_pushes_down_match_date_filter(spark, warehouse, monkeypatch):
    plans, original_fn = [], search.with_running_total
    monkeypatch.setattr(
        search,
        "with_running_total",
        lambda *args: plans.append(get_physical_plan(args[0])) or original_fn(*args),
    )
    get_search_pages(
        warehouse.replace("scores", make_scores_df(spark, ("Elm", "normal"))),
        [Search()],
    )
    assert "EqualTo(match_date,2024-01-01)" in plans[-1]


def test_alert_state_persists_across_scoring_runs(spark, warehouse):
    def run_alerting(day_offset, *scores):
        df = with_exprs(
            make_scores_df(spark, *scores),
            scored_at=f"scored_at + INTERVAL {day_offset} DAYS",
        )
        warehouse.replace(
            tables.LEAGUE_SCORES, df.withColumnRenamed("output_id", "row_id")
        )
        return sorted(rows_of(record_alerts(warehouse).select("home_team", "notice")))

    initial_scores = [("Elm", "suspicious"), ("Oak", "high_alert"), ("Ash", "normal")]
    assert run_alerting(0, *initial_scores) == [("Elm", "new"), ("Oak", "new")]
    assert run_alerting(0, *initial_scores) == []
    updated_scores = [
        ("Elm", "high_alert"),
        ("Oak", "suspicious"),
        ("Ash", "suspicious"),
    ]
    assert run_alerting(7, *updated_scores) == [("Ash", "new"), ("Elm", "escalated")]
    assert warehouse.read(tables.ALERTS).count() == 4


def test_notifies_only_on_new_or_escalated_alerts(spark):
    alert_levels = [
        "monitor",
        "suspicious",
        "normal",
        "suspicious",
        "high_alert",
        "high_alert",
    ]
    scores_df = make_scores_df(
        spark,
        *(("Elm", level) for level in alert_levels),
        *(("Oak", level) for level in ("high_alert", "suspicious")),
    )
    notifications_df = notifications(scores_df).select("output_id", "notice")
    assert sorted(rows_of(notifications_df)) == [
        (1, "new"),
        (4, "escalated"),
        (6, "new"),
    ]
