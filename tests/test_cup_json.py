"""Tests for parsing cup scoreboards. All JSON documents, valid or malformed, are synthetic."""

from datetime import date

from matchsieve.jobs import ingest, tables
from matchsieve.sources import cup_json, manifests
from matchsieve.sources.inputs import read_input
from tests.compare import assert_same_rows, rows_of
from tests.made_up import make_scoreboard, make_event, make_input_df

KICKOFF = "2023-09-21T19:00Z"


def parse_matches(spark, *scoreboards):
    return cup_json.read_matches(
        make_input_df(spark, "cup_scoreboards", list(scoreboards))
    )


def make_play(play_type, team_id, seconds=None, goal=False):
    clock = (
        {}
        if seconds is None
        else {"value": seconds, "displayValue": f"{seconds // 60}'"}
    )
    return {
        "type": {"text": play_type},
        "team": {"id": team_id},
        "scoringPlay": goal,
        "clock": clock,
    }


def test_only_a_single_valid_json_object_is_readable(spark, warehouse):
    invalid_payloads = ["{} x", "{}{}", "{},{}", "{}]", "[]", "null", "{'a': 1}", None]
    payloads = ["{}", ' {"events": null} ', *invalid_payloads]
    scoreboards = [
        make_scoreboard(board_id, json_text=text)
        for board_id, text in enumerate(payloads)
    ]
    audit_df = ingest.audit_cup_boards(
        warehouse, make_input_df(spark, "cup_scoreboards", scoreboards)
    )
    statuses = [row.status for row in audit_df.orderBy("board_id").collect()]
    assert statuses == ["ok"] * 2 + ["unreadable"] * 8


def test_rejected_scoreboards_and_events_are_quarantined_with_reason(spark, warehouse):
    scoreboards = [
        make_scoreboard(
            1,
            make_event("a", KICKOFF),
            make_event("a", KICKOFF),
            make_event("b", KICKOFF, completed=False),
            make_event("c", KICKOFF, score=("1", "x")),
            make_event("d", KICKOFF, competitors=[]),
        ),
        make_scoreboard(2, make_event("e", KICKOFF), http_status=503),
        make_scoreboard(3),
    ]
    ingest.audit_cup_boards(
        warehouse, make_input_df(spark, "cup_scoreboards", scoreboards)
    )
    assert_same_rows(
        rows_of(warehouse.read(tables.REJECTED_CUP_EVENTS)),
        [
            (1, 2, "a", "repeated"),
            (1, 3, "b", "not_completed"),
            (1, 4, "c", "bad_score"),
            (1, 5, "d", "too_few_sides"),
            (2, None, None, "failed"),
        ],
    )


def test_event_deduplication_keeps_earliest_valid_record(spark):
    matches_df = parse_matches(
        spark,
        make_scoreboard(
            1,
            make_event("a", "junk"),
            make_event("a", "2023-09-01T19:00Z", completed=False),
        ),
        make_scoreboard(2, make_event("a", "2023-09-22T19:00Z")),
        make_scoreboard(3, make_event("a", "2023-09-21T19:00:00Z", score=(None, "2"))),
        make_scoreboard(4, make_event("a", KICKOFF)),
    )
    assert rows_of(matches_df.select("board_id", "home_goals", "ft_result")) == [
        (3, 0, "A")
    ]


def test_derives_cards_goal_minutes_and_half_time_score_from_timeline(spark):
    details = [
        make_play("Second Yellow", "home"),
        make_play("Yellow then RED", "home"),
        make_play("Penalty - Scored", "home", 2700, goal=True),
        make_play("Goal", "home", 2701, goal=True),
        make_play("Goal", "a third team", goal=True),
        make_play("Goal", "away", 60, goal=True),
    ]
    row = parse_matches(
        spark, make_scoreboard(1, make_event("a", KICKOFF, details=details))
    ).first()
    assert (row.home_yellow_cards, row.home_red_cards, row.total_cards) == (1, 2, 3)
    assert (row.goal_minutes_home, row.goal_minutes_away) == ("45',45'", ",1'")
    assert (row.ht_home_goals, row.ht_away_goals) == (1, 2)
    assert (row.ht_result, row.ht_result_changed) == ("A", 1)


def test_reads_scoreboards_from_folder_of_json_files(spark, tmp_path):
    folder = tmp_path / "cup_scoreboards"
    folder.mkdir()
    for name in ("20230921", "2024-02-15-retry", "index"):
        (folder / f"{name}.json").write_text(
            make_scoreboard(0, make_event(name, KICKOFF))["json_text"]
        )

    matches_df = cup_json.read_matches(read_input(spark, tmp_path, "cup_scoreboards"))
    assert_same_rows(
        rows_of(matches_df.select("event_id", "season")),
        [("20230921", "2023-2024"), ("2024-02-15-retry", "2023-2024")],
    )


def test_seasons_roll_over_in_july_and_are_bounded_by_first_year():
    def get_season_labels(run_date, count):
        return [
            season.label
            for season in manifests.get_recent_seasons(run_date, count, 2015)
        ]

    assert get_season_labels(date(2025, 6, 30), 1) == ["2024-2025"]
    assert get_season_labels(date(2025, 7, 1), 1) == ["2025-2026"]
    assert get_season_labels(date(2017, 1, 1), 5) == ["2015-2016", "2016-2017"]
    assert manifests.Season(2099).code == "9900"
