"""Tests for ingesting raw tables from folders. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest
from matchsieve.jobs import folders, tables
from matchsieve.sources import landing
from tests.compare import assert_same_rows, rows_of
from tests.made_up import CSV_HEADER, make_scoreboard, make_event

TODAY = date(2025, 5, 12)
SINGLE_MATCH_CSV = f"{CSV_HEADER}\nD,1/2/24,A,B,1,0,H"


def write_files(folder, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def make_scoreboard_json(*event_ids: str) -> str:
    return make_scoreboard(
        0, *(make_event(event_id, "2023-09-21T19:00Z") for event_id in event_ids)
    )["json_text"]


def test_quick_mode_reads_cup_days_from_monday_to_thursday(warehouse, tmp_path):
    files = {
        "20230921/10.json": make_scoreboard_json("twice"),
        "20230921/9.json": make_scoreboard_json("once", "twice"),
        "20230921/20230922.json": make_scoreboard_json("id like a date"),
        "20230922/1.json": make_scoreboard_json("twice", "friday"),
        "20230720/2.json": make_scoreboard_json("summer"),
        "20250513/3.json": make_scoreboard_json("tomorrow"),
        "20230920/4.json": make_scoreboard_json("cut off")[:-5],
        "20230920/5.json": "",
        "20231341/6.json": make_scoreboard_json("no such day"),
    }
    folder = write_files(tmp_path / "boards", files)
    quick_result = folders.ingest_cup_folder(warehouse, folder, TODAY)

    assert dict(rows_of(quick_result.matches.select("event_id", "file_path"))) == {
        "once": "20230921/9.json",
        "twice": "20230921/9.json",
        "id like a date": "20230921/20230922.json",
    }
    assert rows_of(quick_result.report) == [("quick", "2023-2024", 3)]
    rejected_df = warehouse.read(tables.REJECTED_CUP_EVENTS).select(
        "file_path", "reason"
    )
    assert_same_rows(
        rows_of(rejected_df), [(f"20230920/{n}.json", "unreadable") for n in (4, 5)]
    )
    misplaced_df = warehouse.read(tables.MISPLACED_FILES["cup_scoreboards"]).select(
        "path"
    )
    assert rows_of(misplaced_df) == [("20231341/6.json",)]

    thorough_result = folders.ingest_cup_folder(
        warehouse, folder, TODAY, mode="thorough"
    )
    assert rows_of(thorough_result.report) == [("thorough", "2023-2024", 4)]


def test_quick_mode_falls_back_to_two_full_seasons_and_keeps_table_if_no_matches(
    warehouse, tmp_path, caplog
):
    friday_files = {
        "20230922/1.json": make_scoreboard_json("recent"),
        "20220923/2.json": make_scoreboard_json("old"),
    }
    result = folders.ingest_cup_folder(
        warehouse, write_files(tmp_path / "fridays", friday_files), TODAY
    )
    assert rows_of(result.matches.select("event_id", "run_mode")) == [
        ("recent", "thorough")
    ]

    no_events_folder = write_files(
        tmp_path / "idle", {"20230921/1.json": make_scoreboard_json()}
    )
    assert folders.ingest_cup_folder(
        warehouse, no_events_folder, TODAY
    ).matches.isEmpty()
    assert (
        warehouse.read(tables.RAW_CUP).count() == 1 and "kept as it is" in caplog.text
    )


def test_match_day_filter_prunes_files_before_reading(spark, tmp_path):
    files = {
        "20230921/1.json": "{}",
        "20230922/2.json": make_scoreboard_json("too long to be opened"),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    scoreboards_df = landing.read_cup_folder(
        session, write_files(tmp_path / "boards", files)
    )
    assert rows_of(
        scoreboards_df.filter("weekday(match_day) <= 3").select("json_text")
    ) == [("{}",)]
