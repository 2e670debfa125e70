"""End-to-end CLI tests, in which each command reads the tables written by earlier commands."""

import shutil
from pathlib import Path

import pytest

from matchsieve import cli
from matchsieve.jobs import tables
from matchsieve.plans import sql
from matchsieve.sources.csv_exchange import read_csv
from matchsieve.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.laws import assert_score_invariants
from tests.made_up import CSV_HEADER, make_scoreboard, make_download, make_event, write


def run_cli(warehouse, data_dir, *arguments) -> int:
    common_args = [
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
        "--date",
        "2025-05-12",
    ]
    return cli.main([*arguments, *common_args])


@pytest.fixture(scope="module")
def trained(spark, small_tables, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("commands")))
    assert run_cli(warehouse, small_tables, "ingest") == 0
    assert warehouse.exists(tables.RAW_LEAGUE) and not warehouse.exists(
        tables.PROCESSED_LEAGUE
    )
    for command in ("process", "train", "process-history", "score"):
        assert run_cli(warehouse, small_tables, command) == 0
    return warehouse


def test_command_fails_and_logs_missing_table_name(warehouse, small_tables, caplog):
    assert run_cli(warehouse, small_tables, "dashboard") == 1
    assert tables.LEAGUE_SCORES in caplog.text


def test_dashboard_and_search_print_scores(trained, small_tables, capsys):
    assert run_cli(trained, small_tables, "dashboard") == 0
    assert "high_alerts" in capsys.readouterr().out

    assert (
        run_cli(
            trained,
            small_tables,
            "search",
            "--season",
            "2023-2024",
            "--level",
            "normal",
        )
        == 0
    )
    result_lines = [
        line for line in capsys.readouterr().out.splitlines() if "normal" in line
    ]
    assert len(result_lines) == 20 and all("2023-2024" in line for line in result_lines)


def test_top_score_appears_in_search_match_and_alerts_output(
    trained, small_tables, capsys
):
    dated_scores_df = trained.read(tables.LEAGUE_SCORES).where("match_date IS NOT NULL")
    top_match = dated_scores_df.orderBy("integrity_score", ascending=False).first()
    for command in (
        ["search", "--sort", "integrity_score"],
        ["match", str(top_match.match_date), top_match.home_team, top_match.away_team],
        ["alerts"],
    ):
        assert run_cli(trained, small_tables, *command) == 0
        assert f"{top_match.integrity_score}|" in capsys.readouterr().out


def test_unused_lists_scores_from_previous_run(trained, small_tables, capsys):
    assert run_cli(trained, small_tables, "unused") == 0
    [unused_dir] = capsys.readouterr().out.split()
    assert (
        Path(unused_dir).is_dir()
        and trained.version(tables.LEAGUE_SCORES) not in unused_dir
    )


def test_ingest_filters_by_league_name_or_code(warehouse, tmp_path):
    codes = ["L1", "L2", "L3", "L4"]
    files = [
        make_download(i, CSV_HEADER, "D,1/2/24,A,B,1,0,H", league=code)
        for i, code in enumerate(codes)
    ]
    write(tmp_path / "league_files.parquet", "league_files", files)
    names_by_code = {"L1": "North", "L2": "North", "L3": "South"}
    leagues = [
        {"league_code": code, "league_name": name}
        for code, name in names_by_code.items()
    ]
    write(tmp_path / "leagues.parquet", "leagues", leagues)

    assert (
        run_cli(
            warehouse, str(tmp_path), "ingest", "--league", "North", "--league", "L4"
        )
        == 0
    )
    ingested_df = warehouse.read(tables.RAW_LEAGUE).select("league_code")
    assert sorted(rows_of(ingested_df)) == [("L1",), ("L2",), ("L4",)]


def test_ingest_quarantines_files_with_invalid_paths(warehouse, tmp_path):
    write(tmp_path / "leagues.parquet", "leagues", [])
    for name in ("2324/L1.csv", "last-season/L2.csv", "2324/L3.txt"):
        path = tmp_path / "league_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{CSV_HEADER}\nD,1/2/24,A,B,1,0,H")

    assert run_cli(warehouse, str(tmp_path), "ingest") == 0
    assert rows_of(warehouse.read(tables.RAW_LEAGUE).select("league_code")) == [("L1",)]
    misplaced_files = warehouse.read(tables.MISPLACED_FILES["league_files"]).collect()
    assert sorted(Path(file.path).name for file in misplaced_files) == [
        "L2.csv",
        "L3.txt",
    ]


def test_folder_ingestion_and_browse_cup_commands(warehouse, tmp_path, capsys):
    write(tmp_path / "leagues.parquet", "leagues", [])
    cup_event = make_event("e1", "2023-09-22T19:00Z", venue={"fullName": "Elm Park"})
    files = {
        "csv/2324/L1.csv": f"{CSV_HEADER}\nD,1/2/24,A,B,1,0,H",
        "json/20230922/1.json": make_scoreboard(1, cup_event)["json_text"],
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)

    for expected_output, command in {
        "loaded": ["league-folder", str(tmp_path / "csv"), "--code", "L1"],
        "thorough": ["cup-folder", str(tmp_path / "json"), "--mode", "thorough"],
        "Elm Park": ["browse-cup", "--team", "home", "--season", "2023-2024"],
    }.items():
        assert run_cli(warehouse, str(tmp_path), *command) == 0
        assert expected_output in capsys.readouterr().out


def test_what_if_writes_valid_scores(trained, small_tables):
    assert run_cli(trained, small_tables, "what-if") == 0
    assert_score_invariants(trained.read(tables.WHAT_IF_SCORES).toPandas())


def test_export_supports_named_and_default_tables(spark, trained, small_tables):
    assert run_cli(trained, small_tables, "export", "--table", tables.RAW_LEAGUE) == 0
    assert run_cli(trained, small_tables, "export") == 0

    scores_df = trained.read(tables.LEAGUE_SCORES)
    export_dir = trained.path(f"{tables.EXPORTS}/{tables.LEAGUE_SCORES}")
    columns = ["row_id", "match_date", "integrity_score", "alert_level"]
    exported_df = read_csv(spark, export_dir, scores_df.schema).select(columns)
    assert_same_rows(rows_of(exported_df), rows_of(scores_df.select(columns)))


def test_load_tables_enforces_referential_integrity(trained, small_tables):
    for command in ("merge", "audit", "load-tables"):
        assert run_cli(trained, small_tables, command) == 0

    matches_df = trained.read(tables.MATCHES)
    for table in (tables.BETTING_ODDS, tables.MATCH_STATS, tables.INTEGRITY_SCORES):
        assert trained.read(table).join(matches_df, "match_id", "left_anti").isEmpty()
    rejected_count = trained.read(tables.REJECTED_MATCHES).count()
    assert (
        matches_df.count() + rejected_count
        == trained.read(tables.PROCESSED_LEAGUE).count()
    )
    assert not trained.read(tables.REJECTED_SCORES).isEmpty()

    assert run_cli(trained, small_tables, "load-tables", "--own-scores") == 0
    assert (
        trained.read(tables.INTEGRITY_SCORES).count()
        == trained.read(tables.MATCHES).count()
    )


def test_publish_requires_scores_with_match_ids(
    spark, trained, small_tables, tmp_path, capsys
):
    ignore_history = shutil.ignore_patterns("history")
    warehouse = Warehouse(
        spark, shutil.copytree(trained.root, tmp_path / "copy", ignore=ignore_history)
    )
    assert run_cli(warehouse, small_tables, "publish") == 0
    published_version = warehouse.version(tables.MATCH_DETAILS)

    assert run_cli(warehouse, small_tables, "rescore") == 0
    assert "inserted" in capsys.readouterr().out
    assert run_cli(warehouse, small_tables, "publish") == 1
    assert (
        published_version
        and warehouse.version(tables.MATCH_DETAILS) == published_version
    )
