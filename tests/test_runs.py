"""Tests for end-to-end pipeline runs and their reports."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from matchsieve.errors import MissingModelError, UnusableInputError
from matchsieve.jobs import ingest, reporting, runs, scoring, tables
from matchsieve.jobs.resume import Run
from matchsieve.models.registry import get_saved_model_path
from matchsieve.plans import sql, stages
from matchsieve.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.laws import assert_score_invariants, roc_auc

TODAY = date(2025, 5, 12)


@pytest.fixture(scope="module")
def retrained(spark, medium_tables, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("retrained")))
    scores_df = runs.monthly_retraining(Run(warehouse, "monthly"), medium_tables, TODAY)
    warehouse.replace("monthly_scores", scores_df)
    return warehouse


def copy_selected_inputs(source_dir, target_dir, *table_names) -> str:
    for table in table_names:
        shutil.copy(Path(source_dir) / f"{table}.parquet", target_dir)
    return str(target_dir)


def test_step_is_attempted_three_times_and_skipped_once_complete(warehouse):
    run = Run(warehouse, "run", retry_delay_seconds=0)
    failing_action = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        run.step("load", [], failing_action)
    flaky_action = Mock(side_effect=[OSError, OSError, None])
    for _ in range(2):
        run.step("load", [], flaky_action)
    assert (failing_action.call_count, flaky_action.call_count) == (3, 3)


def test_step_is_not_retried_on_unusable_input(warehouse):
    action = Mock(side_effect=UnusableInputError)
    with pytest.raises(UnusableInputError):
        Run(warehouse, "run").step("load", [], action)
    assert action.call_count == 1


def test_step_reruns_when_another_job_overwrites_its_table(spark, warehouse):
    write = Mock(side_effect=lambda: warehouse.replace("t", spark.range(1)))
    Run(warehouse, "run").step("load", ["t"], write)
    warehouse.replace("t", spark.range(2))
    Run(warehouse, "run").step("load", ["t"], write)
    assert (write.call_count, warehouse.read("t").count()) == (2, 1)


def test_monthly_run_labels_and_scores_three_seasons(retrained, medium_tables):
    scores = retrained.read("monthly_scores")
    actual_df = scores.select(
        "file_id", "line_no", "league_name", "home_team", "total_flags", "label"
    )
    assert_matches_sql(
        actual_df, sql.build_statement("retraining_matches"), medium_tables
    )

    scores = scores.toPandas()
    assert_score_invariants(scores)
    assert roc_auc(scores.integrity_score, scores.label) > 0.97


def test_interrupted_weekly_run_resumes_without_retraining(
    retrained, medium_tables, monkeypatch
):
    model_path = get_saved_model_path(retrained, "league")
    baseline = runs.weekly_scoring(Run(retrained, "unbroken"), medium_tables, TODAY)
    baseline = rows_of(baseline.drop("scored_at"))

    run = Run(retrained, "stopped", retries=0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(scoring, "log_run", Mock(side_effect=OSError))
        runs.weekly_scoring(run, medium_tables, TODAY)
    versions_before = [
        retrained.version(table) for table in (tables.RAW_LEAGUE, tables.PROCESSED_CUP)
    ]
    resumed_df = runs.weekly_scoring(run, medium_tables, TODAY)

    assert_same_rows(rows_of(resumed_df.drop("scored_at")), baseline)
    assert_score_invariants(resumed_df.toPandas())
    assert rows_of(resumed_df.select("season").distinct()) == [("2024-2025",)]
    assert [
        retrained.version(t) for t in (tables.RAW_LEAGUE, tables.PROCESSED_CUP)
    ] == versions_before
    assert get_saved_model_path(retrained, "league") == model_path
    logged_runs_df = (
        retrained.read(tables.RUN_LOG).where("name = 'model_prefix'").select("run_id")
    )
    assert sorted(rows_of(logged_runs_df)) == [
        ("monthly",),
        ("stopped",),
        ("unbroken",),
    ]


def test_weekly_run_fails_fast_without_model(warehouse, small_tables):
    with pytest.raises(MissingModelError):
        runs.weekly_scoring(Run(warehouse, "weekly"), small_tables, TODAY)
    assert not warehouse.files.exists(warehouse.root)


def test_skips_missing_or_failing_source(
    warehouse, small_tables, tmp_path, monkeypatch, caplog
):
    cup_only_dir = copy_selected_inputs(small_tables, tmp_path, "cup_scoreboards")
    report_df = runs.ingest_and_process(warehouse, cup_only_dir, TODAY)
    assert rows_of(report_df.select("source").distinct()) == [("cup",)]
    assert "Source league is skipped" in caplog.text

    monkeypatch.setattr(ingest, "ingest_cup", Mock(side_effect=OSError("disk full")))
    report_df = runs.ingest_and_process(warehouse, small_tables, TODAY)
    assert rows_of(report_df.select("source").distinct()) == [("league",)]
    assert "disk full" in caplog.text


def test_run_fails_when_no_source_has_data(warehouse, tmp_path):
    made_up.write(
        tmp_path / "cup_scoreboards.parquet",
        "cup_scoreboards",
        [made_up.make_scoreboard(1)],
    )
    with pytest.raises(UnusableInputError, match="Neither source"):
        runs.ingest_and_process(warehouse, str(tmp_path), TODAY)


def test_stored_report_sections_match_sql_queries(spark, warehouse, small_tables):
    stages.store_processed_league(warehouse, small_tables)
    warehouse.replace(
        tables.EXTERNAL_MODEL_SCORES, stages.build_external_scores(spark, small_tables)
    )
    reporting.refresh_dashboard(warehouse, tables.EXTERNAL_MODEL_SCORES)
    assert not warehouse.exists(f"{tables.DASHBOARD}/cup_coverage")

    stages.store_raw_cup(warehouse, small_tables)
    reporting.refresh_dashboard(warehouse, tables.EXTERNAL_MODEL_SCORES)
    reporting.write_exploratory_report(warehouse)

    for report_dir, expected_count in (
        (tables.DASHBOARD, 8),
        (tables.EXPLORATORY_REPORT, 20),
    ):
        sections = warehouse.files.names(warehouse.path(report_dir))
        assert len(sections) == expected_count
        for name in filter(sql.is_stated, sections):
            section_df = warehouse.read(f"{report_dir}/{name}")
            assert_matches_sql(section_df, sql.build_statement(name), small_tables)
