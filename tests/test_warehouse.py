"""Tests for warehouse table storage, updates and recovery from interrupted writes."""

import math
from pathlib import Path

import pytest

from matchsieve.errors import MissingTableError, UnusableInputError
from matchsieve.jobs import tables
from matchsieve.operators.frames import create_local_df
from matchsieve.operators.processing import process_history
from matchsieve.session import get_shared_dir
from matchsieve.sources import csv_exchange
from matchsieve.sources.inputs import read_input
from matchsieve.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.made_up import match


class SimulatedCrash(Exception):
    pass


def make_keyed_df(spark, *rows):
    return create_local_df(spark, rows, "key string, season string, value int")


def get_input_files(df):
    return set(df.inputFiles())


def simulate_crash_before_commit(monkeypatch):
    """Make the next update fail after writing its data but before committing its metadata."""

    def crash_once(*_):
        monkeypatch.undo()
        raise SimulatedCrash

    monkeypatch.setattr(Warehouse, "_publish", crash_once)


def test_arbitrary_season_values_round_trip(spark, warehouse):
    rows = [
        (str(n), season, n)
        for n, season in enumerate(["2023-2024", "", None, "../x", "007"])
    ]
    assert_same_rows(
        rows_of(warehouse.replace("t", make_keyed_df(spark, *rows), by_season=True)),
        rows,
    )


def test_empty_table_preserves_schema_and_missing_table_raises(spark, warehouse):
    stored_df = warehouse.replace("t", make_keyed_df(spark), by_season=True)
    assert stored_df.columns == ["key", "season", "value"]
    with pytest.raises(MissingTableError, match="other"):
        warehouse.read("other")


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse = Warehouse(session, str(tmp_path))
    for row in (("a", "2020-2021", 1), ("b", "2021-2022", 2)):
        assert rows_of(
            warehouse.replace("t", make_keyed_df(session, row), by_season=True)
        ) == [row]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    initial_df = make_keyed_df(
        spark, ("a", "2020-2021", 1), (None, "2021-2022", 2), ("c", "2022-2023", 3)
    )
    warehouse.replace("t", initial_df, by_season=True, key=["key"])
    unaffected_files = {
        file
        for file in get_input_files(warehouse.read("t"))
        if "season_start=2020" in file
    }

    warehouse.upsert(
        "t",
        make_keyed_df(spark, (None, "2022-2023", 4), ("d", "2024-2025", 5)),
        ["key"],
    )

    assert sorted(row.value for row in warehouse.read("t").collect()) == [1, 3, 4, 5]
    assert unaffected_files and unaffected_files < get_input_files(warehouse.read("t"))


@pytest.mark.parametrize("kind", ["replace", "upsert", "replace_both"])
def test_failed_write_preserves_existing_rows(spark, warehouse, kind):
    warehouse.upsert("t", make_keyed_df(spark, ("a", "2020-2021", 1)), ["key"])
    failing_expr = "int(if(id < 999, id, raise_error('failed on purpose'))) AS value"
    failing_df = spark.range(0, 1000, 1, 4).selectExpr(
        "string(id) key", "'2020-2021' season", failing_expr
    )
    writers = {
        "replace": lambda: warehouse.replace("t", failing_df, by_season=True),
        "upsert": lambda: warehouse.upsert("t", failing_df, ["key"]),
        "replace_both": lambda: warehouse.replace_both(
            failing_df, "true", {"t": [], "u": []}
        ),
    }
    with pytest.raises(Exception, match="failed on purpose"):
        writers[kind]()
    assert rows_of(warehouse.read("t")) == [("a", "2020-2021", 1)]


def test_replace_keeps_previous_version_readable_and_cleans_up_only_own_writes(
    spark, warehouse
):
    Warehouse(spark, warehouse.root).replace("t", make_keyed_df(spark, ("a", "", 0)))
    earlier_run_dir = warehouse.path(f"t/{warehouse.version('t')}")
    snapshots = [
        warehouse.replace("t", make_keyed_df(spark, ("a", "", value)))
        for value in (1, 2, 3)
    ]

    assert [snapshot.first().value for snapshot in snapshots[1:]] == [2, 3]
    assert len(list(Path(warehouse.path("t")).glob("write_id=*"))) == 3
    unused_dirs = warehouse.unused_folders("t")
    assert len(unused_dirs) == 2 and earlier_run_dir in unused_dirs


def test_replace_both_splits_rows_into_two_tables(spark, warehouse):
    df = make_keyed_df(spark, ("a", "x", 1), ("b", "y", None))
    expected_by_condition = {
        "value = 1": ([(1,)], [("b",)]),
        "true": ([(1,), (None,)], []),
    }
    for condition, expected in expected_by_condition.items():
        warehouse.replace_both(df, condition, {"good": ["value"], "bad": ["key"]})
        assert_same_rows(rows_of(warehouse.read("good")), expected[0])
        assert_same_rows(rows_of(warehouse.read("bad")), expected[1])


def test_upsert_too_large_to_broadcast_produces_same_result(
    spark, warehouse, no_broadcasts
):
    warehouse.upsert(
        "t",
        make_keyed_df(spark, ("a", "2020-2021", 1), (None, "2020-2021", 2)),
        ["key"],
    )
    warehouse.upsert(
        "t",
        make_keyed_df(spark, (None, "2020-2021", 3), (None, "2021-2022", 4)),
        ["key"],
    )
    assert sorted(row.value for row in warehouse.read("t").collect()) == [1, 3, 4]


def test_replace_discards_uncommitted_upsert(spark, warehouse, monkeypatch):
    warehouse.replace(
        "t", make_keyed_df(spark, ("a", "2020-2021", 1)), by_season=True, key=["key"]
    )
    simulate_crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        warehouse.upsert("t", make_keyed_df(spark, ("b", "2020-2021", 2)), ["key"])

    warehouse.replace("t", make_keyed_df(spark, ("c", "2020-2021", 3)), by_season=True)
    assert rows_of(warehouse.read("t")) == [("c", "2020-2021", 3)]


@pytest.mark.parametrize("by_season", [True, False])
def test_read_filters_by_season_and_prunes_partitions(spark, warehouse, by_season):
    rows = [
        ("a", "2020-2021", 1),
        ("b", "2021-2022", 2),
        ("c", "odd", 3),
        ("d", "other", 4),
    ]
    warehouse.replace("t", make_keyed_df(spark, *rows), by_season)
    filtered_df = warehouse.read("t", seasons=["2021-2022", "odd"])
    assert_same_rows(rows_of(filtered_df), rows[1:3])
    assert ("PartitionFilters: [" in get_physical_plan(filtered_df)) == by_season


def test_csv_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnusableInputError, match="no earlier export"):
        csv_exchange.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_default_warehouse_root_is_under_session_checkpoint_dir(spark, tmp_path):
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(Warehouse(session).root).parent == tmp_path


def test_table_io_does_not_modify_session_config(spark, small_tables, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Warehouse(session, str(tmp_path)).replace(
        "t", read_input(session, small_tables, "leagues")
    )
    assert session.conf.getAll == original_conf
