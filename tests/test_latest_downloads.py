"""Tests for reading the most recent seasons from a table written in arrival order."""

from datetime import date

from matchsieve.jobs.runs import DownloadSelection
from matchsieve.sources.manifests import FIRST_CUP_YEAR
from tests.made_up import make_scoreboard, write


def test_current_season_is_partitioned_across_all_cores(spark, warehouse, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    folder = tmp_path / "cup_scoreboards.parquet"
    current_ids = range(50 * num_cores)
    write(
        folder / "old.parquet",
        "cup_scoreboards",
        [make_scoreboard(-1, season="2020-2021")],
    )
    write(
        folder / "new.parquet",
        "cup_scoreboards",
        [make_scoreboard(board_id) for board_id in current_ids],
    )

    selection = DownloadSelection(str(tmp_path), date(2024, 5, 1), seasons=1)
    scoreboards_df = selection.read(
        warehouse, "cup_scoreboards", "board_id", FIRST_CUP_YEAR
    )
    rows = scoreboards_df.selectExpr(
        "board_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.board_id for row in rows) == list(current_ids)
    assert len({row.task for row in rows}) >= num_cores
