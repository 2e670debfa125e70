"""Tests for the materialized model inputs that a training run scans repeatedly."""

from matchsieve.plans import stages
from tests.compare import get_physical_plan, rows_of
from tests.made_up import match, write


def test_materialized_model_inputs_support_column_pruning(spark, tmp_path):
    matches = [match(1, 0, "A", "B", (2, 1)), match(2, 0, "A", "B", (0, 0))]
    write(tmp_path / "league_matches.parquet", "league_matches", matches)

    goals_df = stages.materialize_model_inputs(spark, str(tmp_path)).select(
        "total_goals"
    )
    assert "ReadSchema: struct<total_goals:bigint>" in get_physical_plan(goals_df)
    assert rows_of(goals_df) == [(3,)]
