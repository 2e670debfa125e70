"""Tests for estimating a table's broadcast size without serializing its rows to text."""

import pytest

from matchsieve.operators import joins


@pytest.mark.parametrize(
    "shape", ["{}", "binary({})", "struct(id, {})", "array({})", "map(1, {})"]
)
def test_size_estimate_counts_values_and_ignores_column_names(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)

    def can_broadcast(value_length):
        value_expr = shape.format(f"repeat('x', if(id = 0, NULL, {value_length}))")
        return joins.is_broadcastable(
            spark.range(10).selectExpr(f"{value_expr} AS {'name' * 50}")
        )

    assert can_broadcast(10) and not can_broadcast(200)
