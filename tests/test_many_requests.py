"""Tests for lookups whose key set is too large to broadcast."""

from matchsieve.operators.joins import prefilter_by_keys
from tests.compare import rows_of


def test_prefilter_drops_unmatched_rows_before_shuffle(spark, no_broadcasts):
    keys_df = spark.range(0, 20_000, 20)
    table_df = spark.range(20_000)
    same_type_df, other_type_df = prefilter_by_keys(
        [table_df, table_df.selectExpr("int(id) AS id")], keys_df
    )

    assert same_type_df.count() < 1500
    for filtered_df in (same_type_df, other_type_df):
        assert set(rows_of(keys_df)) <= set(rows_of(filtered_df))
