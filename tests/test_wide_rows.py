"""Tests for merging into a wide history table without shuffling unchanged rows."""

import pytest
from matchsieve.operators import joins
from matchsieve.operators.ordering import first_per_key, first_per_key_low_shuffle
from matchsieve.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.made_up import match


@pytest.fixture
def written(monkeypatch) -> list:
    written_dfs, original_write = [], Warehouse._write

    def write_spy(warehouse, table, df, partition_columns):
        written_dfs.append(df)
        return original_write(warehouse, table, df, partition_columns)

    monkeypatch.setattr(Warehouse, "_write", write_spy)
    return written_dfs


@pytest.mark.parametrize(
    "words, most_caught", [(joins.MAX_SIEVE_WORDS, 1500), (1, 20_000)]
)
def test_key_hash_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", words)
    hashes_df = spark.range(1000).selectExpr("xxhash64(id) AS hash")
    candidate_rows, unmatched_rows = map(
        rows_of, joins.split_by_key_hashes(spark.range(20_000), ["id"], hashes_df)
    )
    assert sorted(candidate_rows + unmatched_rows) == list(zip(range(20_000)))
    assert all(key >= 1000 for (key,) in unmatched_rows)
    assert len(candidate_rows) <= most_caught


def test_low_shuffle_deduplication_matches_first_per_key(spark):
    df = spark.range(900).selectExpr("nullif(id % 700, 3) AS key", "id")
    df = df.union(df.filter("id % 50 = 0"))
    deduplicated_df = first_per_key_low_shuffle(df, ["key"], ["id"])
    assert_same_rows(
        rows_of(deduplicated_df), rows_of(first_per_key(df, ["key"], ["id"]))
    )


def test_large_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, written, no_broadcasts
):
    initial_df = spark.range(5000).selectExpr("nullif(id, 7) AS key", "0 AS value")
    warehouse.upsert("t", initial_df, ["key"])
    updates_df = spark.range(-20, 200).selectExpr(
        "int(nullif(id, 7)) AS key", "1 AS value"
    )
    warehouse.upsert("t", updates_df, ["key"])

    expected = rows_of(updates_df) + [(key, 0) for key in range(200, 5000)]
    assert_same_rows(rows_of(warehouse.read("t")), expected)
    assert "BroadcastHashJoin LeftOuter" in get_physical_plan(written[1])
