"""Tests for the operators that mitigate data skew by spreading large groups across tasks."""

import numpy as np
import pytest

from matchsieve.errors import UnusableInputError
from matchsieve.operators import joins, slices
from matchsieve.operators.distribution import exact_quantile
from matchsieve.operators.ensemble import AnomalyRange, add_scores
from matchsieve.operators.frames import (
    MAX_LOOKUP_ROWS,
    collect_lookup,
    create_local_df,
    aggregate_exprs,
)
from matchsieve.operators.histograms import Bins, histogram
from matchsieve.operators.ordering import first_per_key, top_rows, with_running_total
from matchsieve.operators.sampling import draw_sample
from matchsieve.plans import analysis
from tests.compare import get_physical_plan, rows_of


def test_skewed_group_is_split_into_balanced_ordered_slices(spark):
    df = spark.range(3_000_000).selectExpr(
        "id", "if(id < 1000000, -1, id div 1000) AS team"
    )
    sliced_df = slices.slice_large_groups(df, ["team"], ["id"], 3_000_000)
    large_group_df = sliced_df.where(slices.IN_LARGE_GROUP)
    slice_stats = large_group_df.groupBy("team", slices.SLICE).agg(
        {"id": "min", "*": "count"}
    )
    slice_stats = slice_stats.orderBy(slices.SLICE).collect()

    sizes = [row["count(1)"] for row in slice_stats]
    assert {row.team for row in slice_stats} == {-1}
    assert max(sizes) < 2 * slices.DEFAULT_SLICE_ROWS
    assert [row["min(id)"] for row in slice_stats] == list(np.cumsum([0, *sizes[:-1]]))


def test_slice_count_is_bounded_regardless_of_slice_size(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(slices, "MAX_CUTS", 100)
    df = spark.range(200_000).selectExpr("id", "id < 0 AS team")
    sliced_df = slices.slice_large_groups(df, ["team"], ["id"], 200_000)
    assert 80 < sliced_df.select(slices.SLICE).distinct().count() < 120


def test_small_groups_are_not_sliced(spark):
    df = spark.range(500_000).selectExpr("id", "id div 100 AS team")
    assert slices.slice_large_groups(df, ["team"], ["id"], 500_000) is None


def test_running_totals_span_thousands_of_slices(spark, tiny_slices):
    df = spark.range(20_000).selectExpr("id", "id < 0 AS team")
    totals_df = with_running_total(df, ["team"], ["id"], weight="id")
    assert (
        totals_df.where("before = id * (id - 1) / 2 AND total = 199990000").count()
        == 20_000
    )


def test_first_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "if(id < 90, NULL, id) AS key")
    deduplicated_df = first_per_key(df, ["key"], ["id DESC"])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert sorted(row.id for row in deduplicated_df.collect()) == list(range(89, 100))


def test_salted_join_spreads_hot_key_across_tasks(spark, no_broadcasts):
    df = spark.range(3_000_000).selectExpr(
        "id", "if(id < 1000000, 0, id div 10) AS key"
    )
    lookup_df = spark.range(200_000).selectExpr("id AS key", "id + 1 AS found")
    joined_df = joins.salted_join(df, [lookup_df], ["key"], ["id"], "left")

    assert joined_df.columns == ["key", "id", "found"]
    by_partition = joined_df.selectExpr("*", "spark_partition_id() AS task").groupBy(
        "task"
    )
    counts_pdf = aggregate_exprs(
        by_partition,
        total="count(*)",
        right="count_if(found = key + 1)",
        hot="count_if(key = 0)",
    ).toPandas()
    assert (counts_pdf.total.sum(), counts_pdf.right.sum()) == (3_000_000, 2_000_000)
    assert counts_pdf.hot.max() < 500_000


def test_broadcasts_only_tables_below_size_threshold(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)

    def is_broadcast(name_length):
        names_df = spark.range(10).selectExpr(
            "id", f"repeat('x', {name_length}) AS name"
        )
        joined_df = spark.range(100).join(joins.broadcast_if_small(names_df), "id")
        return "BroadcastHashJoin" in get_physical_plan(joined_df)

    assert is_broadcast(10) and not is_broadcast(200)


def test_goals_report_prunes_price_columns(spark, small_tables):
    assert "b365" not in get_physical_plan(
        analysis.goals_jarque_bera(spark, small_tables)
    )


def test_top_rows_are_ranked_in_order(spark):
    assert rows_of(top_rows(spark.range(50), ["-id"], 3)) == [(1, 49), (2, 48), (3, 47)]


@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_are_exact(spark, either_plan, share):
    values = [*np.random.default_rng(1).normal(size=200).round(2), *[0.25] * 100]
    df = create_local_df(spark, zip([*values, None]), "x double")
    assert exact_quantile(df, "x", share) == pytest.approx(np.quantile(values, share))


def test_sample_is_exact_in_size_uniform_and_independent_of_partitioning(spark):
    def get_sample_ids(df, size=2000):
        return sorted(
            row.id for row in draw_sample(df, ["id"], size, 100_000, 42).collect()
        )

    sample_ids = get_sample_ids(spark.range(100_000))
    assert len(set(sample_ids)) == 2000
    assert np.mean(sample_ids) == pytest.approx(50_000, rel=0.05)
    assert get_sample_ids(spark.range(100_000).repartition(3)) == sample_ids


def test_histogram_bin_edges(spark):
    counts_df = create_local_df(
        spark,
        [("flat", 7.0, 3), ("fixed", 0.0, 1), ("fixed", 2.0, 2), ("fixed", 2.5, 4)],
        "series string, value double, frequency bigint",
    )
    histogram_df = histogram(
        counts_df, {"flat": Bins(2), "fixed": Bins(2, (0, 2)), "absent": Bins(9)}
    )
    assert sorted(rows_of(histogram_df)) == [
        ("fixed", 0, 0.0, 1.0, 1),
        ("fixed", 1, 1.0, 2.0, 2),
        ("flat", 0, 6.5, 7.0, 0),
        ("flat", 1, 7.0, 7.5, 3),
    ]


def test_alert_level_uses_unrounded_score(spark):
    expected = {
        -1.0: (0.0, "normal"),
        1.2: (30.0, "normal"),
        1.20016: (30.0, "monitor"),
        2.4: (60.0, "monitor"),
        2.40004: (60.0, "suspicious"),
        3.2: (80.0, "suspicious"),
        3.20004: (80.0, "high_alert"),
        9.0: (100.0, "high_alert"),
    }
    schema = "iso_raw double, rf_proba double, lr_proba double"
    model_outputs_df = create_local_df(
        spark, [(5.0, 0.0, lr_proba) for lr_proba in expected], schema
    )
    scores_df = add_scores(model_outputs_df, AnomalyRange(0, 1)).select(
        "integrity_score", "alert_level"
    )
    assert rows_of(scores_df) == list(expected.values())


def test_collect_lookup_rejects_oversized_table(spark):
    with pytest.raises(UnusableInputError, match="aliases"):
        collect_lookup(spark.range(MAX_LOOKUP_ROWS + 1), "aliases")
