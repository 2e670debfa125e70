"""Deduplication, top-N, running totals and row numbering that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from matchsieve.operators.frames import with_exprs, materialize, aggregate_exprs
from matchsieve.operators.joins import split_by_key_hashes
from matchsieve.operators.slices import (
    IN_LARGE_GROUP,
    SLICE,
    group_hash,
    slice_large_groups,
)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by the SQL sort expressions `order_by`.

    Null keys compare equal. Spark keeps only the first row per key in each partition before the
    shuffle, so heavily duplicated keys cause no skew. The leading hash lets sorts compare one long.
    """
    key_list = ", ".join(key)
    window = (
        f"PARTITION BY xxhash64({key_list}), {key_list} ORDER BY {', '.join(order_by)}"
    )
    return (
        with_exprs(df, _copy=f"row_number() OVER ({window})")
        .filter("_copy = 1")
        .drop("_copy")
    )


def first_per_key_low_shuffle(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, but shuffle only the potential duplicates.

    Intended for wide rows with few duplicates. `df` is scanned three times, so it should be stored
    or checkpointed.
    """
    hash_counts = df.selectExpr(f"{group_hash(key)} AS hash").groupBy("hash").count()
    candidates_df, unique_df = split_by_key_hashes(
        df, key, materialize(hash_counts.filter("count > 1"))
    )
    return unique_df.unionByName(first_per_key(candidates_df, key, order_by))


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows by ascending SQL `order_by`, with a 1-based `place` column."""
    top_df = df.orderBy(*map(expr, order_by)).limit(limit)
    sorted_array = f"sort_array(collect_list(struct(struct({', '.join(order_by)}), struct(*) AS row)))"
    numbered_df = aggregate_exprs(top_df, listed=sorted_array).selectExpr(
        "posexplode(listed.row) AS (index, row)"
    )
    return numbered_df.selectExpr("index + 1 AS place", "row.*")


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add `before`, the sum of `weight` over a group's preceding rows, and `total`, the group sum.

    The `group_by` columns must be non-null. `order_by` lists ascending SQL expressions that
    together are unique within a group.
    """
    df = materialize(df)
    sliced_df = slice_large_groups(df, group_by, order_by, df.count())
    if sliced_df is None:
        return _add_running_total(df, group_by, order_by, weight)

    partition_by = [*group_by, SLICE]
    large_groups_df = sliced_df.filter(IN_LARGE_GROUP)
    slice_totals = aggregate_exprs(
        large_groups_df.groupBy(partition_by), weight=f"sum({weight})"
    )
    offsets = _add_running_total(slice_totals, group_by, [SLICE], "weight").selectExpr(
        *partition_by, "before AS _earlier_slices", "total AS _all_slices"
    )
    within_slice_df = _add_running_total(sliced_df, partition_by, order_by, weight)
    return within_slice_df.join(broadcast(offsets), partition_by, "left").selectExpr(
        *df.columns,
        "before + coalesce(_earlier_slices, 0) AS before",
        "coalesce(_all_slices, total) AS total",
    )


def add_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `place`, a global 1-based row number by the ascending SQL expressions `order_by`."""
    numbered_df = with_running_total(with_exprs(df, _all="0"), ["_all"], order_by)
    return numbered_df.selectExpr(*df.columns, "int(before + 1) AS place")


def _add_running_total(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    sum_prefix = f"sum({weight}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return with_exprs(
        df,
        before=f"coalesce({sum_prefix} 1 PRECEDING), 0)",
        total=f"{sum_prefix} UNBOUNDED FOLLOWING)",
    )
