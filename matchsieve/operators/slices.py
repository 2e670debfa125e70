"""Detect skewed groups and range-partition them into ordered slices that each fit in one task.

Spark processes each window partition in a single task. Operators that need a running aggregate
over a group therefore run the window per (group, slice), then add the aggregate of the group's
preceding slices. Slice boundaries affect only performance, never results.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, from_json, get, lit, sort_array, when
from pyspark.sql.types import ArrayType

from matchsieve.operators.frames import with_exprs, aggregate_exprs

SLICE = "_slice"
IN_LARGE_GROUP = "_in_large_group"

SLICE_ROWS_SETTING = "spark.matchsieve.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Approximate cap on the number of slice boundaries; slices grow with the input to stay near it.
# This bounds the sample, the boundary list and any per-slice table, regardless of input size.
MAX_CUTS = 16_384
_SAMPLES_PER_SLICE = 20


def group_hash(columns: Sequence[str]) -> str:
    """Return a SQL bigint hash of a group key. Colliding groups are simply sliced the same way."""
    return f"xxhash64({', '.join(columns)})"


def group_hash_in(columns: Sequence[str], hashes: Iterable[int]) -> str:
    """Return a SQL predicate that is true if a row's `group_hash` is in `hashes`."""
    return f"{group_hash(columns)} IN ({', '.join(f'{value}L' for value in hashes)})"


def find_large_groups(
    df: DataFrame, group_by: Sequence[str], row_count: int
) -> dict[int, int]:
    """Map `group_hash` to the estimated slice count, for groups that fill at least one slice."""
    sample_df, stride = _sample_for_slicing(
        df.selectExpr(f"{group_hash(group_by)} AS group_hash"), row_count
    )
    if sample_df is None:
        return {}
    slice_counts = aggregate_exprs(
        sample_df.groupBy("group_hash"), slices=f"count(*) div {stride}"
    )
    return dict(slice_counts.filter("slices >= 1").collect())


def slice_large_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], row_count: int
) -> DataFrame | None:
    """Add the `IN_LARGE_GROUP` flag and the `SLICE` index.

    `SLICE` increases with `order_by` within large groups and is 0 elsewhere. `order_by` lists
    ascending SQL expressions that together are unique within a group. Returns None if no group is
    large, in which case a plain window is the better plan.
    """
    sort_fields = ", ".join(
        f"{expr} AS term_{index}" for index, expr in enumerate(order_by)
    )
    keyed_df = with_exprs(
        df, _key=f"struct({group_hash(group_by)} AS group_hash, {sort_fields})"
    )
    sample_df, stride = _sample_for_slicing(keyed_df.select("_key"), row_count)
    if sample_df is None:
        return None
    row_number = "row_number() OVER (PARTITION BY _key.group_hash ORDER BY _key)"
    boundaries = aggregate_exprs(
        with_exprs(sample_df, position=row_number).filter(f"position % {stride} = 0"),
        size="count(*)",
        json="to_json(collect_list(_key))",
        groups="collect_set(_key.group_hash)",
    ).first()
    if not boundaries.groups:
        return None

    # Spark constant-folds the boundary array, so it is not stored in every row.
    boundary_array = sort_array(
        from_json(lit(boundaries.json), ArrayType(keyed_df.schema["_key"].dataType))
    )
    is_large = F.expr(group_hash_in(group_by, boundaries.groups))
    slice_index = search_sorted(boundary_array, boundaries.size, col("_key"))
    columns = {
        IN_LARGE_GROUP: is_large,
        SLICE: when(is_large, slice_index).otherwise(0),
    }
    return keyed_df.withColumns(columns).drop("_key")


def search_sorted(boundaries: Column, size: int, key: Column) -> Column:
    """Count the elements <= `key` in the sorted `boundaries` of length `size`, by binary search."""
    steps = [1 << bit for bit in reversed(range(size.bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(lit(steps), lit(0), advance)


def _sample_for_slicing(df: DataFrame, row_count: int) -> tuple[DataFrame | None, int]:
    """Return a sample of `df` (None if too small to slice) and the sampled rows per full slice."""
    min_slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, row_count // MAX_CUTS + 1)
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    if row_count <= 2 * slice_rows:
        return None, stride
    return df.sample(stride / slice_rows, seed=0), stride
