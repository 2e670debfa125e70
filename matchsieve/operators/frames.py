"""Small helpers for building, checkpointing and inspecting DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchsieve.errors import UnusableInputError
from matchsieve.session import get_shared_dir

MAX_LOOKUP_ROWS = 10_000
SKETCH_SHARDS = 512


def with_exprs(
    df: DataFrame, columns: Mapping[str, str] | None = None, **named_exprs: str
) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    expressions = {**(columns or {}), **named_exprs}
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_exprs_no_pushdown(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add expensive columns without letting predicate pushdown re-evaluate them.

    Spark pushes a downstream filter below a projection by inlining the expressions it references.
    It cannot do that with generator output, so these columns are evaluated once per row.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate_exprs(df: DataFrame | GroupedData, **aggregates: str) -> DataFrame:
    """Compute the named aggregates, each given as a SQL expression."""
    return df.agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))


def has_columns(df: DataFrame, *columns: str) -> bool:
    """Return whether `df` has all of `columns`."""
    return set(columns) <= set(df.columns)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` present in `df`, deduplicated and in the given order."""
    available = set(df.columns)
    return [column for column in dict.fromkeys(columns) if column in available]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_min_parallelism(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work.

    Rows are hash-partitioned by `id_columns`, or round-robin if none are given. Large inputs
    already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *id_columns)
        if count_scan_partitions(df) < parallelism
        else df
    )


def count_scan_partitions(df: DataFrame) -> int:
    """Return the number of partitions in a scan of the stored or checkpointed `df`."""
    return df.select().rdd.getNumPartitions()


def group_by_sketch_shard(df: DataFrame, *group_by: str) -> GroupedData:
    """Group for stage one of a two-stage sketch aggregation, so no task merges every sketch.

    The scan keeps its parallelism, and each task feeds one of `SKETCH_SHARDS` shards per group.
    """
    return with_exprs(df, _shard=f"spark_partition_id() % {SKETCH_SHARDS}").groupBy(
        *group_by, "_shard"
    )


def collect_lookup(df: DataFrame, name: str) -> list[Row]:
    """Collect a manually maintained lookup table, raising if it exceeds `MAX_LOOKUP_ROWS`."""
    rows = df.take(MAX_LOOKUP_ROWS + 1)
    if len(rows) > MAX_LOOKUP_ROWS:
        raise UnusableInputError(f"{name} may hold at most {MAX_LOOKUP_ROWS} rows")
    return rows


def literal_string_map(entries: Mapping[str, str | None]) -> Column:
    """Return `entries` as a constant `map<string, string>` column."""
    return from_json(lit(json.dumps(dict(entries))), "map<string, string>")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark reads it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
