"""Skew-resistant joins, and broadcast decisions based on measured data size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    aggregate_exprs,
    unique_column_name,
)
from matchsieve.operators.slices import (
    MAX_CUTS,
    group_hash,
    group_hash_in,
    find_large_groups,
)

MAX_BROADCAST_BYTES = 16 * 2**20

# Per-value overhead: its slot in the row plus its share of the broadcast hash table.
_BYTES_PER_VALUE = 12

# Salted keys can hash to the same partition. Using several salts per slice evens out the load.
_SALTS_PER_SLICE = 8

# The Bloom filter is broadcast, so it is capped at this many 64-bit words regardless of key count.
MAX_SIEVE_WORDS = 2**19
_KEYS_PER_WORD = 4


def salted_join(
    df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    key: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `df` to `lookup_dfs`, each of which has at most one row per `key`.

    Rows with a hot key are salted by a hash of their `identity` columns, and the matching lookup
    rows are replicated for every salt. `df` is scanned up to three times, so it should be stored
    or checkpointed. Otherwise, pass a stored or checkpointed `source` with the same keys.
    """
    source = df if source is None else source
    hot_keys = find_large_groups(source, key, source.count())
    salt_col = unique_column_name(df, "salt")
    if hot_keys:
        num_salts = min(_SALTS_PER_SLICE * max(hot_keys.values()), MAX_CUTS)
        salts_per_key = f"if({group_hash_in(key, hot_keys)}, {num_salts}, 1)"
        df = with_exprs(
            df, {salt_col: f"int(pmod({group_hash(identity)}, {salts_per_key}))"}
        )
        explode_salts = f"explode(sequence(0, {salts_per_key} - 1)) AS {salt_col}"
        lookup_dfs = [table.selectExpr("*", explode_salts) for table in lookup_dfs]
        key = [*key, salt_col]
    return reduce(
        lambda acc, table: acc.join(table, list(key), how), lookup_dfs, df
    ).drop(salt_col)


def adaptive_left_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    identity: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a checkpointed `table`, by broadcast if it is small and `salted_join` otherwise."""
    if is_broadcastable(table):
        return df.join(broadcast(table), list(key), "left")
    return salted_join(df, [table], key, identity, "left", source)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed `df` if its measured size allows it.

    Broadcasting avoids shuffling the other side. A larger `df` falls back to a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to `df`, for joins where both sides grow with the history.

    Spark estimates the size of a column-pruned table as a fraction of its compressed file size.
    That can make millions of rows look small enough to collect on the driver for a broadcast.
    """
    return df.hint("merge")


def prefilter_by_keys(dfs: Sequence[DataFrame], keys_df: DataFrame) -> list[DataFrame]:
    """Prefilter large `dfs` ahead of a join on the keys in the checkpointed `keys_df`.

    Unmatched rows are dropped before the shuffle: all of them if the keys are small enough to
    broadcast, and otherwise those that a Bloom filter can rule out.
    """
    key = keys_df.columns
    if is_broadcastable(keys_df):
        return [table.join(broadcast(keys_df), key, "left_semi") for table in dfs]
    key_hashes = materialize(keys_df.selectExpr(f"{group_hash(key)} AS hash"))
    # Equal values of different types hash differently, so only filter when the key types match.
    return [
        (
            split_by_key_hashes(table, key, key_hashes)[0]
            if table.select(key).dtypes == keys_df.dtypes
            else table
        )
        for table in dfs
    ]


def split_by_key_hashes(
    df: DataFrame, key: Sequence[str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `key_hashes` and the rest.

    The checkpointed `key_hashes` holds the `group_hash` of any number of keys in its `hash` column.
    Each hash sets three bits in one word of a blocked Bloom filter. A saturated filter lets more
    false positives into the first DataFrame, but a matching row never ends up in the second.
    """
    num_words = min(key_hashes.count() // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")

    def get_word_and_mask(value: str) -> tuple[str, str]:
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({value}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return (
            f"pmod(shiftright({value}, 18), {num_words})",
            f"({' | '.join(bit_exprs)})",
        )

    build_word, build_mask = get_word_and_mask("hash")
    by_word = with_exprs(key_hashes, {word_col: build_word}).groupBy(word_col)
    bloom_filter = materialize(
        aggregate_exprs(by_word, **{bits_col: f"bit_or({build_mask})"})
    )
    probe_word, probe_mask = get_word_and_mask(group_hash(key))
    joined_df = df.join(
        broadcast(bloom_filter), expr(f"{probe_word} = {word_col}"), "left"
    )
    might_match = expr(f"(coalesce({bits_col}, 0) & {probe_mask}) = {probe_mask}")
    return joined_df.filter(might_match).drop(word_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored or checkpointed `df` is small enough to broadcast."""
    struct_df = df.selectExpr("struct(*) AS row")
    [size_bytes] = struct_df.agg(
        F.sum(_estimate_bytes(struct_df["row"], df.schema))
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the broadcast size of `value` in bytes. Only arrays and maps are serialized."""
    overhead = lit(_BYTES_PER_VALUE)
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            overhead,
        )
    if isinstance(data_type, ArrayType | MapType):
        return _estimate_bytes(to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return overhead + coalesce(octet_length(value), lit(0))
    return overhead
