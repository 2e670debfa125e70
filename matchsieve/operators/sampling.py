"""Deterministic hash-based sampling, independent of storage order and partitioning.

Each row gets a *sample key*, a hash of its ID columns. The rows with the lowest keys are selected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchsieve.operators.frames import with_exprs
from matchsieve.operators.ordering import top_rows

MIN_SAMPLE_KEY = -(2**63)
MAX_SAMPLE_KEY = 2**63 - 1


def sample_key(id_columns: Sequence[str], seed: int, namespace: str) -> str:
    """Return a SQL expression for a uniform bigint per row, independent across namespaces."""
    return f"xxhash64('{namespace}', {seed}, {', '.join(id_columns)})"


def sample_key_bounds(rank: int, row_count: int) -> tuple[int, int]:
    """Bound the `rank`-th lowest of `row_count` sample keys, with a ten-standard-deviation margin.

    Only the few rows in this range need to be sorted to find the exact key.
    """
    margin = 10 * math.isqrt(rank) + 100
    rank_bounds = (rank - margin, rank + margin)
    low, high = (
        MIN_SAMPLE_KEY + 2**64 * bound // max(row_count, 1) for bound in rank_bounds
    )
    return max(low, MIN_SAMPLE_KEY), min(high, MAX_SAMPLE_KEY)


def draw_sample(
    df: DataFrame,
    id_columns: Sequence[str],
    sample_size: int,
    row_count: int,
    seed: int,
) -> DataFrame:
    """Sample up to `sample_size` of `row_count` rows without replacement, with 1-based `place`."""
    _, upper_bound = sample_key_bounds(sample_size, row_count)
    candidates_df = with_exprs(df, _lot=sample_key(id_columns, seed, "sample")).filter(
        f"_lot <= {upper_bound}L"
    )
    return top_rows(candidates_df, ["_lot", *id_columns], sample_size).drop("_lot")
