"""Compute columns from text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchsieve.operators.frames import unique_column_name


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    compute_fn: Callable[..., Sequence],
    inputs: Sequence[Column],
    chunk_bytes: int = 2**20,
) -> DataFrame:
    """Add or replace the columns in `schema`, computed from non-null string or binary `inputs`.

    `compute_fn` takes one Arrow array per input and returns one sequence per output column. Each
    call receives about `chunk_bytes` of data, and values are never split. Only the inputs leave
    the JVM, and each task has its own copy of `compute_fn`.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_sizes = sum(
                pc.binary_length(values).to_numpy() for values in batch.flatten()
            )
            for start, end in chunk_by_size(row_sizes, chunk_bytes):
                results = zip(
                    compute_fn(*batch[start:end].flatten()), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Python workers are reused and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in explode() so that filter pushdown cannot make Spark evaluate it twice.
    result_column = unique_column_name(df, "computed")
    input_struct = struct(
        *(column.alias(f"input{n}") for n, column in enumerate(inputs))
    )
    df = df.withColumn(result_column, explode(array(compute_udf(input_struct))))
    return df.withColumns(
        {name: col(result_column)[name] for name in output_schema.names}
    ).drop(result_column)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose `sizes` sum to at most `limit` plus one item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def to_list_array(
    values: np.ndarray, list_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group `values` into lists by `list_indices`, which must be sorted in ascending order."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_binary_array(
    data: np.ndarray | bytearray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Split `data` into binary values at the byte `offsets`, which include its start and end."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the string or binary `values` and their byte offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offset_dtype = np.int32 if values.type in (pa.binary(), pa.string()) else np.int64
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    return np.frombuffer(data_buffer, np.uint8)[
        offsets[0] : offsets[-1]
    ], offsets - np.int64(offsets[0])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every element in the given ranges."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
    )
