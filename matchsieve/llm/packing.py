"""Pack documents into as few training sequences as possible, splitting only oversized documents."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from matchsieve.errors import UnusableInputError
from matchsieve.llm.configurations import Configuration, plan_sequences
from matchsieve.llm.streaming_bpe import ID_BYTES, encode_texts
from matchsieve.llm.vocabulary import Vocabulary
from matchsieve.operators.frames import (
    with_exprs,
    create_local_df,
    materialize,
    unique_column_name,
)

MAX_SEQUENCE_LENGTH = 2048

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, offset long"


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into chunks of `max_length` tokens.

    Only a document's first chunk may be shorter. Returns `doc_id`, the zero-based chunk index
    `piece`, `start`, `length` and the binary-encoded `ids`. A null or empty text yields one chunk
    containing only `eos_token_id`. Duplicate input rows yield duplicate chunks.
    """
    eos_bytes = lit(eos_token_id.to_bytes(ID_BYTES, "little"))
    encoded_df = encode_texts(documents.select("doc_id", "text"), vocabulary)
    chunks_df = encoded_df.withColumn("ids", concat("ids", eos_bytes)).selectExpr(
        "doc_id",
        "ids",
        f"n_tokens % {max_length} + 1 AS first_length",
        f"explode(sequence(0, int(n_tokens div {max_length}))) AS piece",
    )
    chunk_bounds_df = with_exprs(
        chunks_df,
        start=f"if(piece = 0, 0, first_length + (piece - 1) * {max_length}L)",
        length=f"if(piece = 0, first_length, {max_length})",
    )
    chunk_ids_expr = (
        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return chunk_bounds_df.selectExpr(
        "doc_id", "piece", "start", "length", f"{chunk_ids_expr} AS ids"
    )


def pack_pieces(
    chunks_df: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, leaving no gaps between chunks.

    Only the `length` histogram is collected to the driver. The packing plan built from it maps the
    n-th chunk of each length to a slot. Chunks are ranked within their input partitions, so skewed
    lengths or ids do not create a hot partition. Raises `UnusableInputError` if any length is
    outside 1 to `max_length`.
    """
    spark = chunks_df.sparkSession
    shard_col, rank_col, slot_col = (
        unique_column_name(chunks_df, prefix) for prefix in ("shard", "rank", "slot")
    )
    chunks_df = materialize(chunks_df.withColumn(shard_col, spark_partition_id()))
    shard_counts_df = materialize(chunks_df.groupBy("length", shard_col).count())

    plan = plan_sequences(_compute_length_histogram(shard_counts_df, max_length))
    slots_df = create_local_df(spark, _generate_slots(plan), _SLOT_SCHEMA).select(
        struct("*").alias(slot_col)
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy(shard_col))
    rank_offsets_df = shard_counts_df.select(
        "length", shard_col, (running_count - col("count")).alias(rank_col)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", shard_col).orderBy("doc_id", "piece")
    )
    ranked_df = chunks_df.join(rank_offsets_df, ["length", shard_col]).withColumn(
        rank_col, col(rank_col) + local_rank - 1
    )

    slot, length = col(slot_col), col("length")
    index_in_slot = col(rank_col) - slot["first_rank"]
    join_condition = (
        (length == slot["length"])
        & (index_in_slot >= 0)
        & (col(rank_col) < slot["end_rank"])
    )
    position_cols = {
        "sequence_id": slot["first_sequence"]
        + call_function("div", index_in_slot, slot["each"]),
        "offset": slot["offset"] + index_in_slot % slot["each"] * length,
    }
    base_schema = chunks_df.drop(shard_col, *position_cols).schema
    packed_df = ranked_df.join(broadcast(slots_df), join_condition).withColumns(
        position_cols
    )
    return packed_df.to(base_schema.add("sequence_id", "long").add("offset", "long"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `sequence_id`, concatenated `ids` and chunk `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (sequence, piece) -> concat(sequence, piece))"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return grouped_df.selectExpr(
        "sequence_id", f"{concat_ids_expr} AS ids", "parts.offset AS offsets"
    )


def _compute_length_histogram(
    shard_counts_df: DataFrame, max_length: int
) -> np.ndarray:
    valid_length = expr(f"if(length BETWEEN 1 AND {max_length}, length, 0) AS length")
    counts = np.zeros(max_length + 1, np.int64)
    for length, count in shard_counts_df.groupBy(valid_length).sum("count").collect():
        counts[length] = count
    if counts[0]:
        raise UnusableInputError(
            f"{counts[0]} pieces do not have 1 to {max_length} tokens"
        )
    return counts


def _generate_slots(plan: dict[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position of each chunk length in each configuration."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
