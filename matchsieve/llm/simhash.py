"""Near-duplicate detection using SimHash fingerprints within a small Hamming distance.

Only ids and fingerprints are shuffled, not texts, and identical fingerprints are searched once.
Connectivity is exact, although most edges within a group are never materialized.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from matchsieve.llm.batches import chunk_by_size, expand_ranges, with_arrow_columns
from matchsieve.llm.columns import whole_text
from matchsieve.llm.components import with_component_ids
from matchsieve.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SearchPlan,
    to_bit_matrix,
    plan_search,
)
from matchsieve.llm.words import extend_hashes, iter_word_blocks
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    aggregate_exprs,
    unique_column_name,
)
from matchsieve.operators.joins import broadcast_if_small

HASH_SEED = 42

_CANDIDATE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria and search tuning parameters."""

    shingle_words: int = 3
    max_distance: int = 3
    # Number of bit partitions; defaults to the cheapest choice for the corpus size.
    partition_count: int | None = None
    # Buckets with more entries or probes than this are split into tiles of about this size.
    tile_rows: int = 512


def with_simhash(
    documents: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add `simhash`, in which a bit is set if it is set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null and wordless texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        bits = [_majority_bits(data, shingle_words) for data in encoded]
        return [np.packbits(bits, bitorder="little").view("<i8")]

    return with_arrow_columns(
        documents, "simhash long", compute_fingerprints, [whole_text(text)]
    )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `simhash` and `component_id` for every row.

    `component_id` is the smallest id in the row's connected component, where edges join
    fingerprints within `max_distance` bits. Wordless texts are linked like any other. Null ids are
    never used as a `component_id`.
    """
    fingerprints, edges = _compute_fingerprints_and_edges(documents, settings)
    return with_component_ids(fingerprints, "simhash", edges, "component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by the smallest text hash. Exact duplicate rows are reduced to one.
    """
    fingerprints, edges = _compute_fingerprints_and_edges(documents, settings)
    ranked = with_exprs(
        fingerprints, rank="struct(doc_id IS NULL AS is_unnamed, doc_id, text_hash)"
    )
    components = with_component_ids(
        ranked, "simhash", edges, "first_rank", row_id="rank"
    )
    by_key = components.groupBy("doc_id", "text_hash")
    key_stats = aggregate_exprs(
        by_key, copies="count(*)", stays="max(rank <=> first_rank)"
    )
    key_col = unique_column_name(documents, "key")
    duplicates = key_stats.filter("copies > 1 OR NOT stays")
    duplicates = materialize(
        duplicates.select(struct("doc_id", "text_hash").alias(key_col), "stays")
    )

    keyed = documents.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    result = keyed.join(
        broadcast_if_small(duplicates.select(key_col)), key_col, "left_anti"
    )
    repeated_keys = duplicates.filter("stays").select(key_col)
    if not repeated_keys.isEmpty():
        deduplicated = keyed.join(
            broadcast_if_small(repeated_keys), key_col, "left_semi"
        ).dropDuplicates([key_col])
        result = result.union(deduplicated)
    return result.drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges from `node` to a smaller `parent`, with the same components as all close pairs.

    `fingerprints` must be checkpointed and distinct. Each is indexed in one bucket per partition
    and probes the buckets within its thresholds. Candidates are verified locally within each tile.
    """
    plan = plan_search(fingerprints, settings.max_distance, settings.partition_count)
    schema = "bucket long, simhash long, is_probe boolean"
    bucketed = materialize(
        fingerprints.mapInArrow(
            lambda batches: _emit_entries_and_probes(batches, plan), schema
        )
    )
    tiles = _tile_skewed_buckets(bucketed, settings.tile_rows).repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        lambda batches: _verify_candidates(batches, plan.distance),
        "node long, parent long",
    )


def _compute_fingerprints_and_edges(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    hashed = with_simhash(documents.select("doc_id", "text"), settings.shingle_words)
    fingerprints = materialize(
        hashed.select("doc_id", xxhash64("text").alias("text_hash"), "simhash")
    )
    return fingerprints, find_near_duplicate_edges(
        materialize(fingerprints.select("simhash").distinct()), settings
    )


def _majority_bits(data: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_blocks(data.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += to_bit_matrix(hashes).sum(
            axis=0, dtype=np.min_scalar_type(len(hashes))
        )
        n_shingles += len(hashes)
    return 2 * bit_counts > n_shingles


def _iter_shingle_blocks(data: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in blocks, carrying trailing words over to the next block."""
    carryover, is_short = [], True
    for block in iter_word_blocks(data):
        words = carryover + block
        n_shingles = max(len(words) - shingle_words + 1, 0)
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
        carryover = words[n_shingles:]
        is_short = is_short and not n_shingles
    if is_short and carryover:
        yield [b" ".join(carryover)]


def _emit_entries_and_probes(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        partition_index: int, values: np.ndarray, n_flips: int, is_probe: bool
    ) -> pa.RecordBatch:
        partition = plan.partitions[partition_index]
        keys = (values & partition.mask)[:, None] ^ partition.flips(n_flips)
        buckets = extend_hashes(keys.ravel(), np.uint64(partition_index)).view(np.int64)
        simhashes = np.repeat(values, keys.shape[1]).view(np.int64)
        probe_flags = np.full(len(buckets), is_probe)
        return pa.record_batch(
            {"bucket": buckets, "simhash": simhashes, "is_probe": probe_flags}
        )

    for batch in batches:
        fingerprints = batch[0].to_numpy().view(np.uint64)
        for partition_index, thresholds in enumerate(plan.thresholds(fingerprints).T):
            yield build_batch(partition_index, fingerprints, 0, is_probe=False)
            for n_flips in range(thresholds.max(initial=-1) + 1):
                yield build_batch(
                    partition_index,
                    fingerprints[thresholds >= n_flips],
                    n_flips,
                    is_probe=True,
                )


def _tile_skewed_buckets(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets into tiles, one for each pair of a probe block and an entry block."""
    block_counts = aggregate_exprs(
        bucketed.groupBy("bucket"),
        probe_blocks=f"count_if(is_probe) div {tile_rows} + 1",
        entry_blocks=f"count_if(NOT is_probe) div {tile_rows} + 1",
    )
    skewed_buckets = materialize(block_counts.filter("probe_blocks * entry_blocks > 1"))
    replicated = with_exprs(
        bucketed.join(broadcast_if_small(skewed_buckets), "bucket", "left"),
        own="pmod(xxhash64(simhash), coalesce(if(is_probe, probe_blocks, entry_blocks), 1))",
        other="explode(sequence(0, coalesce(if(is_probe, entry_blocks, probe_blocks), 1) - 1))",
    )
    tile_expr = "if(is_probe, xxhash64(bucket, own, other), xxhash64(bucket, other, own)) AS tile"
    return replicated.selectExpr(tile_expr, "simhash", "is_probe")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles, values, is_probe in _rebatch_by_tile(batches):
        entries = values[~is_probe]
        probes = values[is_probe]
        offsets = np.searchsorted(tiles[~is_probe], tiles[is_probe])
        counts = (
            np.searchsorted(tiles[~is_probe], tiles[is_probe], side="right") - offsets
        )
        for start, end in chunk_by_size(counts, _CANDIDATE_BATCH_SIZE):
            probe_indices, entry_indices = expand_ranges(
                offsets[start:end], counts[start:end]
            )
            left = probes[start:end][probe_indices]
            right = entries[entry_indices]
            is_match = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield _pairs_to_star_edges(left[is_match], right[is_match])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the columns of sorted batches, rebatched so that no tile spans two batches."""
    buffered = [np.empty(0, dtype) for dtype in (np.int64, np.int64, bool)]
    for batch in batches:
        incoming = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        columns = list(map(np.append, buffered, incoming))
        last_tile_start = np.searchsorted(columns[0], columns[0][-1])
        yield [column[:last_tile_start] for column in columns]
        buffered = [column[last_tile_start:] for column in columns]
    yield buffered


def _pairs_to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to one edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
