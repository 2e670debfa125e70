"""Query planning for exact Hamming-distance search over 64-bit fingerprints.

Uses the general pigeonhole principle (Qin et al., "GPH: Similarity Search in Hamming Space", 2018):
split the bits into `m` partitions and assign each a threshold of at least -1. If the thresholds sum
to `distance - m + 1`, any fingerprint within `distance` is within the threshold of some partition.
Bit grouping and threshold allocation affect only the search cost, never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FINGERPRINT_BITS = 64

# Approximate cost of one probe (a shuffled row), measured in candidate comparisons.
PROBE_COST = 100
# Maximum width of a partition slice in bits, which bounds the histogram size.
_SLICE_BITS = 16


@dataclass(frozen=True)
class BitPartition:
    """A group of bits split into slices, each with a histogram over all `total` fingerprints."""

    slices: list[np.ndarray]
    histograms: list[np.ndarray]
    total: int

    @property
    def bits(self) -> list[int]:
        """The bit positions in this partition."""
        return np.concatenate(self.slices).tolist()

    @property
    def mask(self) -> np.uint64:
        """The bitmask that selects this partition's bits."""
        return np.uint64(sum(1 << bit for bit in self.bits))

    def flips(self, num_flips: int) -> np.ndarray:
        """Return all bitmasks with exactly `num_flips` of this partition's bits set."""
        return _generate_bit_masks(self.bits, num_flips)

    def costs(self, fingerprints: np.ndarray, max_threshold: int) -> np.ndarray:
        """Estimate each fingerprint's candidate and probe cost at thresholds -1 to `max_threshold`.

        Counts are exact within a slice, and slices are assumed to be independent.
        """
        distance_probs = np.eye(1, max_threshold + 1)
        for bits, histogram in zip(self.slices, self.histograms, strict=True):
            values = _extract_slice_values(to_bit_matrix(fingerprints), bits)
            convolved = np.zeros((len(values), max_threshold + 1))
            for num_flips in range(max_threshold + 1):
                flip_masks = _generate_bit_masks(range(len(bits)), num_flips).astype(
                    np.int64
                )
                slice_prob = (
                    histogram[values[:, None] ^ flip_masks].sum(axis=1) / self.total
                )
                convolved[:, num_flips:] += (
                    slice_prob[:, None]
                    * distance_probs[:, : max_threshold + 1 - num_flips]
                )
            distance_probs = convolved
        probe_counts = [
            math.comb(len(self.bits), num_flips)
            for num_flips in range(max_threshold + 1)
        ]
        costs = np.cumsum(
            self.total * distance_probs + PROBE_COST * np.array(probe_counts), axis=1
        )
        return np.insert(costs, 0, 0, axis=1)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions used to find fingerprints within Hamming distance `distance`."""

    partitions: list[BitPartition]
    distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for each fingerprint, so it avoids its hot buckets."""
        max_threshold = min(self.distance // len(self.partitions) + 1, self.distance)
        costs = [
            partition.costs(fingerprints, max_threshold)
            for partition in self.partitions
        ]
        return allocate_thresholds(costs, self.distance)


def plan_search(
    fingerprints: DataFrame, distance: int, partition_count: int | None = None
) -> SearchPlan:
    """Partition the bits and build their value histograms over all `fingerprints`.

    The input must be deduplicated and checkpointed. `partition_count` defaults to the value with
    the lowest estimated cost for the number of fingerprints.
    """
    total = max(fingerprints.count(), 1)
    cooccurrence = _aggregate_bit_counts(
        fingerprints,
        lambda bits: (bits.T @ bits).ravel(),
        FINGERPRINT_BITS * FINGERPRINT_BITS,
    )
    correlation = _correlation_matrix(
        cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / total
    )
    groups = group_correlated_bits(
        correlation, partition_count or choose_partition_count(total, distance)
    )
    sliced_groups = [
        np.array_split(group, math.ceil(len(group) / _SLICE_BITS)) for group in groups
    ]
    slices = [bits for group in sliced_groups for bits in group]
    num_bins = 2**_SLICE_BITS

    def count_slice_values(bit_matrix: np.ndarray) -> np.ndarray:
        slice_values = (_extract_slice_values(bit_matrix, bits) for bits in slices)
        return np.concatenate(
            [np.bincount(values, minlength=num_bins) for values in slice_values]
        )

    bin_counts = _aggregate_bit_counts(
        fingerprints, count_slice_values, len(slices) * num_bins
    )
    histograms = iter(bin_counts.reshape(-1, num_bins))
    partitions = [
        BitPartition(group, [next(histograms) for _ in group], total)
        for group in sliced_groups
    ]
    return SearchPlan(partitions, distance)


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated search cost.

    Small inputs favor many narrow partitions; large inputs favor wide ones with more probes.
    """

    def estimate_cost(partition_count: int) -> float:
        width = FINGERPRINT_BITS // partition_count
        allocations = np.array_split(np.arange(distance + 1), partition_count)
        num_probes = sum(
            math.comb(width, num_flips)
            for allocation in allocations
            for num_flips in range(len(allocation))
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Split the bits into `num_groups` balanced groups, greedily adding the most correlated bit."""
    affinity = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(np.arange(FINGERPRINT_BITS), num_groups)):
        group: list[int] = []
        while len(group) < size:
            scores = affinity[np.ix_(unassigned, group or unassigned)]
            group.append(
                unassigned.pop(
                    int((scores.sum(axis=1) if group else scores.max(axis=1)).argmax())
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Find the thresholds that minimize each row's total cost, using dynamic programming.

    `costs[partition][row, n]` is the cost of threshold `n - 1`, which uses `n` units of the
    `distance + 1` budget that must be distributed across the partitions.
    """
    rows = np.arange(len(costs[0]))
    budget = distance + 1
    min_cost = np.full((len(rows), budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        candidate_costs = np.full((cost.shape[1], *min_cost.shape), np.inf)
        for units in range(cost.shape[1]):
            candidate_costs[units, :, units:] = (
                min_cost[:, : budget + 1 - units] + cost[:, units, None]
            )
        min_cost = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))

    remaining = np.full(len(rows), budget)
    thresholds = []
    for choice in reversed(choices):
        thresholds.append(choice[rows, remaining] - 1)
        remaining -= choice[rows, remaining]
    return np.column_stack(thresholds[::-1])


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn, num_bins: int
) -> np.ndarray:
    """Sum the results of `count_fn`, which maps a bit matrix to `num_bins` counts, over all batches."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_bins, np.int64)
        for batch in batches:
            totals += count_fn(to_bit_matrix(batch[0].to_numpy()).astype(float)).astype(
                np.int64
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts_df = fingerprints.mapInArrow(
        count_partition, "cell long, count long"
    )
    counts_table = partial_counts_df.groupBy("cell").sum("count").toArrow()
    totals = np.zeros(num_bins, np.float32)
    totals[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return totals


def _correlation_matrix(joint_probs: np.ndarray) -> np.ndarray:
    means = np.diag(joint_probs)
    std_devs = np.sqrt(means * (1 - means)) + 1e-9
    return (joint_probs - np.outer(means, means)) / np.outer(std_devs, std_devs)


def _extract_slice_values(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bit_matrix[:, bits] @ 2.0 ** np.arange(len(bits))).astype(np.int64)


def _generate_bit_masks(bits, num_set_bits: int) -> np.ndarray:
    subsets = combinations(bits, num_set_bits)
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
