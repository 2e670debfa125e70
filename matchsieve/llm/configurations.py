"""Plan sequence packing from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program minimises
the total, possibly fractional, number of configuration copies that cover the histogram (Gilmore
and Gomory, 1961). Time, memory and plan size depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]

_PRICING_TOLERANCES = np.geomspace(0.05, 0.001, 12)
_UPDATES_PER_STEP = 150
_PRICE_STEP = 0.1
# A new configuration initially covers _ENTRY_SHARE of its scarcest length. It is pruned once it
# covers less than _NEGLIGIBLE_SHARE of each of its lengths.
_ENTRY_SHARE, _NEGLIGIBLE_SHARE = 0.1, 0.002
# Column generation stops early once the solution wastes less than this fraction of its capacity.
_WASTE_TOLERANCE = 1e-4
_ROUNDING_PASSES = 4
_ACCEPTABLE_LOSS = 2
_EPSILON = 1e-30


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration to pack `counts[n]` pieces of length `n`.

    The capacity is the last index of `counts`. The fractional solution is rounded down, to nearest
    and up, and the remaining pieces are packed by best-fit decreasing. While the rounding gap is
    too large, the nearest rounding is fixed and the LP is solved again for the remainder. Returns
    the plan with the fewest sequences, which is never worse than the initial best-fit plan.
    """
    fixed_plan, remaining, plans = Counter(), counts, []
    for _ in range(_ROUNDING_PASSES):
        lp_solution = solve_lp_relaxation(remaining)
        down, nearest, up = (
            _round_solution(lp_solution, remaining, bias) for bias in (0.0, 0.5, 0.9)
        )
        plans += [
            best_fit_decreasing(residual, fixed_plan + rounded)
            for rounded, residual in (down, nearest, up)
        ]
        if (
            min(map(Counter.total, plans))
            < fixed_plan.total() + sum(lp_solution.values()) + _ACCEPTABLE_LOSS
        ):
            break
        fixed_plan, remaining = fixed_plan + nearest[0], nearest[1]
    return min([*plans, best_fit_decreasing(counts, {})], key=Counter.total)


def solve_lp_relaxation(counts: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation using multiplicative weights and column generation.

    Each length has a dual price, which is scaled according to its ratio of demand to coverage.
    Each configuration's copies are scaled by its value at these prices, relative to a cost of 1.
    The solution is initialised with a best-fit plan.
    """
    capacity = len(counts) - 1
    prices = np.arange(len(counts)) / capacity * (counts > 0)
    solution: dict[Configuration, float] = dict(best_fit_decreasing(counts, {}))
    rng = np.random.default_rng(0)
    for tolerance in _PRICING_TOLERANCES if solution else ():
        for configuration in generate_candidate_configurations(
            prices, counts, tolerance, rng
        ):
            max_copies = min(
                counts[length] / n for length, n in Counter(configuration).items()
            )
            solution.setdefault(configuration, _ENTRY_SHARE * max_copies)
        solution, prices = _update_weights(solution, prices, counts)
        used_capacity = sum(
            copies * sum(configuration) for configuration, copies in solution.items()
        )
        if used_capacity >= (1 - _WASTE_TOLERANCE) * capacity * sum(solution.values()):
            break
    return solution


def compute_knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack table: the maximum total price for each capacity."""
    values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        values[capacity] = (prices[1 : capacity + 1] + values[capacity - 1 :: -1]).max()
    return values


def generate_candidate_configurations(
    prices: np.ndarray, counts: np.ndarray, tolerance: float, rng: np.random.Generator
) -> Iterator[Configuration]:
    """For each length in the histogram, yield a near-optimal configuration that contains it.

    All candidates share one knapsack table. Exact backtracking would make them compete for the
    same few pieces, so choices within about `tolerance` are randomised with Gumbel noise.
    """
    values = compute_knapsack_values(prices)
    lengths = np.flatnonzero(counts)
    base_scores = prices[lengths] + tolerance * np.log(
        counts[lengths] * lengths.astype(float) ** 2
    )
    noise_pool = tolerance * rng.gumbel(size=2 * len(lengths))
    for length in lengths.tolist():
        selected = Counter([length])
        free_space = len(prices) - 1 - length
        while num_feasible := int(np.searchsorted(lengths, free_space, side="right")):
            noise = noise_pool[rng.integers(len(lengths)) :][:num_feasible]
            scores = (
                base_scores[:num_feasible]
                + values[free_space - lengths[:num_feasible]]
                + noise
            )
            best_length = int(lengths[scores.argmax()])
            # Reselecting a length doubles its count, so short pieces fill the space in a few steps.
            num_pieces = min(max(selected[best_length], 1), free_space // best_length)
            selected[best_length] = min(
                selected[best_length] + num_pieces, int(counts[best_length])
            )
            free_space -= num_pieces * best_length
        yield tuple(sorted(selected.elements(), reverse=True))


def best_fit_decreasing(
    counts: np.ndarray, initial_plan: dict[Configuration, int]
) -> Counter[Configuration]:
    """Add pieces to `initial_plan`, longest first, each where it leaves the least free space."""
    capacity = len(counts) - 1
    bins = sorted(
        (capacity - sum(contents), contents, copies)
        for contents, copies in initial_plan.items()
    )
    bins.append((capacity, (), int(counts.sum())))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, contents, copies = bins.pop(bisect_left(bins, (length,)))
            pieces_per_bin = min(free_space // length, remaining)
            bins_used = min(copies, remaining // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    contents + (length,) * pieces_per_bin,
                    bins_used,
                ),
            )
            if bins_used < copies:
                insort(bins, (free_space, contents, copies - bins_used))
            remaining -= bins_used * pieces_per_bin

    plan: Counter[Configuration] = Counter()
    for _, contents, copies in bins:
        plan[tuple(sorted(contents, reverse=True))] += copies
    del plan[()]
    return plan


def _update_weights(
    solution: dict[Configuration, float], prices: np.ndarray, counts: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    histograms = list(map(Counter, solution))
    config_ids = np.repeat(np.arange(len(histograms)), list(map(len, histograms)))
    lengths = np.fromiter(chain.from_iterable(histograms), np.int64)
    piece_counts = np.fromiter(
        chain.from_iterable(histogram.values() for histogram in histograms), float
    )
    copies = np.fromiter(solution.values(), float)
    for _ in range(_UPDATES_PER_STEP):
        coverage = (
            np.bincount(lengths, piece_counts * copies[config_ids], len(counts))
            + _EPSILON
        )
        demand_ratio = counts / coverage
        prices = prices * np.clip(demand_ratio, 0.5, 2.0) ** _PRICE_STEP
        # Look one full price step ahead so that copies and prices converge instead of oscillating.
        copies = (
            copies
            * np.bincount(config_ids, piece_counts * (prices * demand_ratio)[lengths])
            + _EPSILON
        )

    coverage = np.bincount(lengths, piece_counts * copies[config_ids], len(counts))
    keep_mask = np.bincount(
        config_ids,
        piece_counts * copies[config_ids] >= _NEGLIGIBLE_SHARE * coverage[lengths],
    )
    entries = zip(solution, copies.tolist(), keep_mask, strict=True)
    return {
        configuration: weight for configuration, weight, keep in entries if keep
    }, prices


def _round_solution(
    lp_solution: dict[Configuration, float], counts: np.ndarray, bias: float
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round to integer copies, capped by available pieces; return the plan and remaining counts."""
    remaining, plan = counts.tolist(), Counter()
    for configuration, weight in sorted(
        lp_solution.items(), key=lambda entry: -entry[1]
    ):
        required = Counter(configuration)
        copies = min(
            int(weight + bias),
            *(remaining[length] // n for length, n in required.items()),
        )
        if copies:
            plan[configuration] = copies
            for length, n in required.items():
                remaining[length] -= n * copies
    return plan, np.array(remaining)
