"""Check SimHash fingerprints, pigeonhole search and connected components against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from matchsieve.llm.components import find_component_roots
from matchsieve.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    plan_search,
)
from matchsieve.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_simhash,
)
from matchsieve.operators.frames import create_local_df
from tests.llm.brute_force import find_connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    inject_words,
)

UINT64_MASK = 2**64 - 1


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near_duplicate(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count() <= 3


def make_clustered_fingerprints():
    """Generate random walks of 1-5 bit flips per step, plus a cluster varying only in low bits."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {rng.getrandbits(20) for _ in range(700)}
    return sorted(fingerprint - 2**63 for fingerprint in fingerprints)


def make_fingerprint_df(spark, fingerprints):
    return create_local_df(spark, zip(fingerprints), "simhash long").coalesce(2)


def test_near_duplicate_groups_match_brute_force(spark, tiny_slices):
    near_duplicates = [
        inject_words(prose(n % 3, 400), ["changed"] * (n % 4), n) for n in range(45)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\twords",
        "a b " * 33_000 + "c",
    ]
    expected = list(map(plain_simhash, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if is_near_duplicate(expected[a], expected[b])
    ]

    rows = sorted(find_near_duplicate_groups(make_documents_df(spark, texts)).collect())
    assert [row.simhash & UINT64_MASK for row in rows] == expected
    assert {row.doc_id: row.component_id for row in rows} == find_connected_components(
        doc_ids, edges
    )
    assert len({row.component_id for row in rows}) < len(set(expected))


def test_shingles_span_block_boundaries_in_long_texts(spark):
    gap, long_word = " " * 140_000, "W" * 70_000
    texts = [gap, *(gap.join("abcde"[:size]) for size in range(1, 6)), f"{gap}a{gap}"]
    texts += [
        " ".join(f"{long_word}{n}" for n in range(5)),
        "a " * 70_000,
        prose(1, 25_000),
    ]
    actual = collect_by_doc_id(with_simhash(make_documents_df(spark, texts)), "simhash")
    assert [fingerprint & UINT64_MASK for fingerprint in actual] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("partitions, tile_rows", [(4, 512), (4, 5), (3, 16), (2, 16)])
def test_search_preserves_connectivity_across_partition_counts_and_tile_sizes(
    spark, partitions, tile_rows
):
    fingerprints = make_clustered_fingerprints()
    settings = SimHashSettings(partition_count=partitions, tile_rows=tile_rows)
    edges = find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), settings
    ).collect()
    near_duplicate_pairs = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_duplicate_pairs
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    edges = find_near_duplicate_edges(
        make_fingerprint_df(spark, range(2048)), SimHashSettings()
    ).collect()
    assert set(find_connected_components(range(2048), edges).values()) == {0}
    assert len(edges) < 2048 * (11 + 55 + 165) / 2 / 5


def test_search_plan_skips_skewed_bit_partitions(spark):
    fingerprints = make_clustered_fingerprints()
    plan = plan_search(make_fingerprint_df(spark, fingerprints), distance=3)
    thresholds = plan.thresholds(np.array(fingerprints).view(np.uint64))
    assert (thresholds.sum(axis=1) == 3 - len(plan.partitions) + 1).all()
    assert (thresholds[-1] == 0).all()

    skewed_fingerprints = [n * 0x9E3779B1 % 2**32 for n in range(6000)]
    plan = plan_search(make_fingerprint_df(spark, skewed_fingerprints), distance=3)
    assert sorted(plan.thresholds(np.array(skewed_fingerprints, np.uint64))[0]) == [
        -1,
        -1,
        1,
        1,
    ]


def test_allocated_thresholds_minimize_cost():
    random_costs = np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2)
    costs = [np.insert(cost, 0, 0, axis=1) for cost in random_costs]
    candidates = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 4 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs, distance=4)):
        total_costs = {
            c: sum(cost[row, t + 1] for cost, t in zip(costs, c)) for c in candidates
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bit_labels = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(bit_labels[:, None] == bit_labels, -0.6, 0.05), 4
    )
    assert sorted(sorted(group) for group in groups) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(10**power, 3) for power in (5, 8, 10)] == [4, 3, 2]


def test_finds_component_roots_in_chain_and_star_graphs(spark, tiny_slices):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7000, 6000),
    ] * 2
    edges_df = create_local_df(
        spark, ((max(edge), min(edge)) for edge in edges), "node long, parent long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = sorted(map(tuple, find_component_roots(edges_df).collect()))
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group(spark, no_broadcasts):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, ""), (5, text_d)]
    documents_df = create_local_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 AS simhash"
    )
    actual = sorted(map(tuple, drop_near_duplicates(documents_df).collect()), key=str)
    expected = [(3, text_a.upper()), (3, text_b), (None, text_c), (8, ""), (5, text_d)]
    assert actual == sorted(((*row, 1) for row in expected), key=str)


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, tiny_slices
):
    text_a, text_b = prose(0), prose(1)
    rows = [(3, text_a), (3, text_a.upper()), (3, f" {text_a}"), (4, text_a)]
    rows += [(None, text_b), (None, text_b.upper()), (7, None), (7, ""), (7, " ")]

    def deduplicate(input_rows):
        documents_df = create_local_df(
            spark, input_rows, "doc_id long, text string"
        ).coalesce(2)
        return sorted(map(tuple, drop_near_duplicates(documents_df).collect()), key=str)

    actual = deduplicate(rows)
    assert [doc_id for doc_id, _ in actual] == [3, 7, None]
    assert actual == deduplicate(rows[::-1])
