"""Tests that sequence packing places every token exactly once in near-minimal sequence counts."""

import math
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from matchsieve.errors import UnusableInputError
from matchsieve.llm.configurations import (
    best_fit_decreasing,
    compute_knapsack_values,
    plan_sequences,
    solve_lp_relaxation,
)
from matchsieve.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from matchsieve.llm.streaming_bpe import ID_TYPE
from tests.llm.brute_force import assert_contiguous_packing
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose


def get_packed_lengths(plan, capacity):
    assert all(sum(configuration) <= capacity for configuration in plan)
    length_counts = np.zeros(capacity + 1)
    for configuration, n_sequences in plan.items():
        np.add.at(length_counts, list(configuration), n_sequences)
    return length_counts


def test_knapsack_values_match_brute_force():
    prices = np.zeros(21)
    prices[[3, 7, 8]] = 0.1, 0.36, 0.39
    for capacity, value in enumerate(compute_knapsack_values(prices)):
        feasible_counts = (
            n for n in product(range(7), repeat=3) if np.dot(n, [3, 7, 8]) <= capacity
        )
        assert value == pytest.approx(
            max(np.dot(n, prices[[3, 7, 8]]) for n in feasible_counts)
        )


def test_lp_plan_finds_optimum_on_best_fit_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    plan = plan_sequences(counts)
    assert (get_packed_lengths(plan, 100) == counts).all()
    assert sum(best_fit_decreasing(counts, {}).values()) == 11 * 10**9
    assert sum(plan.values()) == pytest.approx(9 * 10**9, rel=0.001)


def test_lp_relaxation_covers_histogram_with_minimal_padding():
    counts = np.bincount(
        np.random.default_rng(0).integers(55, 120, 50_000), minlength=257
    )
    fractional_plan = solve_lp_relaxation(counts)
    assert get_packed_lengths(fractional_plan, 256) == pytest.approx(counts, rel=0.05)
    assert sum(fractional_plan.values()) == pytest.approx(
        counts @ np.arange(257) / 256, rel=0.015
    )


@pytest.mark.parametrize("pieces", [0, 1, 40, 5000])
def test_plan_matches_histogram_and_is_near_optimal(pieces):
    lengths = (
        np.random.default_rng(pieces).lognormal(3.5, 1, pieces).astype(int) % 128 + 1
    )
    counts = np.bincount(lengths, minlength=129)
    plan = plan_sequences(counts)
    assert (get_packed_lengths(plan, 128) == counts).all()
    assert sum(plan.values()) <= math.ceil(1.002 * lengths.sum() / 128) + 1


def test_documents_round_trip_through_packed_sequences(spark, byte_bpe):
    vocabulary, tokenizer = byte_bpe
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (62, 63, 64, 127, 128)),
        prose(1, 3000),
    ]
    packed_df = pack_pieces(
        chunk_documents(make_documents_df(spark, texts), vocabulary, 0, 64), 64
    )
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    assert_contiguous_packing(pieces, 64)
    assert sorted(sequences) == list(range(len(sequences)))
    for text, (_, doc_pieces) in zip(
        texts, groupby(pieces, lambda piece: piece.doc_id), strict=True
    ):
        token_ids = []
        for index, piece in enumerate(doc_pieces):
            assert (piece.piece, piece.start) == (index, len(token_ids))
            assert piece.length == 64 or index == 0
            sequence = np.frombuffer(sequences[piece.sequence_id], ID_TYPE)
            token_ids += sequence[piece.offset : piece.offset + piece.length].tolist()
        assert token_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_handles_duplicate_keys_null_ids_and_skewed_lengths(spark):
    pieces_df = spark.range(3000).selectExpr(
        "nullif(id % 7, 0) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 5, id % 16 + 1) AS length",
        "'old' AS offset",
        "id AS _shard0",
        "-id AS count",
    )
    packed_rows = pack_pieces(pieces_df, 16).collect()
    assert_contiguous_packing(packed_rows, 16)
    assert Counter((row["_shard0"], row["count"]) for row in packed_rows) == {
        (row_id, -row_id): 1 for row_id in range(3000)
    }


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(UnusableInputError, match="1 to 16 tokens"):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "17 AS length"), 16
        )
