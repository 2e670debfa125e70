"""Check spot signatures, pruned Jaccard similarity and clustering against brute force."""

import re
import string
from itertools import combinations

import pytest

from matchsieve.llm import spot_matching
from matchsieve.llm.spot_signatures import (
    SpotSignatureSettings,
    jaccard_similarity,
    with_spot_signatures,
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


def plain_signatures(text, settings=SpotSignatureSettings()):
    words = re.findall(
        f"[^{re.escape(string.punctuation + string.whitespace)}]+", text or ""
    )
    words = [word.lower() for word in words]
    signatures = set()
    last_anchor = 0
    has_anchor = bool(set(words) & set(settings.anchors))
    for position, word in enumerate(words):
        last_anchor = position if word in settings.anchors else last_anchor
        if (
            word in settings.anchors
            or not has_anchor
            or position - last_anchor > settings.longest_gap
        ):
            content_words = [
                token
                for token in words[position + 1 :]
                if token not in settings.anchors
            ]
            chain = content_words[settings.spot_distance - 1 :: settings.spot_distance]
            signatures.add((word, *chain[: settings.chain_length]))
    return signatures


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def make_varied_texts():
    edited_texts = [
        inject_words(prose(n % 4), [f"new{n}"] * (n % 9), n) for n in range(60)
    ]
    prefixes = [prose(7, n_words) for n_words in range(20, 140, 9)]
    anchorless_text = " ".join(f"word{n}" for n in range(40))
    return [
        *edited_texts,
        *prefixes,
        *EDGE_CASE_TEXTS,
        anchorless_text,
        f"the {anchorless_text}",
        "the of the",
    ]


@pytest.mark.parametrize(
    "settings", [SpotSignatureSettings(), SpotSignatureSettings(("the", "of"), 3, 2)]
)
def test_signature_sets_match_brute_force(spark, settings):
    texts = make_varied_texts()
    spots = collect_by_doc_id(
        with_spot_signatures(make_documents_df(spark, texts), settings), "spots"
    )
    actual_and_expected = [
        (spot, plain_signatures(text, settings)) for spot, text in zip(spots, texts)
    ]
    for (left, expected_left), (right, expected_right) in combinations(
        actual_and_expected, 2
    ):
        assert left.signatures == sorted(left.signatures)
        assert len(left.signatures) == len(expected_left)
        assert len({*left.signatures} & {*right.signatures}) == len(
            expected_left & expected_right
        )
        assert (left.digest == right.digest) == (expected_left == expected_right)


def test_digest_ignores_boilerplate_case_and_punctuation_but_not_appended_words(spark):
    article = f"The {prose(1, 30_000)} end of story told"
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}!\nImprint",
        f"{article} and more",
    ]
    original, with_boilerplate, extended = collect_by_doc_id(
        with_spot_signatures(make_documents_df(spark, texts)), "spots.digest"
    )
    assert original == with_boilerplate != extended


@pytest.mark.parametrize("threshold", [0.02, 0.5, 0.8, 1.0])
def test_pruning_drops_only_pairs_below_the_threshold(spark, threshold):
    ranges = [list(range(start, end)) for start in range(6) for end in range(start, 21)]
    pairs = [(left, right) for left in ranges for right in ranges]
    pairs_df = create_local_df(
        spark, pairs, "a array<long>, b array<long>"
    ).repartition(2)
    for left, right, actual in pairs_df.selectExpr(
        "*", jaccard_similarity("a", "b", threshold)
    ).collect():
        exact_similarity = jaccard(set(left), set(right))
        assert actual == (exact_similarity if exact_similarity >= threshold else 0)


@pytest.mark.parametrize("leader_passes", [0, 2])
def test_clusters_match_brute_force(spark, monkeypatch, leader_passes):
    monkeypatch.setattr(spot_matching, "_LEADER_PASSES", leader_passes)
    monkeypatch.setattr(spot_matching, "_BLOCK_MEMBERS", 3)
    texts = make_varied_texts()
    signature_sets = list(map(plain_signatures, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if jaccard(signature_sets[a], signature_sets[b]) >= 0.8
    ]
    expected = find_connected_components(doc_ids, edges)

    documents_df = make_documents_df(spark, texts)
    clusters_df = spot_matching.find_near_duplicate_clusters(
        documents_df.union(documents_df)
    ).select("doc_id", "class_id")
    assert sorted(map(tuple, clusters_df.collect())) == sorted([*expected.items()] * 2)
    assert len(set(expected.values())) < len(set(map(frozenset, signature_sets)))
