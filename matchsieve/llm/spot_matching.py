"""Cluster near-duplicate documents by their spot signatures.

The search is exact. Signature sets are partitioned by size and indexed under their rarest
signatures (prefix filtering), so only sets that share a posting list can match. Each posting list
is first compared against a single pivot, which resolves a group of near duplicates in linear time.
Only sets that are still in different clusters afterwards are compared pairwise.
"""

from pyspark.sql import DataFrame

from matchsieve.llm.components import find_component_roots, with_component_ids
from matchsieve.llm.spot_signatures import (
    ROUNDING_TOLERANCE,
    SpotSignatureSettings,
    jaccard_similarity,
    prefix_size,
    size_band,
    with_spot_signatures,
)
from matchsieve.operators.frames import with_exprs, materialize, aggregate_exprs
from matchsieve.operators.joins import salted_join
from matchsieve.operators.ordering import first_per_key

_POSTING_LIST_KEY = ["signature", "band"]
_POSTING_COLUMNS = [*_POSTING_LIST_KEY, "node", "size", "from_end"]
_LEADER_PASSES = 2
_BLOCK_MEMBERS = 512


def find_near_duplicate_clusters(
    documents: DataFrame,
    threshold: float = 0.8,
    settings: SpotSignatureSettings = SpotSignatureSettings(),
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `n_signatures` and `class_id` for every row.

    `class_id` is the smallest id in the row's connected component, where edges join texts with a
    Jaccard similarity of at least `threshold`. Null and wordless texts form one cluster. Null ids
    are never used as a `class_id`.
    """
    with_signatures = with_spot_signatures(documents.select("doc_id", "text"), settings)
    fingerprints = materialize(
        with_signatures.selectExpr(
            "doc_id", "unhex(spots.digest) node", "spots.signatures"
        )
    )
    signature_sets = materialize(
        first_per_key(fingerprints, ["node"], ["doc_id"]).drop("doc_id")
    )

    postings = materialize(_build_inverted_index(signature_sets, threshold))
    edges = signature_sets.selectExpr("node", "node AS parent").limit(0)
    for iteration in range(_LEADER_PASSES):
        unmerged = _with_pivots(postings, iteration).filter("class != leader_class")
        new_edges = _verify_pairs(
            unmerged.selectExpr("node", "leader AS other"), signature_sets, threshold
        )
        edges = find_component_roots(edges.union(new_edges)).toDF("node", "parent")
        with_roots = postings.drop("class").join(edges, "node", "left")
        postings = materialize(
            with_roots.selectExpr(*_POSTING_COLUMNS, "coalesce(parent, node) AS class")
        )
    edges = edges.union(
        _verify_pairs(
            _generate_candidate_pairs(postings, threshold), signature_sets, threshold
        )
    )

    with_sizes = fingerprints.selectExpr(
        "doc_id", "node", "size(signatures) AS n_signatures"
    )
    clusters = with_component_ids(with_sizes, "node", edges, "class_id")
    return clusters.selectExpr(
        "doc_id", "lower(hex(node)) fingerprint", "n_signatures", "class_id"
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set under its rarest signatures, in its own size band and the next one up.

    Signatures unique to one set sort first and need no posting list, so most sets are not indexed.
    """
    postings = signature_sets.selectExpr(
        "node", "size(signatures) size", "explode(signatures) AS signature"
    )
    shared_counts = postings.groupBy("signature").count().filter("count > 1")
    frequency_rank = (
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, signature)"
    )
    ranked = with_exprs(
        salted_join(postings, [shared_counts], ["signature"], ["node"]),
        from_end=frequency_rank,
    )
    prefixes = ranked.filter(f"size - from_end < {prefix_size('size', threshold)}")
    band = size_band("size", threshold)
    bands = f"explode(array({band}, {band} + 1)) AS band"
    return prefixes.selectExpr("*", bands).selectExpr(
        *_POSTING_COLUMNS, "node AS class"
    )


def _with_pivots(postings: DataFrame, seed: int) -> DataFrame:
    pivot_expr = f"min(struct(xxhash64({seed}, signature, node), node, class))"
    pivots = aggregate_exprs(
        postings.groupBy(_POSTING_LIST_KEY), drawn=pivot_expr, listed="count(*)"
    ).selectExpr(
        *_POSTING_LIST_KEY,
        "listed",
        "drawn.node AS leader",
        "drawn.class AS leader_class",
    )
    return salted_join(postings, [pivots], _POSTING_LIST_KEY, ["node"])


def _generate_candidate_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs in each posting list that are in different clusters and could still match.

    At least one side of such a pair is outside the pivot's cluster. A pair only needs to be found
    under its rarest shared signature, so the signatures from that position on must be able to reach
    the required overlap (positional filtering).
    """
    n_blocks = f"(listed div {_BLOCK_MEMBERS} + 1)"
    with_pivots = materialize(_with_pivots(postings, _LEADER_PASSES))
    unmerged = with_exprs(
        with_pivots.filter("class != leader_class"),
        block=f"explode(sequence(1, {n_blocks}))",
    )
    partners = with_pivots.selectExpr(
        *_POSTING_LIST_KEY,
        f"pmod(xxhash64(node), {n_blocks}) + 1 AS block",
        "struct(node, class, size, from_end) AS partner",
    )
    min_overlap = (
        f"{threshold / (1 + threshold) - ROUNDING_TOLERANCE}D * (size + partner.size)"
    )
    pairs = unmerged.join(partners, [*_POSTING_LIST_KEY, "block"]).filter(
        f"""class != partner.class AND least(from_end, partner.from_end) >= {min_overlap}
        AND band = {size_band("greatest(size, partner.size)", threshold)}"""
    )
    return pairs.selectExpr("node", "partner.node AS other")


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return an edge for each (`node`, `other`) pair whose similarity reaches `threshold`."""
    ordered = pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    with_node_set = salted_join(
        materialize(ordered.distinct()), [signature_sets], ["node"], ["parent"]
    )
    with_both_sets = salted_join(
        with_node_set, [signature_sets.toDF("parent", "theirs")], ["parent"], ["node"]
    )
    return with_both_sets.filter(
        f"{jaccard_similarity('signatures', 'theirs', threshold)} > 0"
    ).select("node", "parent")
