"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word, the *anchor*, plus the chain of content words that follows it. Anchors
are frequent in prose but rare in menus and banners, so the signatures capture a page's main text.
Texts are compared by the Jaccard similarity of their signature sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from matchsieve.llm.batches import with_arrow_columns
from matchsieve.llm.columns import whole_text
from matchsieve.llm.words import extend_hashes, hash_strings, split_terms

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
STOP_WORDS = (
    *"a an and are as at be by for from has have in is it of on or that the this to was".split(),
    *"were will with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las los no para por se su una y".split(),
)

# Prevents floating-point error from pushing products such as 0.8 * 15 past an integer boundary.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSignatureSettings:
    """Anchor words, the number of content words per chain, and the distance between them."""

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    # After this many words without an anchor (e.g. an unsupported language), every word starts a chain.
    longest_gap: int = 16


def with_spot_signatures(
    df: DataFrame,
    settings: SpotSignatureSettings = SpotSignatureSettings(),
    **text_cols: str,
) -> DataFrame:
    """Add a fingerprint column `name` for each `name=column` in `text_cols` (default `spots="text"`).

    The struct holds the text's sorted, distinct `signatures` and their `digest`. Case and
    punctuation are ignored, and chains are truncated at the end of the text. If a text has no
    anchors, every word is treated as one, so only null and wordless texts have no signatures.
    """
    text_cols = text_cols or {"spots": "text"}

    def compute_fingerprints(*columns: pa.Array) -> list[list[tuple]]:
        signature_sets = (
            _compute_signature_sets(column, settings) for column in columns
        )
        return [
            [(sigs, xxhash.xxh3_128_hexdigest(sigs)) for sigs in column]
            for column in signature_sets
        ]

    schema = ", ".join(
        f"{name} struct<signatures array<long>, digest string>" for name in text_cols
    )
    return with_arrow_columns(
        df, schema, compute_fingerprints, list(map(whole_text, text_cols.values()))
    )


def size_band(size: str, threshold: float) -> str:
    """Return SQL for the band of a set `size`. Sets that reach `threshold` are at most one band apart."""
    band_width = max(-math.log(threshold), 0.01) + ROUNDING_TOLERANCE
    return f"int(floor(ln(greatest({size}, 1)) / {band_width}D))"


def jaccard_similarity(left: str, right: str, threshold: float) -> str:
    """Return SQL for the Jaccard similarity of two signature arrays, or 0 if below `threshold`.

    The intersection is only computed for pairs that pass the size band, length and prefix filters.
    Two empty sets have similarity 1.
    """
    sizes = [f"size({left})", f"size({right})"]
    bands = [size_band(size, threshold) for size in sizes]
    min_similarity = f"{threshold - ROUNDING_TOLERANCE}D"
    prefixes = [
        f"slice({s}, 1, {prefix_size(f'size({s})', threshold)})" for s in (left, right)
    ]
    overlap = f"size(array_intersect({left}, {right}))"
    jaccard = f"shared / ({' + '.join(sizes)} - shared)"
    return f"""CASE
        WHEN abs({" - ".join(bands)}) > 1 THEN 0D
        WHEN least({", ".join(sizes)}) < {min_similarity} * greatest({", ".join(sizes)}) THEN 0D
        WHEN {left} = {right} THEN 1D
        WHEN NOT arrays_overlap({", ".join(prefixes)}) THEN 0D
        ELSE transform(array({overlap}), shared -> if({jaccard} >= {min_similarity}, {jaccard}, 0D))[0] END"""


def prefix_size(size: str, threshold: float) -> str:
    """Return SQL for the prefix length within which similar sets overlap under any global ordering."""
    return f"int({size} - ceil({threshold - ROUNDING_TOLERANCE}D * {size}) + 1)"


def _compute_signature_sets(
    texts: pa.Array, settings: SpotSignatureSettings
) -> list[np.ndarray]:
    terms = split_terms(texts)
    hashes = hash_strings(terms.vocabulary)[terms.ids]
    text_indices = terms.owners
    vocab_is_anchor = pc.is_in(
        terms.vocabulary, pa.array(settings.anchors, pa.string())
    )
    is_anchor = vocab_is_anchor.to_numpy(zero_copy_only=False)[terms.ids]
    has_no_anchor = np.bincount(text_indices[is_anchor], minlength=len(texts)) == 0
    positions = np.arange(len(text_indices))
    gaps = positions - np.maximum.accumulate(
        positions * (is_anchor | (np.diff(text_indices, prepend=-1) > 0))
    )
    chain_starts = np.flatnonzero(
        is_anchor | has_no_anchor[text_indices] | (gaps > settings.longest_gap)
    )

    # Append a sentinel content word that belongs to no text to terminate the last text's chains.
    content_hashes = np.append(hashes[~is_anchor], np.uint64(0))
    content_text_indices = np.append(text_indices[~is_anchor], -1)
    cursors, chains, text_indices = (
        np.cumsum(~is_anchor)[chain_starts] - 1,
        hashes[chain_starts],
        text_indices[chain_starts],
    )
    for _ in range(settings.chain_length):
        cursors = np.minimum(
            cursors + settings.spot_distance, len(content_text_indices) - 1
        )
        chains = extend_hashes(
            chains,
            content_hashes[cursors] * (content_text_indices[cursors] == text_indices),
        )

    split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
    return [
        _unique_values(sigs) for sigs in np.split(chains.view(np.int64), split_points)
    ]


def _unique_values(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
