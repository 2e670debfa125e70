"""Batch tokenization into dictionary-encoded arrays, so each distinct word is processed once."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchsieve.llm.batches import to_binary_array, to_bytes_and_offsets

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„–—…·\N{NO-BREAK SPACE}"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE_PATTERN = re.compile(rb"\s")


@dataclass(frozen=True)
class TokenizedTexts:
    """Words in document order. Word `i` is `vocabulary[ids[i]]` and belongs to text `owners[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    return _drop_empty_words(words.dictionary, words.indices.to_numpy(), text_ids)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase terms, treating punctuation as whitespace."""
    data, offsets = to_bytes_and_offsets(texts)
    cleaned_texts = to_binary_array(
        bytearray(data).translate(_PUNCTUATION_TO_SPACE), offsets
    )
    words = split_words(cleaned_texts.view(pa.string()))
    terms = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _TYPOGRAPHIC_MARKS
    ).dictionary_encode()
    return _drop_empty_words(
        terms.dictionary, terms.indices.to_numpy()[words.ids], words.owners
    )


def iter_word_blocks(data: bytes, block_bytes: int = 2**16) -> Iterator[list[bytes]]:
    """Yield the words of a UTF-8 text in blocks of about `block_bytes`, never splitting a word."""
    start = 0
    while start < len(data):
        boundary = _WHITESPACE_PATTERN.search(data, start + block_bytes)
        end = boundary.end() if boundary else len(data)
        yield data[start:end].split()
        start = end


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the sequence's next element."""
    mixed = hashes * _GOLDEN_RATIO
    return ((mixed ^ (mixed >> np.uint64(32))) + next_hashes) * _GOLDEN_RATIO


def _drop_empty_words(
    vocabulary: pa.Array, ids: np.ndarray, text_ids: np.ndarray
) -> TokenizedTexts:
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[ids]
    return TokenizedTexts(vocabulary, ids[is_non_empty], text_ids[is_non_empty])
