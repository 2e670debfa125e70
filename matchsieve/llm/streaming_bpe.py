"""Streaming BPE encoding and decoding with transducers whose state is independent of text length.

BPE operates on whole words, but later input can only change a bounded suffix of the tokens so far
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder derives this
lookahead from the merge list and emits each token as soon as it is out of lookahead range.

A text's token ids are packed into one binary value as little-endian unsigned 32-bit integers.
"""

import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from matchsieve.errors import UnusableInputError
from matchsieve.llm.batches import (
    to_binary_array,
    expand_ranges,
    to_bytes_and_offsets,
    with_arrow_columns,
)
from matchsieve.llm.columns import whole_text
from matchsieve.llm.pre_tokens import BLOCK_BYTES
from matchsieve.llm.vocabulary import MERGED_TOKEN_ID, Vocabulary

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_WINDOW_LOOKAHEADS = 4
_DECODE_BLOCK_BYTES = 2**16


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `ids` and `n_tokens`. Special tokens in the text map to their own ids; none are inserted.

    Null and empty texts produce no ids.
    """
    encoder = Encoder(vocabulary, compute_required_lookahead(vocabulary))
    schema = "ids binary, n_tokens long"
    return with_arrow_columns(
        documents, schema, encoder.encode, [whole_text(text)], BLOCK_BYTES
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", readable: bool = False
) -> DataFrame:
    """Add `decoded` by running `Decoder` on the `ids` column. Null ids decode to an empty string."""
    decoder = Decoder(vocabulary, readable)
    packed_ids = coalesce(ids, lit(b""))
    return with_arrow_columns(
        df, "decoded string", lambda batch: [decoder.decode(batch)], [packed_ids]
    )


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    readable: bool = False,
) -> DataFrame:
    """Add the columns of `encode_texts` and `decode_ids` in one pass, to show what a model sees."""
    encoder = Encoder(vocabulary, compute_required_lookahead(vocabulary))
    decoder = Decoder(vocabulary, readable)

    def round_trip(texts: pa.Array) -> tuple:
        ids, token_counts = encoder.encode(texts)
        return ids, token_counts, decoder.decode(ids)

    schema = "ids binary, n_tokens long, decoded string"
    return with_arrow_columns(
        documents, schema, round_trip, [whole_text(text)], BLOCK_BYTES
    )


def compute_required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Consider applying the merges in order to two words with a common prefix. Their shared token
    prefix only shrinks when a merge joins its last token to the next one. That next token starts
    with the previously removed token, so the removals form a chain through the merge list. The
    longest such chain is the bound.
    """
    widths = _compute_token_widths(vocabulary)
    left_child: dict[int, int] = {}
    longest_chain: dict[int, int] = {}
    seen: set[int] = set()
    for left, right, token in vocabulary.merges.tolist():
        if token in seen:
            raise UnusableInputError(
                "Streaming needs each token to be made once, before its use"
            )
        seen.update((left, right, token))
        left_child[token] = left
        chain_bytes, prefix_token = 0, right
        while prefix_token is not None:
            chain_bytes = max(chain_bytes, longest_chain.get(prefix_token, 0))
            prefix_token = left_child.get(prefix_token)
        longest_chain[left] = max(
            longest_chain.get(left, 0), chain_bytes + widths[left]
        )
    return max(longest_chain.values(), default=0)


class Encoder:
    """Encode texts to token ids block by block, vectorized over each block's distinct words.

    The state of a word is the offset of its first byte not covered by an emitted token. Regardless
    of word length, each step merges only a window of a few times `lookahead` bytes from that offset.
    """

    def __init__(self, vocabulary: Vocabulary, lookahead: int):
        self._vocabulary = vocabulary
        self._lookahead = lookahead
        self._window = _WINDOW_LOOKAHEADS * lookahead + max(
            _compute_token_widths(vocabulary)
        )
        self._widths = np.array(_compute_token_widths(vocabulary))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids and the token count of each text."""
        buffer = bytearray()
        byte_counts = np.zeros(len(texts), np.int64)
        for words in self._vocabulary.pre_tokenizer.blocks(texts.to_pylist()):
            packed, offsets = to_bytes_and_offsets(
                self._encode_words(words.vocabulary).take(words.ids)
            )
            buffer += packed.data
            byte_counts += np.diff(
                offsets[np.searchsorted(words.owners, np.arange(len(texts) + 1))]
            )
        return (
            to_binary_array(buffer, np.append(0, np.cumsum(byte_counts))),
            byte_counts // ID_BYTES,
        )

    def stable_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slide a window over each word `data[start:end]`, yielding stable tokens' positions and ids."""
        while len(starts):
            window_ends = np.minimum(starts + self._window, ends)
            word_indices, positions = expand_ranges(starts, window_ends - starts)
            tokens = self._vocabulary.merge(
                data[positions], window_ends - starts, window_ends == ends
            )
            token_starts = np.flatnonzero(tokens != MERGED_TOKEN_ID)
            word_indices = word_indices[token_starts]
            positions = positions[token_starts]
            tokens = tokens[token_starts]

            stable_ends = np.where(
                window_ends == ends, ends, window_ends - self._lookahead
            )
            is_stable = positions + self._widths[tokens] <= stable_ends[word_indices]
            yield positions[is_stable], tokens[is_stable]
            pending_words, first_unstable = np.unique(
                word_indices[~is_stable], return_index=True
            )
            starts = positions[~is_stable][first_unstable]
            ends = ends[pending_words]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(words)
        starts = offsets[:-1]
        special_ids = self._vocabulary.special_ids_of(words)
        is_regular = special_ids == MERGED_TOKEN_ID
        token_chunks = self.stable_tokens(
            data, starts[is_regular], offsets[1:][is_regular]
        )
        special_tokens = (starts[~is_regular], special_ids[~is_regular])
        positions, tokens = map(
            np.concatenate, zip(special_tokens, *token_chunks, strict=True)
        )
        order = np.argsort(positions, kind="stable")
        token_offsets = np.searchsorted(positions[order], offsets)
        return to_binary_array(tokens[order].astype(ID_TYPE), token_offsets * ID_BYTES)


class Decoder:
    """Decode token ids to text as specified by the tokenizer file. Unknown ids are skipped.

    If the file defines no decoder, token strings are joined with spaces. With `readable`, they are
    converted back to bytes in that case too, and the end-of-word suffix becomes a space.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        as_bytes = readable or vocabulary.has_decoder
        self._separator = b"" if as_bytes else b" "
        outputs = [b""] * (vocabulary.size + 1)
        for token, token_id in (vocabulary.ids | vocabulary.special_ids).items():
            if as_bytes and token not in vocabulary.special_ids:
                ends_word = token != token.removesuffix(vocabulary.word_end)
                outputs[token_id] = vocabulary.bytes_of(token) + b" " * ends_word
            else:
                outputs[token_id] = self._separator + token.encode()
        self._outputs = np.array(outputs, object)

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each element of `packed_ids` to a string."""
        return [
            "".join(self.stream(_iter_blocks(packed)))
            for packed in packed_ids.to_pylist()
        ]

    def stream(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Yield the decoded text of each block of packed ids, replacing invalid UTF-8 with U+FFFD.

        The only state is whether a token has been seen and the bytes of one incomplete character.
        """
        started, pending_bytes = False, b""
        for block in blocks:
            ids = np.frombuffer(block, ID_TYPE)
            data = b"".join(self._outputs.take(ids, mode="clip").tolist())
            if data and not started:
                started = True
                data = data.removeprefix(self._separator)
            data = pending_bytes + data
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending_bytes = data[consumed:]
            yield text
        yield pending_bytes.decode(errors="replace")


def _compute_token_widths(vocabulary: Vocabulary) -> list[int]:
    widths = [1] * vocabulary.size
    for left, right, token in vocabulary.merges.tolist():
        widths[token] = widths[left] + widths[right]
    return widths


def _iter_blocks(packed: bytes) -> Iterator[bytes]:
    for start in range(0, len(packed), _DECODE_BLOCK_BYTES):
        yield packed[start : start + _DECODE_BLOCK_BYTES]
