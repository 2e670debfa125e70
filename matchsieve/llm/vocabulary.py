"""The vocabulary and merges of a byte-level BPE tokenizer, loaded from a `tokenizers` JSON file."""

import json
import os
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from matchsieve.errors import UnusableInputError
from matchsieve.llm.pre_tokens import PreTokenizer

# Sentinel for a byte that was merged into a token starting at an earlier position.
MERGED_TOKEN_ID = -1

# Words of up to this many bytes use the vectorized merge; longer ones each use a heap.
_SHORT_WORD_MAX_LENGTH = 40
_NO_MERGE = 2**32 - 1


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise UnusableInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


class Vocabulary:
    """A parsed tokenizer file. Only the driver needs access to the file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise UnusableInputError(f"{path} is not a plain BPE tokenizer")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]

        self.pre_tokenizer = PreTokenizer(config)
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = max((self.ids | self.special_ids).values()) + 1
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.has_decoder = config["decoder"] is not None
        # One row per merge, in rank order: (left id, right id, merged id).
        triples = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.merges = np.array(triples, np.int64).reshape(-1, 3)

        alphabet = byte_alphabet()
        self._byte_of = {character: byte for byte, character in enumerate(alphabet)}
        self._inner_symbols = np.array([self.ids[byte] for byte in alphabet])
        self._final_symbols = np.array(
            [self.ids[byte + self.word_end] for byte in alphabet]
        )
        self._results = self.merges[:, 2].copy()
        self._pairs = pd.Index(self.merges[:, 0] * self.size + self.merges[:, 1])
        self._ranks = {triple[:2]: rank for rank, triple in enumerate(triples)}

    def bytes_of(self, token: str) -> bytes:
        """Decode a non-special token to bytes, dropping its end-of-word suffix."""
        return bytes(map(self._byte_of.get, token.removesuffix(self.word_end)))

    def special_ids_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's special token id, or `MERGED_TOKEN_ID` if it is not a special token."""
        special_tokens = pa.array(list(self.special_ids), words.type)
        indices = pc.index_in(words, special_tokens).fill_null(-1).to_numpy()
        return np.array([*self.special_ids.values(), MERGED_TOKEN_ID])[indices]

    def merge(
        self, data: np.ndarray, lengths: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        """BPE-encode the consecutive segments of `lengths` bytes in `data` independently.

        Merges are applied in rank order, leftmost first on ties. The result has each token's id at
        its first byte and `MERGED_TOKEN_ID` elsewhere. `is_word_end` flags segments that end a word.
        """
        ends = np.cumsum(lengths)
        starts = ends - lengths
        final_positions = ends[is_word_end] - 1
        tokens = self._inner_symbols[data]
        tokens[final_positions] = self._final_symbols[data[final_positions]]
        is_short = lengths <= _SHORT_WORD_MAX_LENGTH
        self._merge_in_step(tokens, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], ends[~is_short], strict=True):
            tokens[start:end] = self._merge_by_heap(tokens[start:end].tolist())
        return tokens

    def _merge_in_step(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per pass to all words with `size` tokens left, longest first, in place."""
        ranks = self._rank_of(tokens[:-1], tokens[1:])
        positions = np.empty(0, np.int64)
        for size in range(lengths.max(initial=0), 1, -1):
            positions = np.append(
                positions, starts[lengths == size, None] + np.arange(size)
            )
            pair_offsets = ranks.take(positions.reshape(-1, size)[:, :-1]).argmin(
                axis=1
            )
            pair_indices = np.arange(0, len(positions), size) + pair_offsets
            mergeable = ranks[positions[pair_indices]] != _NO_MERGE
            pair_indices = pair_indices[mergeable]
            pair_offsets = pair_offsets[mergeable]
            merge_positions = positions[pair_indices]
            tokens[merge_positions] = self._results[ranks[merge_positions]]
            tokens[positions[pair_indices + 1]] = MERGED_TOKEN_ID

            with_prev = pair_indices[pair_offsets > 0]
            with_next = pair_indices[pair_offsets < size - 2]
            left = positions[np.append(with_prev - 1, with_next)]
            right = positions[np.append(with_prev, with_next + 2)]
            ranks[left] = self._rank_of(tokens[left], tokens[right])
            keep_mask = np.repeat(mergeable, size)
            keep_mask[pair_indices + 1] = False
            positions = positions.compress(keep_mask)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * self.size + right).astype(np.uint32)

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        get_rank = self._ranks.get
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(heap)
        tokens = [*symbols, MERGED_TOKEN_ID]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens)))
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[second_pos])) != rank:
                continue
            tokens[pos] = token = int(self._results[rank])
            tokens[second_pos] = MERGED_TOKEN_ID
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((tokens[left], token))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((token, tokens[right]))) is not None:
                heappush(heap, (rank, pos))
        return tokens[:-1]
