"""Pre-tokenization: split texts into the words that a byte-level BPE tokenizer encodes separately."""

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from matchsieve.errors import UnusableInputError
from matchsieve.llm.batches import to_binary_array
from matchsieve.llm.words import TokenizedTexts

BLOCK_BYTES = 2**20
PART_CHARS = 2**16

# Both supported word patterns match these contractions first, then runs of letters, digits and
# other characters. The default pattern keeps whitespace and allows a leading space on each run.
# The alternative, defined here, drops whitespace and matches digits individually.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPACELESS_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# Splitting where whitespace starts is safe: no word or composed character spans that boundary.
_WORD_END_PATTERN = re.compile(r"\S(?=[\t-\r ])")
# Latin letters and common punctuation are already NFC and lowercase the same in any implementation.
_PLAIN_TEXT_PATTERN = re.compile(r"[\x00-\u02ff\u2010-\u2027]*+")


class PreTokenizer:
    """Vectorized pre-tokenizer using a tokenizer file's special tokens, normalizer and word pattern.

    The `tokenizers` library classifies each character once and normalizes all text that is not
    plain Latin, so results do not depend on Python's Unicode version.
    """

    def __init__(self, settings: dict):
        self._keeps_space = _keeps_space(settings["pre_tokenizer"] or {})
        steps = _get_config_steps(settings["normalizer"], "normalizers")
        supported_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
        supported_steps += [] if self._keeps_space else [_COLLAPSE_WHITESPACE_STEP]
        if any(step not in supported_steps for step in steps):
            raise UnusableInputError("The tokenizer's normaliser is not supported")
        if not all(
            _is_plain_special_token(token, steps) for token in settings["added_tokens"]
        ):
            raise UnusableInputError("The tokenizer's added tokens are not supported")

        self._lowers = {"type": "Lowercase"} in steps
        self._normalizer = Tokenizer.from_str(json.dumps(settings)).normalizer
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens[::-1])) or '(?!)'})"
        )
        self._kinds: np.ndarray | None = None

    def blocks(self, texts: Iterable[str]) -> Iterator[TokenizedTexts]:
        """Yield the UTF-8 words and special tokens of `texts` in blocks of about `BLOCK_BYTES`."""
        block, block_size = [], 0
        for text_index, text in enumerate(texts):
            for part, is_special in self._parts(text):
                if block_size > BLOCK_BYTES:
                    yield self._split(*zip(*block, strict=True))
                    block, block_size = [], 0
                block.append((part, is_special, text_index))
                block_size += len(part)
        if block:
            yield self._split(*zip(*block, strict=True))

    def _parts(self, text: str) -> Iterator[tuple[bytes, bool]]:
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                yield segment.encode(), True
                continue
            start = 0
            while start < len(segment):
                word_end = _WORD_END_PATTERN.search(segment, start + PART_CHARS)
                end = word_end.end() if word_end else len(segment)
                yield self._normalise(segment[start:end]).encode(), False
                start = end

    def _normalise(self, part: str) -> str:
        if self._normalizer is None or _PLAIN_TEXT_PATTERN.fullmatch(part):
            return part.lower() if self._lowers else part
        return self._normalizer.normalize_str(part)

    def _split(
        self, parts: tuple, is_special: tuple, text_indices: tuple
    ) -> TokenizedTexts:
        data = np.frombuffer(b"".join(parts), np.uint8)
        edges = np.cumsum([0, *map(len, parts)])
        char_classes = self._kinds_of_bytes(data)
        is_word_start = self._word_beginnings(data, char_classes, edges)
        for part_index in np.flatnonzero(is_special):
            char_classes[edges[part_index] : edges[part_index + 1]] = _OTHER
            is_word_start[edges[part_index] + 1 : edges[part_index + 1]] = False
        if not self._keeps_space:
            keep_mask = np.append(char_classes != _SPACE, True)
            edges -= np.searchsorted(np.flatnonzero(~keep_mask), edges)
            data = data[keep_mask[:-1]]
            is_word_start = is_word_start[keep_mask]
        offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, offsets).dictionary_encode()
        word_counts = np.diff(np.searchsorted(offsets, edges))
        return TokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            np.repeat(text_indices, word_counts),
        )

    def _word_beginnings(
        self, data: np.ndarray, char_classes: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        """Return a word-start mask over all bytes plus the end offset. Words never span `edges`."""
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[edges] = True
        is_word_start = is_edge.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        if self._keeps_space:
            is_space = char_classes == _SPACE
            last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_edge[1:-1])
            is_word_start[last_space + 1] = data[last_space] != ord(" ")
            while (is_continuation := _is_continuation_byte(data[last_space])).any():
                last_space -= is_continuation
            is_word_start[last_space] = True
        else:
            is_word_start[:-1] |= (char_classes == _NUMBER) & ~_is_continuation_byte(
                data
            )

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_edge[matches + offset]]
                matches = matches[data[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        return is_word_start

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        if self._kinds is None:
            self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
            self._kinds[:128] = [
                _classify_code_point(code_point) for code_point in range(128)
            ]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            self._kinds[code_point] = _classify_code_point(code_point)
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def _classify_code_point(code_point: int) -> int:
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        if not Split(Regex(pattern), "removed").pre_tokenize_str(chr(code_point)):
            return char_class
    return _OTHER


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _get_config_steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _keeps_space(pre_tokenizer: dict) -> bool:
    match _get_config_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _SPACELESS_PATTERN
        ):
            return False
    raise UnusableInputError("The tokenizer's word pattern is not supported")


def _is_plain_special_token(token: dict, normalizer_steps: list[dict]) -> bool:
    """Check that `token` is matched verbatim and is bracketed, so no ordinary word can equal it."""
    match_options = (token["single_word"], token["lstrip"], token["rstrip"])
    is_normalized = token["normalized"] and normalizer_steps
    is_bracketed = re.fullmatch(r"[<\[].*[A-Za-z].*", token["content"])
    return bool(is_bracketed) and not any(match_options) and not is_normalized
