"""Rejecting junk texts by a cascade of rules that stops at the first one to object.

The order of the rules decides how much work that takes, but never which texts are kept. It is
chosen on a sample, by how many texts a rule rejects per second that it costs.
"""

import string
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from matchsieve.llm.batches import with_arrow_columns
from matchsieve.llm.columns import whole_text
from matchsieve.llm.words import iter_word_blocks

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 2_000
WINDOW_WORDS = 5

_SYMBOLS = "#*$%&|<>"


class TextMeasures:
    """What the rules look at in one UTF-8 text. Nothing is measured before a rule asks for it."""

    def __init__(self, data: bytes):
        self._data = data

    def count_of(self, ascii_characters: str) -> int:
        """How many characters of the text are among `ascii_characters`."""
        return len(self._data) - len(
            self._data.translate(None, ascii_characters.encode())
        )

    @cached_property
    def word_ids(self) -> np.ndarray:
        """For each word a number from 0, which equal words share."""
        numbers = defaultdict(count().__next__)
        words = chain.from_iterable(iter_word_blocks(self._data))
        return np.fromiter(map(numbers.__getitem__, words), np.int32)

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that have a word."""
        return [line for line in self._data.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        """The number of words, which are the runs of characters between ASCII white space."""
        return sum(map(len, iter_word_blocks(self._data)))

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in words."""
        return len(self._data.decode()) - self.count_of(string.whitespace)

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that mark up, decorate or separate."""
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words in a window that occurs twice or more, its first time included."""
        windows = _encode_windows(self.word_ids)
        ordered = np.sort(windows)
        repeats = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeats):
            return 0
        is_repeated = (
            repeats.take(repeats.searchsorted(windows), mode="clip") == windows
        )
        return int(np.convolve(is_repeated, np.ones(WINDOW_WORDS, bool)).sum())


Rule = Callable[[TextMeasures], bool]


def too_few_words(text: TextMeasures) -> bool:
    """Fewer than 10 words."""
    return text.n_words < 10


def repeated_passages(text: TextMeasures) -> bool:
    """Over 20 % of the words lie in repeated windows."""
    return 100 * text.n_repeat_words > 20 * text.n_words


def repeated_lines(text: TextMeasures) -> bool:
    """Over half of the lines repeat an earlier one."""
    return 2 * text.n_dup_lines > len(text.lines)


def too_many_symbols(text: TextMeasures) -> bool:
    """Over one symbol for every four words."""
    return text.n_symbols > 0 and 4 * text.n_symbols > text.n_words


def shouting(text: TextMeasures) -> bool:
    """Over twice as many of the letters A to Z are capitals as are not."""
    return (
        text.count_of(string.ascii_uppercase)
        > 2 * text.count_of(string.ascii_lowercase) + 20
    )


def odd_word_length(text: TextMeasures) -> bool:
    """The mean word has under 2 or over 20 characters."""
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


def mostly_digits(text: TextMeasures) -> bool:
    """Over half of the characters in words are digits."""
    return 2 * text.count_of(string.digits) > text.word_chars


BASE_RULES = (too_few_words, repeated_passages)
RULES = (
    *BASE_RULES,
    repeated_lines,
    too_many_symbols,
    shouting,
    odd_word_length,
    mostly_digits,
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its time per text, and the share it rejects of the texts that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> list[CascadeStep]:
    """Try every rule on about `sample_rows` texts, and order them by rejection per cost.

    Rules that reject none of the sample follow by cost. With no texts, the order stays as given.
    """

    def try_rules(texts: pa.Array) -> tuple:
        trials = [
            [_time_rule(rule, data) for rule in rules] for data in _to_utf8_bytes(texts)
        ]
        return tuple(
            [[trial[part] for trial in row] for row in trials] for part in range(2)
        )

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = documents.select(text).sample(fraction, seed=0)
    schema = "rejects array<boolean>, seconds array<double>"
    tried = with_arrow_columns(sample, schema, try_rules, [whole_text(text)]).groupBy(
        "rejects"
    )
    seconds = array(*(F.sum(col("seconds")[number]) for number in range(len(rules))))
    outcomes = tried.agg(F.count("*"), seconds).collect()
    if not outcomes:
        return [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    rejects, texts, total_seconds = map(np.array, zip(*outcomes, strict=True))
    return order_rules(rules, total_seconds.sum(axis=0) / texts.sum(), rejects, texts)


def order_rules(
    rules: Sequence[Rule], seconds: np.ndarray, rejects: np.ndarray, texts: np.ndarray
) -> list[CascadeStep]:
    """Order rules of the cost `seconds`, given that `texts[i]` texts had the verdicts `rejects[i]`.

    Each next rule is rated on the texts that are still left, so two that catch the same junk do
    not both come early.
    """
    waiting, steps = list(range(len(rules))), []
    while waiting:
        selectivity = texts @ rejects / max(texts.sum(), 1)
        best = max(
            waiting, key=lambda n: (selectivity[n] / max(seconds[n], 1e-9), -seconds[n])
        )
        steps.append(
            CascadeStep(rules[best], float(seconds[best]), float(selectivity[best]))
        )
        waiting.remove(best)
        texts = texts * ~rejects[:, best]
    return steps


def apply_cascade(
    documents: DataFrame,
    cascade: Sequence[CascadeStep],
    measures: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add the named `measures`, `rejected_by` for the first rule to object, and `kept`.

    Measures that neither are named nor needed before that rule are not taken. A null or empty text
    has no words, so all its measures are 0 and the standard rules reject it.
    """
    rules = [step.rule for step in cascade]

    def judge_one(data: bytes) -> tuple:
        measured = TextMeasures(data)
        objection = next((rule.__name__ for rule in rules if rule(measured)), None)
        return (
            *(getattr(measured, name) for name in measures),
            objection,
            objection is None,
        )

    def judge(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(judge_one, _to_utf8_bytes(texts)), strict=True))

    columns = [
        *(f"{name} long" for name in measures),
        "rejected_by string",
        "kept boolean",
    ]
    return with_arrow_columns(documents, ", ".join(columns), judge, [whole_text(text)])


def _encode_windows(word_ids: np.ndarray) -> np.ndarray:
    """For each window a number that only equal windows share: its word ids, read as digits."""
    base = int(word_ids.max(initial=0)) + 1
    windows, bound = word_ids.astype(np.int64), base
    for skip in range(1, WINDOW_WORDS):
        # Ranks take the place of numbers that one more digit would overflow.
        if bound * base >= 2**63:
            windows, bound = np.sort(windows).searchsorted(windows), len(windows)
        windows = windows[:-1] * base + word_ids[skip:]
        bound = bound * base
    return windows


def _time_rule(rule: Rule, data: bytes) -> tuple[bool, float]:
    started = time.perf_counter()
    return bool(rule(TextMeasures(data))), time.perf_counter() - started


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
