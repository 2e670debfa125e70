"""Synthetic texts and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchsieve.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "nul\x00inside \x1c separators \x85 next\xa0line \u2028 \u3000 wide",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 ﬁn 한국어 \u1112\u1161\u11ab 漢字 🙂👩‍👩‍👧 ½ ٣ ①",
    "it's I'll THEY'RE we've don't ''s 'd'm rock'n'roll '",
    "before <|endoftext|> after<|startoftext|><|endoftext|>  <|ENDOFTEXT|> <|endoftext",
    "  lead\n\n\ntrail  \n x   ",
    "12345 3.14 a1b2 $%&#| <b>",
]

INSULTS = "grobnak snerdle vlatch quzzik phlemp".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va wo".split()
_STOP_WORDS = "the a is of and to".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        punctuation = rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + punctuation

    return " ".join(generate_word() for _ in range(words))


def inject_words(text: str, words: Iterable[str], seed: int) -> str:
    """Replace randomly chosen words in `text` with the given `words`."""
    tokens, words = text.split(" "), list(words)
    for position, word in zip(
        random.Random(seed).sample(range(len(tokens)), len(words)), words
    ):
        tokens[position] = word
    return " ".join(tokens)


def make_toxic_text(seed: int, n_insults: int) -> str:
    """Generate prose containing `n_insults` words sampled from the synthetic `INSULTS`."""
    return inject_words(
        prose(seed), random.Random(seed).choices(INSULTS, k=n_insults), seed
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
