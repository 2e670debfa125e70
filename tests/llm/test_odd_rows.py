"""Tests that operators that add columns handle nulls, duplicate rows and column name collisions."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchsieve.llm.quality_classifier import fit_quality_classifier, score_quality
from matchsieve.llm.quality_rules import METRIC_NAMES, apply_cascade, plan_cascade
from matchsieve.llm.secret_scan import scan_secrets
from matchsieve.llm.simhash import with_simhash
from matchsieve.llm.spot_signatures import with_spot_signatures
from matchsieve.llm.streaming_bpe import encode_and_decode
from matchsieve.llm.token_counts import count_tokens
from matchsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from matchsieve.llm.url_filter import filter_urls
from matchsieve.operators.frames import create_local_df
from tests.llm.texts import EDGE_CASE_TEXTS

# Operators under test, each keyed by one of its output columns.
OPERATORS = {
    "grade": lambda df, _: score_toxicity(df, fit_toxicity_model(df, df, "mark")),
    "spots": lambda df, _: with_spot_signatures(df),
    "score": lambda df, _: score_quality(df, fit_quality_classifier(df, df, "mark")),
    "kept": lambda df, _: apply_cascade(df, plan_cascade(df), METRIC_NAMES),
    "secrets": lambda df, _: scan_secrets(df),
    "decoded": encode_and_decode,
    "n_tokens": count_tokens,
    "simhash": lambda df, _: with_simhash(df),
    "verdict": lambda df, _: filter_urls(df, {}),
}
INTERNAL_COLUMN_NAMES = (
    "label count word name row kind start address place _row0 _found0 _salt".split()
)


@pytest.fixture(scope="module")
def table(spark):
    # The API key is a dummy test value.
    texts = [*EDGE_CASE_TEXTS, "api_key=0123abcd4567ef89", "http://a.test/casino"]
    rows = [
        (n % 5 or None, text, n % 2 if n % 3 else None) for n, text in enumerate(texts)
    ] * 2
    return (
        create_local_df(spark, rows, "doc_id long, text string, mark int")
        .coalesce(2)
        .selectExpr(
            "*",
            "string(mark) AS source",
            "doc_id AS page_id",
            "text AS url",
            "text AS html",
            *(f"'{name}' AS {name}" for name in INTERNAL_COLUMN_NAMES),
        )
    )


@pytest.fixture(scope="module")
def results(table, byte_bpe):
    def run_operator(column):
        colliding_df = table.selectExpr("*", f"'old' AS {column.upper()}")
        return (
            OPERATORS[column](colliding_df, byte_bpe[0])
            .select(*table.columns, column)
            .collect()
        )

    with ThreadPoolExecutor(len(OPERATORS)) as pool:
        return {column: pool.submit(run_operator, column) for column in OPERATORS}


@pytest.mark.parametrize("column", OPERATORS)
def test_preserves_rows_and_gives_duplicates_identical_results(table, results, column):
    rows = results[column].result()
    assert Counter(row[:-1] for row in rows) == Counter(map(tuple, table.collect()))
    assert not [row for row in rows if row[-1] in (None, "old")]
    assert set(Counter(map(repr, rows)).values()) == {2}
