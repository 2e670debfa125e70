"""Tests for the batching and word-splitting helpers shared by operators that add columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchsieve.llm.batches import chunk_by_size, with_arrow_columns
from matchsieve.llm.columns import whole_text
from matchsieve.llm.words import split_terms, split_words, iter_word_blocks
from tests.compare import get_physical_plan, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df


def with_length(df):
    inputs = [whole_text("text")]
    return with_arrow_columns(
        df, "n long", lambda texts: [pc.utf8_length(texts)], inputs
    )


def test_preserves_other_columns_regardless_of_name(spark):
    extra_exprs = ["1 AS _computed0", "2 AS `a.b`", "map(1, 2) AS input0", "'old' AS N"]
    result_df = with_length(spark.range(2).selectExpr("'abc' AS text", *extra_exprs))
    assert result_df.columns == ["text", "_computed0", "a.b", "input0", "n"]
    assert [tuple(row) for row in result_df.collect()] == [("abc", 1, 2, {1: 2}, 3)] * 2


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert rows_of(with_length(invalid_df).select("n")) == [(3,)]


def test_filter_on_result_does_not_reevaluate_udf(spark):
    filtered_df = with_length(make_documents_df(spark, EDGE_CASE_TEXTS)).filter("n > 3")
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_chunks_cover_all_items_and_stay_near_size_limit():
    sizes = np.array([0, 3, 50, 1, 1, 9, 0, 4, 4, 4])
    spans = list(chunk_by_size(sizes, 8))
    assert [index for start, end in spans for index in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sizes[start + 1 : end].sum() <= 8 for start, end in spans)
    assert not list(chunk_by_size(sizes[:0], 8))


def test_splits_words_and_terms_of_sliced_array():
    texts = pa.array(["skipped", " Ünder «the» sea,\tyou-know\xa0it ", "", "!!"])[1:]

    def to_pairs(words):
        return list(
            zip(words.owners, words.vocabulary.take(words.ids).to_pylist(), strict=True)
        )

    expected_words = ["Ünder", "«the»", "sea,", "you-know\xa0it"]
    assert to_pairs(split_words(texts)) == [
        *((0, word) for word in expected_words),
        (2, "!!"),
    ]
    expected_terms = ["ünder", "the", "sea", "you", "know\xa0it"]
    assert to_pairs(split_terms(texts)) == [(0, term) for term in expected_terms]


def test_word_blocks_preserve_whole_words_at_any_block_size():
    data = f" é🙂\x0btwo \n\n\x1cthree{' ' * 30}{'x' * 40}\tlast".encode()
    for block_size in range(1, len(data) + 2):
        assert sum(iter_word_blocks(data, block_size), []) == data.split()
    assert not list(iter_word_blocks(b""))
