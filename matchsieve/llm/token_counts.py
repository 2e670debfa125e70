"""Exact token counting that skips BPE for words known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchsieve.llm.batches import to_bytes_and_offsets, with_arrow_columns
from matchsieve.llm.columns import whole_text
from matchsieve.llm.pre_tokens import BLOCK_BYTES
from matchsieve.llm.vocabulary import MERGED_TOKEN_ID, Vocabulary


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = 1024, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length), `n_tokens`, and `over_limit` (more than `limit` tokens).

    Each special token in the text counts as one; none are inserted. Null and empty texts count as 0.
    """
    single_token_words = find_single_token_words(vocabulary)

    def count_batch(texts: pa.Array) -> tuple:
        totals = np.zeros(len(texts))
        for words in vocabulary.pre_tokenizer.blocks(texts.to_pylist()):
            counts = np.ones(len(words.vocabulary))
            bpe_indices = np.flatnonzero(
                pc.invert(pc.is_in(words.vocabulary, single_token_words))
            )
            counts[bpe_indices] = _count_bpe_tokens(
                vocabulary, words.vocabulary.take(bpe_indices)
            )
            totals += np.bincount(words.owners, counts[words.ids], len(texts))
        return pc.binary_length(texts), totals.astype(np.int64)

    schema = "n_bytes long, n_tokens long"
    with_counts = with_arrow_columns(
        documents, schema, count_batch, [whole_text(text)], BLOCK_BYTES
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def find_single_token_words(vocabulary: Vocabulary) -> pa.Array:
    """Return the special tokens and the words that encode as one token, verified by running BPE.

    Vocabulary membership is not enough: an earlier merge can span the boundary between a token's
    two parts.
    """
    regular_tokens = vocabulary.ids.keys() - vocabulary.special_ids.keys()
    words = pa.array(sorted(set(map(vocabulary.bytes_of, regular_tokens))), pa.binary())
    verified_words = words.filter(_count_bpe_tokens(vocabulary, words) == 1)
    return pa.concat_arrays(
        [verified_words, pa.array(list(vocabulary.special_ids), pa.binary())]
    )


def _count_bpe_tokens(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(words)
    tokens = vocabulary.merge(data, np.diff(offsets), np.ones(len(words), bool))
    return np.diff(np.append(0, np.cumsum(tokens != MERGED_TOKEN_ID))[offsets])
