"""Toxicity scoring with ordinal regression on bag-of-words features.

There is no built-in word list. The features are words and word stems. Spark selects those that are
much more frequent in toxic examples than in clean ones, and the regression fits their weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchsieve.llm.batches import to_list_array, with_arrow_columns
from matchsieve.llm.columns import whole_text
from matchsieve.llm.labelled import sample_labelled_documents
from matchsieve.llm.ordinal import (
    CooMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from matchsieve.llm.words import hash_strings, split_terms
from matchsieve.operators.frames import with_exprs, aggregate_exprs

_STEM_LENGTHS = (5, 7)
# Counts in longer texts are normalized to this many words, so incidental hits don't accumulate.
_RATE_WORDS = 1000


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a toxicity model."""

    # Limits on the number of training examples and selected features.
    max_examples: int = 20_000
    max_features: int = 2_000
    # Minimum number of toxic examples containing a feature, and minimum toxic-to-clean rate ratio.
    min_toxic_examples: int = 2
    min_rate_ratio: float = 12.0
    penalty: float = 0.3
    # With binary labels, a toxic example moves up one grade at each of these counts of words that
    # match a selected feature: from 1 (mild) to 2 (strong) and 3 (severe).
    grade_steps: tuple[int, ...] = (5, 15)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a sample of documents. `label_col` is 0 for clean, or a grade of 1 or more.

    Negative labels are treated as 0. With no toxic examples, the model predicts every text as clean.
    """
    examples = sample_labelled_documents(
        documents, labels, label_col, settings.max_examples
    )
    features = _select_top_features(examples, settings)

    def featurize(texts: pa.Array) -> tuple:
        matrix, matched_word_counts = _build_feature_matrix(texts, features)
        entries = (
            to_list_array(array, matrix.rows, len(texts))
            for array in (matrix.columns, matrix.values)
        )
        return *entries, matched_word_counts

    schema = "columns array<int>, values array<double>, telling_words double"
    featurized_df = with_arrow_columns(examples, schema, featurize, [col("text")])
    table = with_exprs(featurized_df, text="xxhash64(text)").toArrow().sort_by("text")
    entries = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    matrix = CooMatrix(
        pc.list_parent_indices(table["columns"]).to_numpy(), *entries, len(table)
    )

    grades = np.maximum(table["label"].to_numpy(), 0)
    if grades.max(initial=0) == 1:
        grades *= 1 + np.searchsorted(
            settings.grade_steps, table["telling_words"], side="right"
        )
    weights, thresholds = fit_cumulative_link(
        matrix, grades, len(features), settings.penalty
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], thresholds)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    cutoff: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `toxic_probability`, `expected_severity`, the median `grade` and `toxic`.

    A text is toxic if the probability of a grade above 0 is at least `cutoff`. Null and empty texts
    have no features and get the model's minimum scores.
    """

    def score_batch(texts: pa.Array) -> tuple:
        matrix, _ = _build_feature_matrix(texts, model.features)
        exceedance = exceedance_probabilities(
            matrix.times(model.weights), model.thresholds
        )
        return (
            exceedance[:, 0],
            exceedance.sum(axis=1),
            (exceedance >= 0.5).sum(axis=1),
            exceedance[:, 0] >= cutoff,
        )

    schema = (
        "toxic_probability double, expected_severity double, grade int, toxic boolean"
    )
    return with_arrow_columns(documents, schema, score_batch, [whole_text(text_col)])


def _select_top_features(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Select the features that contribute most to the divergence of toxic from clean examples."""
    num_toxic, num_clean = aggregate_exprs(
        examples, t="count_if(label > 0)", c="count_if(label <= 0)"
    ).first()
    features_df = with_arrow_columns(
        examples, "features array<long>", _extract_feature_sets, [col("text")]
    )
    by_feature = features_df.selectExpr(
        "label", "explode(features) AS feature"
    ).groupBy("feature")
    counts_df = aggregate_exprs(
        by_feature, toxic="count_if(label > 0)", clean="count_if(label <= 0)"
    )
    ratios_df = with_exprs(
        counts_df,
        ratio=f"toxic / {num_toxic + 1}D / ((clean + 0.5D) / {num_clean + 1}D)",
    )
    candidates_df = ratios_df.filter(
        f"toxic >= {settings.min_toxic_examples} AND ratio >= {settings.min_rate_ratio}D"
    )
    top_df = candidates_df.orderBy(expr("-toxic * ln(ratio)"), "feature").limit(
        settings.max_features
    )
    return np.sort(np.array([row.feature for row in top_df.collect()], np.int64))


def _hash_term_features(terms: pa.Array) -> np.ndarray:
    """Return one row per term with the hashes of the term and its stems."""
    stems = (
        pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
        for length in _STEM_LENGTHS
    )
    stem_hashes = (
        ~hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems
    )
    return np.column_stack([hash_strings(terms), *stem_hashes]).view(np.int64)


def _extract_feature_sets(texts: pa.Array) -> list[list[np.ndarray]]:
    terms = split_terms(texts)
    features = _hash_term_features(terms.vocabulary)[terms.ids]
    text_offsets = np.searchsorted(terms.owners, np.arange(1, len(texts)))
    return [list(map(np.unique, np.split(features, text_offsets)))]


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[CooMatrix, np.ndarray]:
    """Return log-scaled counts of `features` and the number of matching words for each text."""
    terms = split_terms(texts)
    hashes = _hash_term_features(terms.vocabulary)
    columns = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    columns = columns.reshape(hashes.shape)
    has_feature = (columns >= 0).any(axis=1)[terms.ids]
    text_ids = terms.owners[has_feature]
    feature_ids = columns[terms.ids[has_feature]]

    num_columns = max(len(features), 1)
    flat_indices, counts = np.unique(
        (text_ids[:, None] * num_columns + feature_ids)[feature_ids >= 0],
        return_counts=True,
    )
    scales = _RATE_WORDS / np.maximum(
        np.bincount(terms.owners, minlength=len(texts)), _RATE_WORDS
    )
    rows = flat_indices // num_columns
    matrix = CooMatrix(
        rows, flat_indices % num_columns, np.log2(1 + counts * scales[rows]), len(texts)
    )
    return matrix, np.bincount(text_ids, minlength=len(texts)) * scales
