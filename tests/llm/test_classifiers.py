"""Tests for training the toxicity and quality classifiers and scoring held-out texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from matchsieve.llm.labelled import sample_labelled_documents
from matchsieve.llm.ordinal import (
    CooMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from matchsieve.llm.quality_classifier import (
    ClassifierSettings,
    extract_feature_bags,
    fit_quality_classifier,
    score_quality,
)
from matchsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from matchsieve.operators.frames import create_local_df
from tests.llm.texts import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_toxic_text,
    prose,
    inject_words,
)


def make_junk_text(seed):
    words = prose(seed, 60).split()
    uppercased = (word.upper() + "!!" for word in words)
    pipe_delimited = (f"{word} |" for word in words)
    repeated = (word for word in words[:6] for _ in range(12))
    return " ".join([uppercased, pipe_delimited, repeated][seed % 3])


def make_labels_df(spark, label_col, labels):
    return create_local_df(spark, enumerate(labels), f"doc_id long, {label_col} int")


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (8000, 4)).astype(float)
    weights = np.array([2.0, 1.0, 0.0, 0.5])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    matrix = CooMatrix(*np.nonzero(dense), dense[dense != 0], len(dense))

    fitted_weights, fitted_thresholds = fit_cumulative_link(
        matrix, grades, 4, penalty=0.1
    )
    assert fitted_weights == pytest.approx(weights, abs=0.12)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)
    predicted_grades = exceedance_probabilities(
        matrix.times(fitted_weights), fitted_thresholds
    ).sum(axis=1)
    assert predicted_grades.mean() == pytest.approx(grades.mean(), abs=0.02)


def test_severity_increases_with_insult_count_given_binary_labels(spark):
    insult_counts = [(0, 0, 0, 0, 0, 0, 2, 3, 8, 25)[n % 10] for n in range(400)]
    texts = [make_toxic_text(n, count) for n, count in enumerate(insult_counts)]
    model = fit_toxicity_model(
        make_documents_df(spark, texts),
        make_labels_df(spark, "toxic", np.sign(insult_counts[:300])),
    )
    held_out_texts = [
        *texts[300:],
        make_toxic_text(1000, 3).upper(),
        prose(1001, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        score_toxicity(make_documents_df(spark, held_out_texts), model).collect()
    )

    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    expected_toxic = [
        *(count > 0 for count in insult_counts[300:]),
        True,
        False,
        *[False] * len(EDGE_CASE_TEXTS),
    ]
    assert [row.toxic for row in rows] == expected_toxic
    for count, grade in {0: 0, 2: 1, 8: 2, 25: 3}.items():
        severities = [
            row.expected_severity
            for row, n in zip(rows, insult_counts[300:])
            if n == count
        ]
        assert np.mean(severities) == pytest.approx(grade, abs=0.25)


def test_toxicity_model_learns_explicit_grades(spark):
    grades = [(0, 0, 0, 1, 2)[n % 5] for n in range(250)]
    texts = [
        inject_words(prose(n), [INSULTS[g]] * 2 * (g > 0), n)
        for n, g in enumerate(grades)
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, texts), make_labels_df(spark, "toxic", grades[:200])
    )
    assert (
        collect_by_doc_id(
            score_toxicity(make_documents_df(spark, texts[200:]), model), "grade"
        )
        == grades[200:]
    )


def test_predicts_non_toxic_without_positive_examples(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, "toxic", [0, None, -1, 0])
    )
    assert not any(collect_by_doc_id(score_toxicity(docs_df, model), "toxic"))


def test_quality_classifier_is_deterministic_and_accurate_on_held_out_texts(spark):
    labels = [int(n % 4 > 0) for n in range(400)]
    texts = [prose(n) if label else make_junk_text(n) for n, label in enumerate(labels)]
    settings = replace(
        ClassifierSettings(), examples_per_shard=150, steps_per_period=1500
    )
    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, "quality", labels[:300])
    model = fit_quality_classifier(docs_df, labels_df, settings=settings)
    refitted_model = fit_quality_classifier(
        docs_df.repartition(5), labels_df, settings=settings
    )
    assert (model.embeddings == refitted_model.embeddings).all()

    held_out_texts = [*texts[300:], prose(1000, 30_000), *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(
        score_quality(make_documents_df(spark, held_out_texts), model), "score"
    )
    assert [int(score >= 0.5) for score in scores[:101]] == [*labels[300:], 1]

    bags = extract_feature_bags(
        pa.array([text or "" for text in held_out_texts]), settings
    )
    exp_logits = np.exp(
        [
            weights @ model.embeddings[buckets] @ model.output
            for buckets, weights in bags
        ]
    )
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4)


def test_features_include_word_and_character_ngrams():
    (_, single_word_weights), (_, repeated_word_weights) = extract_feature_bags(
        pa.array(["añb", "añb añb"]), ClassifierSettings()
    )
    n_eos = 1
    n_words = 1
    n_ngrams = 4 + 3 + 2
    n_repeats = 1
    assert (len(single_word_weights), len(repeated_word_weights)) == (
        n_eos + n_words + n_ngrams,
        n_eos + n_words + n_ngrams + n_repeats,
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark, ["same", "same", None, "unlabelled", "twice labelled"]
    )
    labels = [(0, 0), (1, 1), (2, 0), (3, None), (4, 0), (4, 1), (None, 1), (99, 1)]
    labels_df = create_local_df(spark, labels, "doc_id long, mark int")
    sample = sample_labelled_documents(
        docs_df.union(docs_df), labels_df, "mark", max_rows=10
    ).collect()
    assert sorted(map(tuple, sample)) == [("", 0), ("same", 1), ("twice labelled", 1)]

    large_df = make_documents_df(spark, map(str, range(200)))
    assert (
        sample_labelled_documents(
            large_df, make_labels_df(spark, "mark", [1] * 200), "mark", 30
        ).count()
        == 30
    )
