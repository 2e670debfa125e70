"""Tests for quality rule metrics, rule ordering and short-circuiting that preserves verdicts."""

import random
from collections import Counter

import numpy as np
import pytest

from matchsieve.llm.quality_rules import (
    METRIC_NAMES,
    RULES,
    CascadeStep,
    TextMeasures,
    apply_cascade,
    order_rules,
    plan_cascade,
    too_few_words,
    too_many_symbols,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df, prose

# One synthetic text per rule, each violating only that rule.
JUNK_TEXTS_BY_RULE = {
    "too_few_words": "just a few words",
    "repeated_passages": " ".join([prose(1, 30).replace("\n", "")] * 2),
    "repeated_lines": "\n".join(f"menu\nitem{n} one\nhome" for n in range(20)),
    "too_many_symbols": " | ".join(prose(2).split()),
    "shouting": prose(3).upper(),
    "odd_word_length": " ".join("x" * length for length in range(20, 40)),
    "mostly_digits": " ".join(map(str, range(1000, 1050))),
}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", (0, 0, 0, 0, 0)),
        ("é🙂\xa0x <a>\x0b#", (3, 8, 3, 0, 0)),
        ("a\n\n \n\na\na\r\n \na", (4, 4, 0, 2, 0)),
        ("x x x x x", (5, 5, 0, 0, 0)),
        ("x x x x x x", (6, 6, 0, 0, 6)),
        ("a b c d e f - a b\nc d e g A b c d e", (18, 18, 0, 0, 10)),
    ],
)
def test_metrics_match_hand_computed_values(text, expected):
    metrics = TextMeasures(text.encode())
    assert tuple(getattr(metrics, name) for name in METRIC_NAMES) == expected


@pytest.mark.parametrize(
    "distinct, length", [(1, 4), (2, 30), (6, 500), (6_000, 40_000), (10**6, 90_000)]
)
def test_repeated_word_count_matches_brute_force_across_vocabulary_sizes(
    distinct, length
):
    rng = random.Random(0)
    words = [f"w{rng.randrange(distinct)}" for _ in range(length)]
    for _ in range(length // 100):
        start = rng.randrange(length)
        words += words[start : start + rng.randint(3, 9)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }

    metrics = TextMeasures(" ".join(words).encode())
    assert (metrics.n_words, metrics.n_repeat_words) == (
        len(words),
        len(repeated_positions),
    )


def test_each_rule_rejects_only_its_junk_text_and_accepts_prose():
    for name, text in JUNK_TEXTS_BY_RULE.items():
        assert [
            rule.__name__ for rule in RULES if rule(TextMeasures(text.encode()))
        ] == [name]
    assert not any(
        rule(TextMeasures(prose(n).encode())) for rule in RULES for n in range(50)
    )


def test_rules_are_ordered_by_conditional_selectivity_per_cost():
    rules = ["slow", "quick", "same as quick", "idle"]
    costs = np.array([10, 1, 2, 0.5])
    rejection_matrix = np.array([[1, 0, 0, 0], [0, 1, 1, 0], [0, 0, 0, 0]], bool)
    steps = order_rules(rules, costs, rejection_matrix, texts=np.array([40, 20, 40]))
    assert [(step.rule, step.selectivity) for step in steps] == [
        ("quick", 0.2),
        ("slow", 0.5),
        ("idle", 0),
        ("same as quick", 0),
    ]


def test_cascade_order_adapts_to_data_without_changing_verdicts(spark):
    texts = [
        *[JUNK_TEXTS_BY_RULE["too_many_symbols"]] * 300,
        *JUNK_TEXTS_BY_RULE.values(),
        *map(prose, range(30)),
        *EDGE_CASE_TEXTS,
    ]
    documents_df = make_documents_df(spark, texts)
    cascade = plan_cascade(documents_df, sample_rows=150)
    assert cascade[0].rule is too_many_symbols and cascade[0].selectivity > 0.7

    all_metrics = [TextMeasures((text or "").encode()) for text in texts]
    expected = [not any(rule(metrics) for rule in RULES) for metrics in all_metrics]
    for steps in (cascade, cascade[::-1]):
        assert collect_by_doc_id(apply_cascade(documents_df, steps), "kept") == expected


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = (too_few_words, lambda metrics: 1 / metrics.n_words > 1)
    cascade = [CascadeStep(rule, 0, 0) for rule in rules]
    verdicts_df = apply_cascade(
        make_documents_df(spark, [None, prose(1, 50_000)]), cascade
    )
    assert collect_by_doc_id(verdicts_df, "rejected_by") == ["too_few_words", None]
