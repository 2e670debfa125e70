"""Tests for URL parsing, rule matching, word segmentation and naive Bayes classification."""

import math
import random
from collections import Counter

import pytest

from matchsieve.llm.queries import URL_RULES
from matchsieve.llm.segmentation import find_best_segmentation, segment_names
from matchsieve.llm.url_filter import (
    filter_urls,
    fit_url_classifier,
    score_urls,
    with_host_and_path,
    with_matching_rule,
)
from matchsieve.operators.frames import create_local_df


def test_extracts_host_path_and_matching_rule(spark):
    cases = [
        (None, "", "", None),
        ("example.org/es/", "", "", None),
        ("https://example.org", "example.org", "", None),
        ("https://WWW.Example.ORG/ES/x?a=/b#c", "www.example.org", "/ES/x", "org/"),
        ("http://a.example.org/es/?q", "a.example.org", "/es/", "example.org/es/"),
        ("http://example.org/en/19#x", "example.org", "/en/19", "example.org/en/1"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://com/de/", "com", "/de/", "com/de/"),
        ("http://telecom/de/", "telecom", "/de/", None),
        ("http://É.com:80/fr/", "É.com:80", "/fr/", None),
        ("a?b://x.com/fr/\n://y.org/", "x.com", "/fr/\n://y.org/", "com/fr/"),
    ]
    urls_df = create_local_df(spark, (case[:1] for case in cases), "url string")
    assert (
        list(
            map(
                tuple,
                with_matching_rule(with_host_and_path(urls_df), URL_RULES).collect(),
            )
        )
        == cases
    )


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    known_words = ("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(8))
    costs = {word: rng.uniform(1, 9) for word in known_words}

    def compute_word_cost(word):
        return min(costs.get(word, math.inf), 10 + len(word) * math.log(10))

    def compute_min_cost(name):
        ends = range(1, len(name) + 1)
        return min(
            (
                compute_word_cost(name[:end]) + compute_min_cost(name[end:])
                for end in ends
            ),
            default=0,
        )

    for _ in range(50):
        name = "".join(rng.choices("aabbc", k=9))
        spans = [(start, end) for end in range(10) for start in range(end)]
        edges = [(a, b, costs[name[a:b]]) for a, b in spans if name[a:b] in costs]
        words = find_best_segmentation(name, edges, log_total=10)
        assert "".join(words) == name
        assert sum(map(compute_word_cost, words)) == pytest.approx(
            compute_min_cost(name)
        )


def test_names_are_segmented_by_word_frequency(spark):
    word_counts = {
        "now": 500,
        "here": 400,
        "no": 20,
        "where": 20,
        "cheap": 50,
        "pills": 9,
        "the": 9000,
    }
    expected = {
        "nowhere": ["now", "here"],
        "cheapqzxpills": ["cheap", "qzx", "pills"],
        "q": ["q"],
        "here" * 2000: ["here"] * 2000,
    }
    names_df = create_local_df(spark, zip(expected), "name string")
    dictionary_df = create_local_df(
        spark, word_counts.items(), "word string, count long"
    )
    assert dict(segment_names(names_df, dictionary_df).collect()) == expected


def test_naive_bayes_scores_match_formula(spark):
    url_texts = {
        1: "win win cash",
        2: "cash news",
        3: "news daily",
        4: "daily win",
        5: "win novel",
    }
    labels = {1: True, 2: False, 3: False, 4: False}
    word_rows = [
        (url_id, word) for url_id, text in url_texts.items() for word in text.split()
    ]
    words_df = create_local_df(spark, word_rows, "address long, word string")
    labels_df = create_local_df(spark, labels.items(), "address long, blocked boolean")
    model = fit_url_classifier(words_df, labels_df)

    allowed_counts, blocked_counts = (
        Counter(w for url_id, w in word_rows if labels.get(url_id) == label)
        for label in (0, 1)
    )
    for url_id, probability in score_urls(words_df, model).collect():
        likelihood_ratios = (
            (blocked_counts[w] / 3 + 0.1 / 9) / (allowed_counts[w] / 6 + 0.1 / 9)
            for w in url_texts[url_id].split()
        )
        odds = 2 / 4 * math.prod(likelihood_ratios)
        assert probability == pytest.approx(odds / (1 + odds))


def test_filter_applies_rules_first_and_falls_back_to_classifier(spark, tiny_slices):
    # The sites are fictitious.
    html = "<p>A lucky spin in the garden: recipes, travel and roads.</p><script>ro</script>"
    crawled_urls = [
        f"http://{name}.test/{n}"
        for name in ("gardenrecipes", "travel")
        for n in range(40)
    ]
    crawled_urls += [f"http://luckyspincasino.test/{n}" for n in range(20)]
    expected = {
        "http://www.BestCheapPills.test/": "block",
        "http://garden.test/freepoker/1": "block",
        "http://spinlucky.test/": "block",
        "http://roads.test/": "allow",
        "http://recipes-travel.test/": "allow",
        "http://casino.example.org/x": "allow",
        "http://garden.example.com/de/": "block",
        "://": "allow",
        None: "allow",
    }
    rows = [
        (n, url, html if n % 2 else None)
        for n, url in enumerate([*crawled_urls, *expected])
    ]
    pages_df = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    verdict_rows = filter_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS word"), URL_RULES
    ).collect()
    assert len(verdict_rows) == len(rows)
    assert {
        row.url: row.verdict for row in verdict_rows if row.url in expected
    } == expected
