"""URL filtering with explicit allow/block rules and a classifier as the fallback.

The host and path are tokenized, with concatenated names segmented into words, and scored with
multinomial naive Bayes. The model is weakly supervised on the crawl itself: URLs containing a seed
word are labelled as blocked, so it also learns words that co-occur with the seeds. All counts are
stored in DataFrames and cover every page.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    unhex,
    when,
)

from matchsieve.llm.columns import whole_text
from matchsieve.llm.segmentation import MAX_WORD_CHARS, MIN_WORD_CHARS, segment_names
from matchsieve.operators.frames import (
    with_exprs,
    create_local_df,
    materialize,
    aggregate_exprs,
    unique_column_name,
)
from matchsieve.operators.joins import salted_join

# Words that indicate gambling, adult, drug, fraud and advertising sites.
BLOCKLIST_SEED_WORDS = (
    *"bets betting casino gambling jackpot poker roulette slots".split(),
    *"adult escort hentai nsfw porn xxx".split(),
    *"cialis pills steroids viagra".split(),
    *"keygen malware payday phishing scam spam warez".split(),
    *"ads adserver popunder".split(),
)
# Words that are common in URLs, even if they never appear in page text.
COMMON_URL_WORDS = (
    *"www com net org edu gov info html php index example".split(),
    *"app best blog book buy cheap city click cloud club daily data deals docs farm forum".split(),
    *"free games health help home hot live mail market media money music my news online".split(),
    *"page play school search shop site sport store tech the top track travel video web".split(),
    *"wiki win world".split(),
)

# Pseudocount added to each word above, as a fraction of all word occurrences.
_LISTED_WORD_SHARE = 1e-3
_SMOOTHING = 0.1
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HTML_MARKUP_PATTERN = r"(?s)<(script|style)\b.*?(</\1|$)|<[^<>]*>"


@dataclass(frozen=True)
class UrlClassifier:
    """The prior log odds of blocking a URL, and the `weight` that each `word` adds to them."""

    prior: float
    weights: DataFrame


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seed_words: Sequence[str] = BLOCKLIST_SEED_WORDS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` columns to `pages`.

    Requires `page_id`, `url` and `html` columns. `rules` maps a host and path prefix, such as
    `example.org/es/`, to `allow` or `block`. If no rule matches, a URL is blocked when its
    probability exceeds 0.5. A URL with no words, such as a null `url`, has probability 0. A null
    `html` adds nothing to the segmentation dictionary.
    """
    parsed_df = with_matching_rule(with_host_and_path(pages), rules)
    key_col = unique_column_name(pages, "address")
    probability_col = unique_column_name(pages, "probability")
    keyed_df = parsed_df.withColumn(key_col, unhex(md5(concat("host", "path"))))
    urls = keyed_df.select(col(key_col).alias("address"), "host", "path").distinct()

    words = tokenize_urls(
        urls, count_words(parsed_df, [*COMMON_URL_WORDS, *seed_words])
    )
    labels = words.groupBy("address").agg(
        F.max(col("word").isin(*seed_words)).alias("blocked")
    )
    scores = score_urls(words, fit_url_classifier(words, labels)).toDF(
        key_col, probability_col
    )

    scored_df = salted_join(keyed_df, [scores], [key_col], ["page_id"], "left")
    probability = coalesce(probability_col, lit(0.0))
    verdict_map = create_map(*(lit(part) for rule in rules.items() for part in rule))
    rule_verdict = verdict_map.cast("map<string, string>")[col("rule")]
    verdict = coalesce(
        rule_verdict, when(probability > 0.5, "block").otherwise("allow")
    )
    result_df = scored_df.withColumns(
        {"block_probability": probability, "verdict": verdict}
    )
    return result_df.drop(key_col, probability_col)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path`. Both are empty if `url` has no `://`."""
    host, path = (
        regexp_extract(whole_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    return pages.withColumns({"host": lowercase_host, "path": path})


def with_matching_rule(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest `rule` that matches the host or a parent domain, and a prefix of the path."""

    def match_rule(rule: str) -> Column:
        domain, slash, prefix = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{domain}")
        return when(in_domain & col("path").startswith(slash + prefix), rule)

    longest_first = sorted(rules, key=len, reverse=True)
    null_rule = lit(None).cast("string")
    return pages.withColumn(
        "rule", coalesce(*map(match_rule, longest_first), null_rule)
    )


def count_words(pages: DataFrame, boosted_words: Sequence[str]) -> DataFrame:
    """Count the pages whose visible text has each `word`, adding a pseudocount to `boosted_words`.

    A page's own host name is excluded; otherwise it would count as a word and never be segmented.
    """
    visible_text = regexp_replace(whole_text("html"), _HTML_MARKUP_PATTERN, " ")
    tokens = regexp_extract_all(visible_text, lit(f"[A-Za-z]{{{MIN_WORD_CHARS},}}"), 0)
    non_host_tokens = array_except(tokens, split("host", "[^a-z]+"))
    words = pages.select(explode(non_host_tokens).alias("word")).filter(
        f"length(word) <= {MAX_WORD_CHARS}"
    )
    counts = materialize(words.groupBy(lower("word").alias("word")).count())

    total = aggregate_exprs(counts, total="sum(count)").first().total or 0
    pseudocount = math.floor(total * _LISTED_WORD_SHARE) + 1
    pseudocounts = [(word, pseudocount) for word in boosted_words]
    combined_df = counts.union(
        create_local_df(pages.sparkSession, pseudocounts, "word string, count long")
    )
    return materialize(aggregate_exprs(combined_df.groupBy("word"), count="sum(count)"))


def tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return an (`address`, `word`) row for each word in the `host` and `path` of distinct URLs."""
    letter_runs = "regexp_extract_all(host || path, '[A-Za-z]+', 0)"
    raw_names = urls.selectExpr("address", f"explode({letter_runs}) AS name")
    names = materialize(with_exprs(raw_names, name="lower(name)"))
    segments = segment_names(materialize(names.select("name").distinct()), word_counts)
    segmented_df = salted_join(names, [segments], ["name"], ["address"])
    return materialize(segmented_df.selectExpr("address", "explode(words) AS word"))


def fit_url_classifier(words: DataFrame, labels: DataFrame) -> UrlClassifier:
    """Fit naive Bayes on the output of `tokenize_urls` and a `blocked` label per `address`.

    If either class has no examples, all word weights are 0 and only the prior applies.
    """
    class_count_exprs = {
        "blocked": "count_if(blocked)",
        "allowed": "count_if(NOT blocked)",
    }
    word_counts = materialize(
        aggregate_exprs(
            words.join(labels, "address").groupBy("word"), **class_count_exprs
        )
    )
    class_counts = aggregate_exprs(labels, **class_count_exprs).first()
    totals = aggregate_exprs(
        word_counts, blocked="sum(blocked)", allowed="sum(allowed)"
    ).first()

    # Smooth each class in proportion to its size so that rare words aren't biased towards either.
    weight_expr = "0D"
    if totals.blocked and totals.allowed:
        smoothing = _SMOOTHING / (totals.blocked + totals.allowed)
        log_blocked, log_allowed = (
            f"ln({name} / {totals[name]}D + {smoothing}D)" for name in class_count_exprs
        )
        weight_expr = f"{log_blocked} - {log_allowed}"
    prior = math.log((class_counts.blocked + 1) / (class_counts.allowed + 1))
    return UrlClassifier(
        prior, word_counts.selectExpr("word", f"{weight_expr} AS weight")
    )


def score_urls(words: DataFrame, model: UrlClassifier) -> DataFrame:
    """Compute `block_probability` per `address` from `tokenize_urls` output, ignoring unseen words."""
    weighted_df = salted_join(words, [model.weights], ["word"], ["address"], "left")
    log_odds = f"{model.prior}D + coalesce(sum(weight), 0)"
    return aggregate_exprs(
        weighted_df.groupBy("address"),
        block_probability=f"1 / (1 + exp(-({log_odds})))",
    )
