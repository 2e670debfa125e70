"""Predefined `(spark, data_dir)` queries that each run a corpus operator on its full input table.

`data_dir` contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, quality,
toxic) and `pages.parquet` (page_id, url, html). Tokenizer files are looked up in TOKENIZER_DIR.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from matchsieve.llm.packing import chunk_documents, pack_pieces
from matchsieve.llm.quality_classifier import fit_quality_classifier, score_quality
from matchsieve.llm.quality_rules import METRIC_NAMES, apply_cascade, plan_cascade
from matchsieve.llm.secret_scan import BASE_SECRET_PATTERNS, scan_secrets
from matchsieve.llm.simhash import find_near_duplicate_groups
from matchsieve.llm.spot_matching import find_near_duplicate_clusters
from matchsieve.llm.streaming_bpe import encode_and_decode
from matchsieve.llm.token_counts import count_tokens
from matchsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from matchsieve.llm.url_filter import filter_urls
from matchsieve.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from matchsieve.operators.frames import with_exprs, ensure_min_parallelism
from matchsieve.sources.inputs import input_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
QUALITY_THRESHOLD = 0.3
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, table_name))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and grade with a model trained on `labels.toxic`."""
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and the minimum id in its near-duplicate cluster."""
    return find_near_duplicate_clusters(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out the labels of 20% of ids from training."""
    documents = _read_documents(spark, data_dir)
    model = fit_quality_classifier(
        documents,
        read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}"),
    )
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    scored_df = score_quality(documents, model)
    return scored_df.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", prediction_expr
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    documents = _read_documents(spark, data_dir)
    evaluated_df = apply_cascade(documents, plan_cascade(documents), METRIC_NAMES)
    base_failed_expr = (
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return evaluated_df.selectExpr("doc_id", *METRIC_NAMES, base_failed_expr, "kept")


def quality_rule_verdicts_sql() -> str:
    """Return the DuckDB SQL equivalent of `quality_rule_verdicts`."""
    return (files(__package__) / "quality_rule_verdicts.sql").read_text(
        encoding="utf-8"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of base kinds."""

    def build_count_expr(condition: str) -> str:
        return f"bigint(size(filter(secrets, s -> {condition})))"

    def build_spans_expr(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_names = tuple(pattern.name for pattern in BASE_SECRET_PATTERNS)
    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"{build_count_expr(f's.kind = {name!r}')} AS n_{name}"
            for name in base_names
        ),
        f"sha2({build_spans_expr(f'filter(secrets, s -> s.kind IN {base_names})')}, 256) AS base_sha256",
        f"{build_spans_expr('secrets')} AS spans",
        *(
            f"{build_count_expr(f's.verdict = {name!r}')} AS n_{name}"
            for name in ("live", "example")
        ),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))
    return encode_and_decode(_read_documents(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and byte-BPE token counts, flagging those over 1024 tokens."""
    vocabulary = Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))
    counts_df = count_tokens(_read_documents(spark, data_dir), vocabulary, limit=1024)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_expr = "lower(lpad(hex(simhash), 16, '0')) AS fingerprint"
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.selectExpr("doc_id", fingerprint_expr, "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    vocabulary = Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))
    chunks_df = chunk_documents(
        _read_documents(spark, data_dir), vocabulary, EOS_TOKEN_ID
    )
    return pack_pieces(with_exprs(chunks_df, ids_crc32="crc32(ids)").drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its URL's words."""
    classified_df = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ensure_min_parallelism(documents, "doc_id")
