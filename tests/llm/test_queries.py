"""Tests for the built-in queries and the pipeline on sample tables, edge cases and empty input."""

import hashlib
import zlib
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchsieve.llm import queries
from matchsieve.session import run_concurrently
from tests.llm.brute_force import assert_contiguous_packing, find_base_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, make_toxic_text, prose

QUERIES = [
    queries.toxicity_grades,
    queries.spot_signature_classes,
    queries.quality_scores,
    queries.quality_rule_verdicts,
    queries.secret_spans,
    queries.bpe_digests,
    queries.token_counts,
    queries.simhash_components,
    queries.packed_pieces,
    queries.url_verdicts,
]


def run_queries(spark, data_dir, query_fns):
    def run_query(query):
        result_pdf = query(spark, str(data_dir)).toPandas()
        return result_pdf.sort_values(result_pdf.columns[0], ignore_index=True)

    return dict(
        zip(
            query_fns,
            run_concurrently(
                spark, *(partial(run_query, query) for query in query_fns)
            ),
        )
    )


def encode_token_array(tokenizer, text, suffix_ids=()):
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, *suffix_ids], "<u4"
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def results(spark, medium_tables):
    return run_queries(spark, medium_tables, QUERIES)


@pytest.fixture(scope="module")
def sample(medium_tables):
    documents, labels = (
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left").sort_values("doc_id", ignore_index=True)


def test_queries_return_one_row_per_document_without_nulls(results, sample):
    for query in set(QUERIES) - {queries.packed_pieces, queries.url_verdicts}:
        assert results[query].doc_id.equals(sample.doc_id), query.__name__
        assert results[query].notna().all(axis=None), query.__name__


def test_rule_verdicts_match_reference_sql(results, sample):
    connection = duckdb.connect()
    connection.register("documents", sample)
    expected = connection.sql(queries.quality_rule_verdicts_sql()).order("doc_id").df()
    pd.testing.assert_frame_equal(results[queries.quality_rule_verdicts], expected)


def test_quality_is_predicted_for_held_out_documents(results, sample):
    scores = results[queries.quality_scores]
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in sample.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    test_mask = scores.held_out & sample.quality.notna()
    assert (scores.predicted == sample.quality)[test_mask].mean() > 0.95


def test_toxicity_has_high_recall_and_low_false_positive_rate(results, sample):
    flagged_rate = results[queries.toxicity_grades].toxic.groupby(sample.toxic).mean()
    assert flagged_rate[1] > 0.85 and flagged_rate[0] < 0.01


def test_token_queries_match_reference_tokenizer(results, sample, byte_bpe, word_bpe):
    digests = results[queries.bpe_digests]
    tokenizer = word_bpe[1]
    for text, row in zip(sample.text[::5], digests[::5].itertuples()):
        ids = encode_token_array(tokenizer, text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(ids))
        assert row.decoded_sha256 == sha256(
            tokenizer.decode(ids.tolist(), False).encode()
        )

    ids = {
        row.doc_id: encode_token_array(byte_bpe[1], row.text, [0])
        for row in sample.itertuples()
    }
    assert list(results[queries.token_counts].n_tokens) == [
        len(token_ids) - 1 for token_ids in ids.values()
    ]
    pieces = results[queries.packed_pieces]
    assert_contiguous_packing(list(pieces.itertuples()), 2048)
    assert pieces.length.sum() == sum(map(len, ids.values()))
    assert pieces.sequence_id.nunique() < 1.005 * pieces.length.sum() / 2048
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_secret_digests_match_brute_force(results, sample):
    for text, row in zip(sample.text, results[queries.secret_spans].itertuples()):
        expected = find_base_secrets(text)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(expected)


def test_exact_duplicates_share_a_group_id(results, sample):
    components = results[queries.simhash_components]
    assert components.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    for group_ids in (
        components.component_id,
        results[queries.spot_signature_classes].class_id,
    ):
        assert (group_ids.groupby(sample.text).nunique() == 1).all()
        assert (group_ids <= sample.doc_id).all()
        assert group_ids.nunique() > 0.8 * len(sample)


def test_only_spam_hosts_are_blocked_when_no_rule_matches(results):
    unmatched = results[queries.url_verdicts].query("rule.isna()")
    assert ((unmatched.verdict == "block") == unmatched.host.str.contains("-")).all()


def test_empty_tables_produce_empty_results(spark, small_tables, tmp_path, results):
    for name in ("documents", "labels", "pages"):
        schema = pq.read_schema(Path(small_tables) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    actual = run_queries(spark, tmp_path, [*QUERIES, corpus_pipeline.run])
    assert all(result_pdf.empty for result_pdf in actual.values())
    assert all(list(actual[query]) == list(results[query]) for query in QUERIES)


def test_pipeline_applies_every_stage(spark, tmp_path, byte_bpe, monkeypatch):
    toxic_flags = [n % 5 == 0 for n in range(120)]
    texts = [make_toxic_text(n, 4 * is_toxic) for n, is_toxic in enumerate(toxic_flags)]
    # The password is a fake test value.
    secret_text = f"{prose(500)} password=k3Jd8sLq0Zx7Vb"
    long_text = prose(501, 8000)
    texts += [
        secret_text,
        long_text,
        f"{long_text} more",
        texts[1],
        prose(502).upper(),
        *EDGE_CASE_TEXTS[:5],
    ]
    colliding_columns = {
        "kept": "a",
        "toxic": "b",
        "simhash": "c",
        "secrets": "d",
        "length": "e",
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": "web" if n % 2 else None,
            "n_chars": len(text or ""),
        }
        | colliding_columns
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[2]]), tmp_path / "documents.parquet"
    )
    labels = {"doc_id": range(100), "toxic": list(map(int, toxic_flags[:100]))}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    pack_input_rows = []

    def capture_and_pack(spark, documents_df, data_dir):
        pack_input_rows.extend(row.asDict() for row in sorted(documents_df.collect()))
        return corpus_pipeline.pack(spark, documents_df, data_dir)

    stages = [*corpus_pipeline.STAGES[:-1], ("noted", capture_and_pack)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    redacted_text = f"{prose(500)} password=[REDACTED]"
    expected = [row for row, is_toxic in zip(rows, toxic_flags) if not is_toxic]
    expected += [
        rows[120] | {"text": redacted_text, "n_chars": len(redacted_text)},
        rows[121],
    ]
    assert pack_input_rows == expected
    token_counts = {
        row["doc_id"]: len(encode_token_array(byte_bpe[1], row["text"], [0]))
        for row in expected
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == token_counts
