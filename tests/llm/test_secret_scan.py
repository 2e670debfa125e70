"""Tests for secret detection, ownership-based classification and redaction.

All credentials in this file are fake test values.
"""

import random

from matchsieve.llm.secret_scan import (
    BASE_SECRET_PATTERNS,
    OwnershipSettings,
    redact_secrets,
    scan_secrets,
)
from matchsieve.operators.frames import create_local_df
from tests.compare import get_physical_plan
from tests.llm.brute_force import find_base_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df, prose

ACCESS_KEY = "AKIA" + "Q7X2M9TEST4K8Z3W"
HEX_KEY = "9f2c7b1e4d8a03c6e5b7"
OPAQUE_KEY = "mk_Zt8Qw3Xy7Lp2Vn9Rs4Hj6Gk1Mq5"


def make_documents_with_source(spark, texts):
    return make_documents_df(spark, texts).selectExpr("*", "'someone' AS source")


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["token", "PassWord", "api_key", "APIKEY", "ſecret", *"=: \"'\n🙂"]
    fragments += ["é", "AKIA", "ABCDEFG", "0123abcd", "x-y_z/1.2+", ACCESS_KEY, HEX_KEY]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        HEX_KEY,
        f"é {HEX_KEY} " * 5000,
    ]
    texts += [f"{prose(1, 30_000)} secret='{HEX_KEY}'", "f" * 200_000]

    base_kinds = {pattern.name for pattern in BASE_SECRET_PATTERNS}
    secrets_per_doc = collect_by_doc_id(
        scan_secrets(make_documents_with_source(spark, texts)), "secrets"
    )
    for text, secrets in zip(texts, secrets_per_doc, strict=True):
        assert [
            (s.kind, s.start, s.end) for s in secrets if s.kind in base_kinds
        ] == find_base_secrets(text)


def test_ownership_distinguishes_examples_from_live_credentials(
    spark, tiny_slices, no_broadcasts
):
    example_key = "mk_Ab3Cd5Ef7Gh9Jk2Lm4Np6Qr8St"
    shared_key = "7c1d9e3f5a2b8c4d6e0f"
    rows = [
        (f"owner{n % 4}", f"repo{n % 8}", f"{ACCESS_KEY} {example_key}")
        for n in range(40)
    ]
    rows += [("solo", f"repo{n % 6}", f"{HEX_KEY} {OPAQUE_KEY}") for n in range(12)]
    rows += [
        ("one", "r", shared_key),
        (None, None, shared_key),
        ("solo", "r", "password=changeme-please"),
    ]
    rows += [("solo", "r", "db://app:p4ss7w0rdQ@host Bearer t0k3n.Zq8Lm2Xv7Rw5")]
    documents_df = create_local_df(
        spark, rows, "account string, project string, text string"
    )
    scanned_rows = scan_secrets(
        documents_df, OwnershipSettings("account", "project")
    ).collect()

    def summarize_secrets(row):
        return tuple(
            (s.kind, s.verdict, s.n_owners, s.n_repositories) for s in row.secrets
        )

    assert len(scanned_rows) == len(rows)
    assert set(map(summarize_secrets, scanned_rows)) == {
        (("access", "example", 4, 8),),
        (("hex", "live", 1, 6), ("opaque", "live", 1, 6)),
        (("hex", "unclear", 2, 2),),
        (("assign", "example", 1, 1),),
        (("url", "live", 1, 1), ("bearer", "live", 1, 1)),
    }


def test_opaque_key_with_one_digit_is_detected_regardless_of_digit_position(spark):
    letters = "QwErTyUiOpAsDfGhJkLzXcV"
    keys = [
        f"{letters[:position]}7{letters[position:]}"
        for position in range(1, len(letters))
    ]
    texts = [*keys, *(f"🙂 {key}." for key in keys), *(key[1:] for key in keys)]
    secrets_per_doc = collect_by_doc_id(
        scan_secrets(make_documents_with_source(spark, texts)), "secrets"
    )
    spans = [[(s.kind, s.start, s.end) for s in secrets] for secrets in secrets_per_doc]
    assert spans == [
        expected
        for expected in ([("opaque", 0, 24)], [("opaque", 2, 26)], [])
        for _ in keys
    ]


def test_redaction_replaces_only_secret_values(spark):
    cases = {
        None: None,
        "nothing here": "nothing here",
        HEX_KEY: "[REDACTED]",
        f'🙂é token = "{HEX_KEY}" \ufeff{ACCESS_KEY}\ufeff.': (
            '🙂é token = "[REDACTED]" \ufeff[REDACTED]\ufeff.'
        ),
        f"secret:xx{HEX_KEY}-{ACCESS_KEY}-yy or {OPAQUE_KEY}": "secret:[REDACTED] or [REDACTED]",
        "password=changeme-please": "password=[REDACTED]",
        f"ü {HEX_KEY}" * 3000: "ü [REDACTED]" * 3000,
    }
    scanned_df = scan_secrets(
        make_documents_with_source(spark, cases).selectExpr(
            "*", "1 AS secrets", "2 AS n", "3 AS s"
        )
    )
    assert collect_by_doc_id(redact_secrets(scanned_df), "text") == list(cases.values())
    assert "password=changeme-please" in collect_by_doc_id(
        redact_secrets(scanned_df, keep_examples=True), "text"
    )
    assert not any(
        node in get_physical_plan(redact_secrets(scanned_df))
        for node in ("Python", "Arrow")
    )
