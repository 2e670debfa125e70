"""Detect credentials in text and distinguish likely live secrets from widely copied examples.

Regex patterns extract candidates, and the distinct repositories and owners of each candidate's hash
are counted across the corpus. A value shared by many unrelated owners is a documentation example,
while a random-looking value with a single owner is probably that owner's credential.

Implemented entirely in Spark SQL. Only rows containing a candidate are materialized or shuffled.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    encode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
)

from matchsieve.llm.columns import whole_text
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    aggregate_exprs,
    unique_column_name,
)
from matchsieve.operators.joins import salted_join


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost, non-overlapping matches are candidate secrets."""

    name: str
    pattern: str
    # Capture group of the credential; must end the match. Values under `min_chars` are dropped.
    value_group: int = 0
    min_chars: int = 0
    # Substring prefilter: the pattern only runs on texts that contain one of these.
    hints: tuple[str, ...] = ("",)
    # Additional regex prefilter: a part of every match that is cheaper to search for.
    screen: str | None = None


# Matches of these patterns are always reported.
BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_chars=12,
        hints=(":", "="),
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", hints=("AKIA",)),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
# Matches of these patterns are reported only if classified as live.
EXTRA_SECRET_PATTERNS = (
    SecretPattern(
        "bearer", r"Bearer +([A-Za-z0-9+/_.~=-]+)", 1, 16, hints=("Bearer ",)
    ),
    SecretPattern("url", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 8, hints=("://",)),
    SecretPattern(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Z])[\w+/-]+={0,2}",
        # Any digit in a 24-character run has at least 12 characters on one side.
        screen=r"[0-9](?:[\w+/-]{12}|(?<=[\w+/-]{13}))",
    ),
)
SECRET_PATTERNS = (*BASE_SECRET_PATTERNS, *EXTRA_SECRET_PATTERNS)

REDACTION_MARKER = "[REDACTED]"

# Matches common placeholder values.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|123456|abcdefg|(.)\1{5}"
)
_BYTE_ORDER_MARK = "X'0000FEFF'"
_SECRET_FIELDS = "start, end, value_start, kind, verdict, n_repositories, n_owners"


@dataclass(frozen=True)
class OwnershipSettings:
    """Provenance columns, and the thresholds at which a value counts as a widely copied example.

    A repository is identified by its owner and name. Null counts as a distinct value.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` array of findings, sorted by start offset, then by `SECRET_PATTERNS` order.

    Each finding has `start`, exclusive `end` and `value_start` offsets in code points, its `kind`,
    the `n_repositories` and `n_owners` that share its value, and a `verdict`: `example` if widely
    copied or a placeholder, `live` if random-looking with a single owner, and `unclear` otherwise.
    Null and empty texts have no findings.
    """
    row_id_col = unique_column_name(documents, "row")
    findings_col = unique_column_name(documents, "found")
    has_match = reduce(
        operator.or_,
        (_matches_pattern(pattern, whole_text(text)) for pattern in SECRET_PATTERNS),
    )
    indexed = documents.filter(has_match).withColumn(
        row_id_col, monotonically_increasing_id()
    )
    matched = materialize(indexed)

    scan_input = matched.select(
        col(row_id_col).alias("row"),
        col(ownership.owner).alias("owner"),
        col(ownership.repository).alias("repository"),
        whole_text(text).alias("text"),
    )
    findings = _aggregate_findings(
        materialize(_extract_candidates(scan_input)), ownership
    ).toDF(row_id_col, findings_col)
    empty_array = array().cast(findings.schema[findings_col].dataType)
    scanned = matched.join(findings, row_id_col, "left").withColumn(
        "secrets", coalesce(findings_col, empty_array)
    )
    unmatched = documents.filter(~has_match).withColumn("secrets", empty_array)
    return unmatched.union(scanned.drop(row_id_col, findings_col))


def redact_secrets(
    scanned: DataFrame, keep_examples: bool = False, text: str = "text"
) -> DataFrame:
    """Replace the values found by `scan_secrets` with `REDACTION_MARKER`, merging overlapping spans.

    Null texts and texts without findings are unchanged. With `keep_examples`, examples are kept.
    """
    to_redact = (
        "filter(secrets, s -> s.verdict != 'example')" if keep_examples else "secrets"
    )
    starts_col, ends_col, utf32_col = (
        unique_column_name(scanned, stem) for stem in ("starts", "ends", "chars")
    )
    needs_redaction = expr(f"size({to_redact}) > 0")
    with_offsets = scanned.withColumns(
        {
            starts_col: expr(
                f"sort_array(transform({to_redact}, s -> int(s.value_start)))"
            ),
            ends_col: expr(
                f"array(0) || sort_array(transform({to_redact}, s -> int(s.end)))"
            ),
            utf32_col: when(needs_redaction, encode(whole_text(text), "UTF-32")),
        }
    )
    # With starts and ends sorted independently, the text to keep lies between an end and the next start.
    # UTF-32 has four bytes per code point, so each gap is sliced without scanning from the beginning.
    gaps = f"filter(sequence(0, size({starts_col})), n -> n IN (0, size({starts_col}))"
    gaps += f" OR {ends_col}[n] < {starts_col}[n])"
    gap_length = (
        f"coalesce(4 * (get({starts_col}, n) - {ends_col}[n]), length({utf32_col}))"
    )
    gap_bytes = f"substring({utf32_col}, 4 * {ends_col}[n] + 1, {gap_length})"
    gap_text = f"decode({_BYTE_ORDER_MARK} || {gap_bytes}, 'UTF-32')"
    redacted_text = array_join(
        expr(f"transform({gaps}, n -> {gap_text})"), REDACTION_MARKER
    )
    redacted = with_offsets.withColumn(
        text, when(needs_redaction, redacted_text).otherwise(col(text))
    )
    return redacted.drop(starts_col, ends_col, utf32_col)


def _matches_pattern(pattern: SecretPattern, text: Column) -> Column:
    passes_prefilter = reduce(operator.or_, map(text.contains, pattern.hints))
    if pattern.screen:
        passes_prefilter &= text.rlike(pattern.screen)
    return passes_prefilter & text.rlike(pattern.pattern)


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per match, with offsets from a running sum of match and gap lengths."""

    def extract_matches(index: int, pattern: SecretPattern) -> Column:
        regex = lit(pattern.pattern)
        parts = {
            "gap": split("text", regex),
            "chars": regexp_extract_all("text", regex, 0),
        }
        lengths = (transform(part, length).alias(name) for name, part in parts.items())
        values = regexp_extract_all("text", regex, pattern.value_group).alias("value")
        matches = when(
            _matches_pattern(pattern, col("text")), arrays_zip(*lengths, values)
        )
        metadata = {
            "place": index,
            "kind": pattern.name,
            "min_chars": pattern.min_chars,
        }
        literals = (lit(constant).alias(name) for name, constant in metadata.items())
        return struct(*literals, matches.alias("all"))

    id_cols = ["row", "owner", "repository"]
    by_pattern = texts.select(
        *id_cols,
        inline(
            array(*map(extract_matches, range(len(SECRET_PATTERNS)), SECRET_PATTERNS))
        ),
    )
    exploded = by_pattern.selectExpr(
        *id_cols, "place", "kind", "min_chars", "posexplode(all) AS (nth, m)"
    )
    value = col("m.value")
    with_features = exploded.filter(value.isNotNull()).withColumns(
        {
            "stride": expr("m.gap + m.chars"),
            "chars": col("m.chars"),
            "value_chars": length(value),
            "digest": unhex(sha2(value, 256)),
            "is_stand_in": value.rlike(_PLACEHOLDER_PATTERN),
            "looks_random": value.rlike("[0-9][A-Za-z]") & value.rlike("[A-Za-z][0-9]"),
        }
    )
    end_offset = F.sum("stride").over(Window.partitionBy("row", "place").orderBy("nth"))
    candidates = (
        with_features.drop("m")
        .withColumn("end", end_offset)
        .filter("value_chars >= min_chars")
    )
    spans = with_exprs(candidates, start="end - chars", value_start="end - value_chars")
    return spans.drop("nth", "stride", "chars", "value_chars", "min_chars")


def _aggregate_findings(
    candidates: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    """Collect each row's reportable findings. Counts are staged to avoid skew on common values."""
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").count()
    digest_counts = aggregate_exprs(
        by_owner.groupBy("digest"), n_repositories="sum(count)", n_owners="count(*)"
    )
    verdict = f"""CASE
        WHEN is_stand_in OR n_owners >= {ownership.example_owners}
            AND n_repositories >= {ownership.example_repositories} THEN 'example'
        WHEN n_owners = 1 AND looks_random THEN 'live'
        ELSE 'unclear' END"""
    classified = with_exprs(
        salted_join(candidates, [digest_counts], ["digest"], ["row", "start"]),
        verdict=verdict,
    )
    reported = classified.filter(
        f"place < {len(BASE_SECRET_PATTERNS)} OR verdict = 'live'"
    )
    collect_expr = (
        f"collect_list(struct(start, place, struct({_SECRET_FIELDS}) AS secret))"
    )
    return aggregate_exprs(
        reported.groupBy("row"), secrets=f"sort_array({collect_expr}).secret"
    )
