"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, redact, pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
but the last preserve the input columns, regardless of their names. Empty input gives empty output.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchsieve.llm.packing import chunk_documents, pack_pieces
from matchsieve.llm.quality_rules import apply_cascade, plan_cascade
from matchsieve.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID, read_table
from matchsieve.llm.secret_scan import redact_secrets, scan_secrets
from matchsieve.llm.simhash import SimHashSettings, drop_near_duplicates
from matchsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from matchsieve.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from matchsieve.operators.frames import with_exprs, has_columns, ensure_min_parallelism
from matchsieve.session import get_shared_dir
from matchsieve.sources.files import FileSystemClient

_REQUIRED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return _apply_preserving_columns(
        docs, lambda df: apply_cascade(df, plan_cascade(df)).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    Documents with null or empty text are kept.
    """
    model = fit_toxicity_model(
        *(read_table(spark, sf_dir, table) for table in ("documents", "labels"))
    )
    return _apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("NOT toxic")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected documents. No rows are dropped."""

    def redact(df: DataFrame) -> DataFrame:
        redacted_df = redact_secrets(scan_secrets(df))
        if not has_columns(df, "n_chars"):
            return redacted_df
        return with_exprs(
            redacted_df, n_chars="if(size(secrets) > 0, length(text), n_chars)"
        )

    return _apply_preserving_columns(docs, redact)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk the documents and return each chunk's position in the packed 2048-token sequences."""
    chunks_df = chunk_documents(
        docs, Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER)), EOS_TOKEN_ID
    )
    return pack_pieces(with_exprs(chunks_df, ids_crc32="crc32(ids)").drop("ids"))


STAGES = [
    ("quality_rules", drop_junk),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each one as Parquet.

    Output goes to a new directory under `spark.checkpoint.dir`. The packing result and the final
    documents it references are retained; earlier stage outputs are deleted once consumed.
    """
    output_dir = f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = ensure_min_parallelism(read_table(spark, sf_dir, "documents"), "doc_id")
    for index, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        if 0 < index < len(STAGES) - 1:
            FileSystemClient(spark).remove_own_folder(
                f"{output_dir}/{STAGES[index - 1][0]}"
            )
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, temporarily renaming pass-through columns so it cannot overwrite them."""
    aliases = [
        name if name in _REQUIRED_COLUMNS else f"extra{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
