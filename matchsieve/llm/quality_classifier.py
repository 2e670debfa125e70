"""Text classifier based on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Each word contributes these features: the word itself, its character n-grams, and a marker if it
repeats the previous word. Features are hashed to learned embeddings, which are averaged per text
and fed to a softmax. Case and punctuation are preserved because they are strong quality signals.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from matchsieve.llm.batches import (
    chunk_by_size,
    expand_ranges,
    to_bytes_and_offsets,
    with_arrow_columns,
)
from matchsieve.llm.columns import whole_text
from matchsieve.llm.labelled import sample_labelled_documents
from matchsieve.llm.words import (
    TokenizedTexts,
    extend_hashes,
    hash_strings,
    split_words,
)

# Reserved buckets for the end-of-text and repeated-word features.
_END, _REPEAT = range(2)
_NUM_CLASSES = 2
_TRAINING_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters."""

    # Maximum number of labelled texts used for training.
    max_examples: int = 12_000
    bucket_bits: int = 17
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    # Each shard runs SGD independently; the models are averaged after every round (period).
    examples_per_shard: int = 2_000
    periods: int = 3
    steps_per_period: int = 4_000
    learning_rate: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class SubwordClassifier:
    """Per-bucket embeddings and the output matrix that maps a text's mean embedding to logits."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: ClassifierSettings


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Train on a sample of labelled documents, where `label_col` is 1 for good and 0 for bad.

    Runs stochastic gradient descent in parallel tasks with periodic model averaging. Training
    depends only on the examples and the seed, so task retries and reruns produce the same model.
    With no examples, the model scores every text 0.5.
    """
    examples_df = sample_labelled_documents(
        documents, labels, label_col, settings.max_examples, settings.seed
    )
    shard_count = math.ceil(examples_df.count() / settings.examples_per_shard)
    hashed_df = examples_df.withColumn("lot", xxhash64("text"))
    sharded_df = hashed_df.withColumn("shard", pmod("lot", lit(shard_count)))

    rng = np.random.default_rng(settings.seed)
    embedding_shape = (2**settings.bucket_bits, settings.dimensions)
    output_weights = rng.normal(size=(settings.dimensions, _NUM_CLASSES)).astype(
        np.float32
    )
    model = SubwordClassifier(
        np.zeros(embedding_shape, np.float32), output_weights, settings
    )
    for round_index in range(settings.periods if shard_count else 0):
        model = _run_training_round(sharded_df, model, round_index)
    return model


def score_quality(
    documents: DataFrame, model: SubwordClassifier, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1. Null or empty texts use only the `_END` feature."""
    # Averaging and the output layer are linear, so each bucket's logit margin can be precomputed.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    settings = model.settings

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        word_indices, buckets = _extract_word_features(words.vocabulary, settings)
        word_margins = np.bincount(word_indices, margins[buckets])[words.ids]
        feature_counts = np.bincount(word_indices)[words.ids]
        is_repeat = _repeated_word_mask(words)
        total_margin = np.bincount(
            words.owners, word_margins + is_repeat * margins[_REPEAT], len(texts)
        )
        num_features = np.bincount(words.owners, feature_counts + is_repeat, len(texts))
        return [
            np.exp(
                -np.logaddexp(0, -(total_margin + margins[_END]) / (num_features + 1))
            )
        ]

    return with_arrow_columns(
        documents, "score double", score_batch, [whole_text(text_col)]
    )


def extract_feature_bags(
    texts: pa.Array, settings: ClassifierSettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    words = split_words(texts)
    word_indices, buckets = _extract_word_features(words.vocabulary, settings)
    buckets = buckets[np.argsort(word_indices, kind="stable")]
    feature_counts = np.bincount(word_indices)
    starts = np.cumsum(feature_counts) - feature_counts
    is_repeat = _repeated_word_mask(words)

    bags = []
    for start, end in pairwise(
        np.searchsorted(words.owners, np.arange(len(texts) + 1))
    ):
        word_ids = words.ids[start:end]
        markers = np.repeat(np.int32([_END, _REPEAT]), [1, is_repeat[start:end].sum()])
        features = np.append(
            buckets[expand_ranges(starts[word_ids], feature_counts[word_ids])[1]],
            markers,
        )
        unique_buckets, counts = np.unique(features, return_counts=True)
        bags.append((unique_buckets, (counts / len(features)).astype(np.float32)))
    return bags


def _run_training_round(
    sharded_df: DataFrame, model: SubwordClassifier, round_index: int
) -> SubwordClassifier:
    def train_shard(examples: pa.Table) -> pa.Table:
        embeddings, output_weights = _run_local_sgd(
            model, examples.sort_by("lot"), round_index
        )
        serialized_weights = {
            "embeddings": [embeddings.tobytes()],
            "output": [output_weights.tobytes()],
        }
        return pa.table({"shard": examples["shard"][:1], **serialized_weights})

    def average_weights(name: str) -> np.ndarray:
        total = sum(
            np.frombuffer(value.as_buffer(), np.float32) for value in shard_models[name]
        )
        return (total / len(shard_models)).reshape(getattr(model, name).shape)

    schema = "shard long, embeddings binary, output binary"
    shard_models = (
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .toArrow()
        .sort_by("shard")
    )
    return SubwordClassifier(
        average_weights("embeddings"), average_weights("output"), model.settings
    )


def _run_local_sgd(
    model: SubwordClassifier, examples: pa.Table, round_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one round of single-example SGD on the cross-entropy loss.

    The learning rate decays linearly to 0 over all rounds.
    """
    settings = model.settings
    embeddings = model.embeddings.copy()
    output_weights = model.output.copy()
    texts = examples["text"].combine_chunks()
    spans = chunk_by_size(pc.binary_length(texts).to_numpy(), _TRAINING_SLICE_BYTES)
    bags = [
        bag
        for start, end in spans
        for bag in extract_feature_bags(texts[start:end], settings)
    ]
    targets = np.eye(_NUM_CLASSES, dtype=np.float32)[
        np.clip(examples["label"].to_numpy(), 0, 1)
    ]

    num_steps = settings.steps_per_period
    example_order = np.resize(
        np.random.default_rng([settings.seed, round_index]).permutation(len(bags)),
        num_steps,
    )
    for step, example_index in enumerate(example_order.tolist()):
        learning_rate = settings.learning_rate * (
            1 - (round_index + step / num_steps) / settings.periods
        )
        buckets, frequencies = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output_weights
        exp_logits = np.exp(logits - logits.max())
        scaled_error = learning_rate * (
            targets[example_index] - exp_logits / exp_logits.sum()
        )
        embeddings[buckets] = (
            vectors + frequencies[:, None] @ (output_weights @ scaled_error)[None]
        )
        output_weights += np.outer(mean_embedding, scaled_error)
    return embeddings, output_weights


def _extract_word_features(
    words: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every feature of the distinct `words`."""
    bracketed = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    utf32_bytes = (
        to_bytes_and_offsets(bracketed)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
    word_ids = np.arange(len(words), dtype=np.int32)
    char_to_word = np.repeat(word_ids, pc.utf8_length(bracketed).to_numpy())

    word_indices = [word_ids]
    hashes = [hash_strings(words)]
    ngram_hashes = code_points
    for ngram_size in range(2, settings.longest_ngram + 1):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], code_points[ngram_size - 1 :])
        if ngram_size >= settings.shortest_ngram:
            within_word = (
                char_to_word[ngram_size - 1 :] == char_to_word[: len(ngram_hashes)]
            )
            word_indices.append(char_to_word[ngram_size - 1 :][within_word])
            hashes.append(ngram_hashes[within_word])
    buckets = (np.concatenate(hashes) >> np.uint64(64 - settings.bucket_bits)).astype(
        np.int32
    )
    return np.concatenate(word_indices), np.maximum(buckets, _REPEAT + 1)


def _repeated_word_mask(words: TokenizedTexts) -> np.ndarray:
    return (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
