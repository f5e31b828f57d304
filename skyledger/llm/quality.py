"""A quality classifier based on supervised subword embeddings (Joulin et al., "Bag of Tricks", EACL 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. Each document's embeddings are
mean-pooled, and a softmax layer outputs class probabilities. Both layers are trained by stochastic gradient descent
on a bounded sample of labelled documents. Scoring is a single pass over the full texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm.arrays import softmax
from skyledger.llm.batches import slice_by_bytes, map_texts
from skyledger.llm.samples import sample_rows, collect_labelled_texts
from skyledger.llm.words import (
    CASE_PRESERVING,
    Features,
    split_words,
    hash_word_bigrams,
)

CLASSES = (0, 1)


@dataclass(frozen=True)
class QualitySettings:
    """Training options. ``max_rows`` and ``max_bytes`` limit the labelled sample, the only text sent to the driver.

    The epoch count is increased for small samples where ``epochs`` would give fewer than ``min_steps`` steps.
    """

    max_rows: int = 4_000
    max_bytes: int = 16 << 20
    bucket_bits: int = 19
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (3, 4)
    epochs: int = 5
    min_steps: int = 5_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    ngram_sizes: tuple[int, ...]


def _extract_features(
    texts: pa.Array, ngram_sizes: tuple[int, ...]
) -> Iterator[Features]:
    words = split_words(texts, CASE_PRESERVING)
    unigrams = words.hashed()
    yield from (unigrams, hash_word_bigrams(unigrams))
    yield from words.character_ngrams(ngram_sizes)


def compute_feature_frequencies(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    bits = settings.bucket_bits
    for row_slice in slice_by_bytes(texts):
        packed_keys = np.concatenate(
            [
                features.cells(bits)
                for features in _extract_features(
                    texts[row_slice], settings.ngram_sizes
                )
            ]
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        splits = np.searchsorted(
            packed_keys >> bits, np.arange(1, row_slice.stop - row_slice.start)
        )
        for buckets, bucket_counts in zip(
            np.split(packed_keys % (1 << bits), splits),
            np.split(counts, splits),
            strict=True,
        ):
            yield buckets.astype(np.int32), (
                bucket_counts / max(bucket_counts.sum(), 1)
            ).astype(np.float32)


def fit_sgd(
    texts: pa.Array, labels: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Minimise cross-entropy with per-document SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, len(CLASSES))
    ).astype(np.float32)
    biases = np.zeros(len(CLASSES), np.float32)
    # Viewing each row as a single element makes embedding updates several times faster.
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()

    examples = list(compute_feature_frequencies(texts, settings))
    epochs = max(settings.epochs, settings.min_steps // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        learning_rate = settings.learning_rate * (1 - step / len(order))
        buckets, frequencies = examples[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = softmax(doc_embedding @ weights + biases)
        error[labels[example_idx]] -= 1
        if len(buckets):
            # Divide by the sum of squared frequencies so a step moves the mean equally for long and short texts.
            vectors -= np.outer(
                weights @ error,
                frequencies * (learning_rate / (frequencies @ frequencies)),
            ).T
            row_view.put(buckets, vectors.view(row_view.dtype))
        weights -= learning_rate / settings.dimensions * np.outer(doc_embedding, error)
        biases -= learning_rate / settings.dimensions * error
    return QualityModel(embeddings, weights, biases, settings.ngram_sizes)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document ``text``, joined on ``doc_id``.

    Null, invalid and unmatched labels are ignored; if a document has several labels, the highest is used.
    With no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .filter(col("quality").isin(*CLASSES))
    )
    sampled_labels = sample_rows(
        valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality")),
        "doc_id",
        settings.max_rows,
    )
    sample = collect_labelled_texts(documents, sampled_labels, settings.max_bytes)
    return fit_sgd(
        sample["text"].combine_chunks(),
        sample["quality"].to_numpy().astype(int),
        settings,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for every row; other columns are ignored.

    The score depends only on the full ``text``, so duplicate rows get equal scores. A null or empty text has a zero
    embedding and is scored by the biases alone.
    """
    # Mean pooling and the output layer are both linear, so broadcast per-bucket logits instead of the embeddings.
    bucket_logits = documents.sparkSession.sparkContext.broadcast(
        model.weights.T @ model.embeddings.T
    )
    biases = model.biases
    ngram_sizes = model.ngram_sizes

    def score_batch(texts: pa.Array) -> pa.Array:
        logit_sums = np.zeros((len(texts), len(CLASSES)))
        feature_counts = np.zeros(len(texts))
        for features in _extract_features(texts, ngram_sizes):
            logit_sums += features.totals(bucket_logits.value)
            feature_counts += features.counts
        return pa.array(
            softmax(logit_sums / np.maximum(feature_counts, 1)[:, None] + biases)[:, 1]
        )

    return documents.select(
        "doc_id", map_texts("text", score_batch, "double").alias("score")
    )
