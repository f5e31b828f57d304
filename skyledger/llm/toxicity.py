"""Toxicity scoring with a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

Each category has a linear model whose features are the hashed words and word stems of a text, plus the probabilities
of all preceding categories. Training uses out-of-fold predictions for those probabilities, so later models learn how
reliable earlier ones are on unseen texts. Scoring is a single pass over the full texts with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm.arrays import segment_sums
from skyledger.llm.batches import slice_by_bytes, map_texts
from skyledger.llm.logistic import LinearModel, SparseColumns, fit_logistic, sigmoid
from skyledger.llm.samples import sample_rows, collect_labelled_texts
from skyledger.llm.words import LETTERS_AND_DIGITS, Words, split_words

OVERALL = "toxic"
BUCKET_BITS = 22
STEM_CHARACTERS = 4

# Keywords that assign categories to texts labelled toxic, for corpora without category labels.
SEED_WORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "belittling": ("failure", "loser", "pathetic", "useless", "worthless"),
    "dehumanising": ("disgusting", "filth", "garbage", "scum", "trash", "vermin"),
}


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. ``max_rows`` (at most half per class) and ``max_bytes`` cap the labelled sample."""

    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    folds: int = 3
    lasso: float = 0.5
    ridge: float = 0.1


@dataclass(frozen=True)
class ToxicityChain:
    """Per-category models in prediction order, ending with the :data:`OVERALL` model."""

    links: dict[str, LinearModel]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict per-category probabilities. ``texts`` must not contain nulls."""
        bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
        for model in self.links.values():
            bucket_mask[model.names] = True
        words = _tokenize(texts)
        rows, buckets, values = _extract_sparse_features(words, bucket_mask)
        dense = _base_features(words.counts)
        for model in self.links.values():
            weights = np.zeros(1 << BUCKET_BITS)
            weights[model.names] = model.weights
            logits = np.bincount(rows, weights[buckets] * values, len(texts))
            dense.append(
                sigmoid(
                    logits
                    + sum(
                        weight * column
                        for weight, column in zip(model.dense_weights, dense)
                    )
                )
            )
        return dict(zip(self.links, dense[-len(self.links) :], strict=True))


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _extract_sparse_features(
    words: Words, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and log-scaled count of each feature, filtered by ``bucket_mask`` if given."""
    flat_indices = np.concatenate(
        [words.hashed(length).cells(BUCKET_BITS) for length in (None, STEM_CHARACTERS)]
    )
    if bucket_mask is not None:
        flat_indices = flat_indices[bucket_mask[flat_indices % len(bucket_mask)]]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(flat_indices, 1 << BUCKET_BITS)
    return (
        rows.astype(np.int32),
        buckets.astype(np.int32),
        np.log2(1 + counts, dtype=np.float32),
    )


def _base_features(word_counts: np.ndarray) -> list[np.ndarray]:
    """Return the intercept and a length feature, since longer texts contain more toxic-looking words by chance."""
    return [np.ones(len(word_counts)), np.log1p(word_counts / 1000)]


def fit_chain(
    texts: pa.Array, targets: Mapping[str, np.ndarray], settings: ChainSettings
) -> ToxicityChain:
    """Fit one classifier per target, in order. Target values are 0, 1, or NaN for a missing label."""
    feature_batches = [_extract_sparse_features(_tokenize(texts[:0]))]
    word_counts = np.zeros(len(texts))
    for batch in slice_by_bytes(texts):
        words = _tokenize(texts[batch])
        rows, buckets, values = _extract_sparse_features(words)
        feature_batches.append((rows + batch.start, buckets, values))
        word_counts[batch] = words.counts
    sparse = SparseColumns.of(*map(np.concatenate, zip(*feature_batches, strict=True)))
    # Assign duplicate texts to the same fold to avoid leakage into the out-of-fold predictions.
    fold_ids = texts.dictionary_encode().indices.to_numpy() % settings.folds

    models, dense = {}, _base_features(word_counts)
    for category, target in targets.items():
        fit = partial(
            fit_logistic,
            sparse,
            np.array(dense),
            target == 1,
            lasso=settings.lasso,
            ridge=settings.ridge,
        )
        is_labelled = ~np.isnan(target)
        models[category], _ = fit(is_labelled)
        if len(models) < len(targets):
            dense.append(
                np.choose(
                    fold_ids,
                    [
                        fit(is_labelled & (fold_ids != fold))[1]
                        for fold in range(settings.folds)
                    ],
                )
            )
    return ToxicityChain(models)


def _match_seed_words(
    texts: pa.Array, seed_words: Mapping[str, Sequence[str]]
) -> dict[str, np.ndarray]:
    matches = {category: np.zeros(len(texts), bool) for category in seed_words}
    for batch in slice_by_bytes(texts):
        words = _tokenize(texts[batch])
        encoded = words.encoded()
        for category, seeds in seed_words.items():
            is_seed = np.array(
                pc.is_in(encoded.dictionary, pa.array(seeds, pa.large_string()))
            )
            matches[category][batch] = (
                segment_sums(is_seed[encoded.indices.to_numpy()], words.bounds) > 0
            )
    return matches


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    labelled_categories: Sequence[str] = (),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Train a classifier chain on ``labels.toxic`` (0 or 1) and the document ``text``, joined on ``doc_id``.

    The chain starts with ``labelled_categories`` (additional 0/1 columns of ``labels``, null if unknown), continues
    with the ``seed_words`` categories (positive for toxic texts containing a seed word), and ends with ``toxic``.
    Rows with a null ``toxic`` or no matching document are ignored, and duplicate labels resolve to their maximum.
    With no labels, every probability is 0.5, so no document is rejected.
    """
    label_columns = [*labelled_categories, OVERALL]
    deduped_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*[F.max(name).alias(name) for name in label_columns])
    )
    negatives, positives = (
        sample_rows(
            deduped_labels.filter(col(OVERALL) == label),
            "doc_id",
            settings.max_rows // 2,
        )
        for label in (0, 1)
    )
    sample = collect_labelled_texts(
        documents, negatives.union(positives), settings.max_bytes
    )

    texts = sample["text"].combine_chunks()
    explicit_labels = {
        name: sample[name].to_numpy().astype(float) for name in label_columns
    }
    overall_labels = explicit_labels.pop(OVERALL)
    weak_labels = {
        category: overall_labels * has_seed
        for category, has_seed in _match_seed_words(texts, seed_words).items()
    }
    return fit_chain(
        texts, {**explicit_labels, **weak_labels, OVERALL: overall_labels}, settings
    )


def _predict_probabilities(chain: ToxicityChain) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return pa.record_batch(chain.probabilities(texts)).to_struct_array()

    return map_texts(
        "text", predict, ", ".join(f"`{category}` double" for category in chain.links)
    )


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` (``score`` exceeds ``threshold``), ``score`` and ``p_<category>`` for each row.

    Scores depend only on the full ``text``, so duplicate rows score the same and other columns are ignored. Null text
    is scored as an empty string, which has no evidence of toxicity.
    """
    probabilities = col("chances")
    return documents.select(
        "doc_id", _predict_probabilities(chain).alias("chances")
    ).select(
        "doc_id",
        (probabilities[OVERALL] > threshold).alias("toxic"),
        probabilities[OVERALL].alias("score"),
        *[
            probabilities[category].alias(f"p_{category}")
            for category in chain.links
            if category != OVERALL
        ],
    )


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, preserving all columns."""
    return documents.filter(_predict_probabilities(chain)[OVERALL] <= threshold)
