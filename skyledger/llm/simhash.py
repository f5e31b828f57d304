"""Near-duplicate text detection with SimHash (Charikar, STOC 2002).

Texts are read once and reduced to 64-bit fingerprints. These are deduplicated before comparison, so a group of exact
duplicates costs one row regardless of its size; :mod:`skyledger.llm.hamming_trie` links the distinct fingerprints.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from skyledger.llm.batches import map_texts
from skyledger.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from skyledger.llm.words import LOWER_CASED, split_words
from skyledger.operators.components import connected_components
from skyledger.operators.joins import skew_safe_left_join
from skyledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Small enough that the per-bit vote counts of a batch fit in uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, LOWER_CASED)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    starts = words.spaces[first_words] + 1
    ends = words.spaces[first_words + np.repeat(widths, shingle_counts)]

    data = words.data.tobytes()
    votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int32)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_end = min(batch_start + _SHINGLE_BATCH_SIZE, len(starts))
        shingles = [
            data[start:end]
            for start, end in zip(
                starts[batch_start:batch_end].tolist(),
                ends[batch_start:batch_end].tolist(),
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        votes += segment_sums(
            bits,
            np.clip(shingle_offsets, batch_start, batch_end) - batch_start,
            np.uint16,
        )
    return pa.array(np.packbits(votes > shingle_counts[:, None] // 2).view(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a bigint.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. Each shingle of ``shingle_words`` words
    (all words, if there are fewer) is hashed with XXH64. A bit is set if it is set in more than half of the hashes.
    A text with no words has fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _row_key() -> Column:
    """Build a key that sorts by ``doc_id`` with nulls last and distinguishes different texts with the same ID."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    return documents.select(
        _row_key().alias("identity"),
        simhash("text", shingle_words).alias("fingerprint"),
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and minimum ``identity``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    clusters = distinct.join(components, "fingerprint", "left")
    return clusters.withColumn("component", coalesce("component", "fingerprint"))


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return materialize(
        clusters.groupBy("component").agg(F.min("identity").alias("head"))
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` (cluster representative flag) for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest ``doc_id`` in
    the connected component. Null and empty texts have fingerprint zero and are clustered like any other. Duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(_fingerprint_documents(documents, shingle_words))
    clusters = materialize(_cluster_fingerprints(fingerprints, max_distance))
    representatives = skew_safe_left_join(
        clusters.select("fingerprint", "component"),
        _select_representatives(clusters),
        "component",
    )
    return skew_safe_left_join(
        fingerprints, materialize(representatives.drop("component")), "fingerprint"
    ).select(
        "identity.doc_id",
        "fingerprint",
        col("head.doc_id").alias("component_id"),
        (col("identity") == col("head")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`cluster_near_duplicates` cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by a content hash.
    """
    representatives = _select_representatives(
        _cluster_fingerprints(
            _fingerprint_documents(documents, shingle_words), max_distance
        )
    )
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    # A string key lets the window and the join share one shuffle. A struct key would be cast again for the join.
    return (
        documents.select(
            _row_key().cast("string").alias("head"), struct("*").alias("row")
        )
        .withColumn(
            "copy", row_number().over(Window.partitionBy("head").orderBy(tiebreaker))
        )
        .filter(col("copy") == 1)
        .join(representatives.select(col("head").cast("string")), "head", "left_semi")
        .select("row.*")
    )
