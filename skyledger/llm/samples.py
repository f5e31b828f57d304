"""Deterministic sampling and size-bounded samples for model training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.llm.texts import sanitize_text
from skyledger.sources.scratch import materialize


def uniform(key: Column | str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2.0**52


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Uniformly sample at most ``max_rows`` rows by their unique ``key``, independently of partitioning."""
    sample_key = uniform(key, seed=1)
    # Pre-filter so that each of many partitions doesn't contribute its own ``max_rows`` rows to the global limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key <= fraction).orderBy(sample_key, key).limit(max_rows)


def collect_labelled_texts(
    documents: DataFrame, sampled_labels: DataFrame, max_bytes: int
) -> pa.Table:
    """Join a :func:`sample_rows` result to its full ``text`` on ``doc_id`` and collect up to ``max_bytes`` of text.

    Sampled IDs with no matching document are dropped. For duplicate IDs, the lexicographically smallest text is used.
    """
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = materialize(
        texts.groupBy(sampled_labels.columns).agg(
            F.min(sanitize_text("text")).alias("text")
        )
    )
    sample_key = uniform("doc_id", seed=2).alias("lot")
    text_bytes = octet_length("text").alias("size")
    sample = sample.filter(text_bytes <= max_bytes)
    sizes = sample.select(sample_key, text_bytes).toArrow().sort_by("lot")
    keys_within_budget = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return (
        sample.filter(sample_key <= float(keys_within_budget.max(initial=0)))
        .toArrow()
        .sort_by("doc_id")
    )
