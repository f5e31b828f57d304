"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. For the remainder, each document gets an
exponential sampling key divided by its quality weight, and documents are selected in key order until the budget is met.

To avoid sorting a source in one task, keys are split into about √n ordered buckets whose sizes are prefix-summed, and
only the bucket that crosses the budget is sorted. This yields a cutoff key per source that each row is compared
against, so the texts are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from skyledger.llm.arrays import segment_sums
from skyledger.llm.batches import map_texts
from skyledger.llm.samples import uniform
from skyledger.llm.words import CASE_PRESERVING, SPACE, split_words, hash_word_bigrams
from skyledger.operators.joins import skew_safe_left_join
from skyledger.sources.scratch import materialize

MIN_QUALITY = 0.01


@dataclass(frozen=True)
class MixSettings:
    """Mixing options: ``share`` is the mix's word count relative to the corpus; ``max_epochs`` caps passes per source.

    ``quality`` names a column of sampling weights, such as a classifier score. The default is :func:`prose_quality`.
    """

    share: float = 1.0
    max_epochs: int = 3
    quality: str | None = None
    seed: int = 0


def prose_quality(texts: pa.Array) -> pa.Array:
    """Return each text's word count (``size``) and ``quality``: near 1 for prose, lower for symbols and repetition.

    Quality is the fraction of lowercase or non-ASCII letters times the fraction of words that aren't immediate repeats.
    """
    words = split_words(texts, CASE_PRESERVING)
    data = words.data[:-1]
    bounds = words.spaces[words.bounds]
    bigrams = hash_word_bigrams(words.hashed())
    letter_counts = segment_sums(
        (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), bounds, np.int32
    )
    repeat_counts = segment_sums(bigrams.hashes == 0, bigrams.bounds, np.int32)
    quality = letter_counts / np.maximum(
        segment_sums(data != SPACE, bounds, np.int32), 1
    )
    quality *= 1 - repeat_counts / np.maximum(words.counts, 1)
    return pa.record_batch({"size": words.counts, "quality": quality}).to_struct_array()


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("pool")


def _assign_sampling_keys(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each ``row`` with its ``pool``, ``size`` and ``key`` (the log of its scaled exponential variate)."""
    metrics = map_texts("text", prose_quality, "size bigint, quality double")
    quality = (
        col(settings.quality).cast("double") if settings.quality else metrics["quality"]
    )
    weight = least(
        greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY)), lit(np.finfo(float).max)
    )
    doc_key = coalesce(col("doc_id").cast("string"), "text")
    key = log(-log(uniform(doc_key, settings.seed))) - log(weight)
    return documents.select(
        struct("*").alias("row"),
        _source_join_key(),
        metrics["size"].alias("size"),
        key.alias("key"),
    )


def _allocate_budget(
    source_stats: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess until no source's target exceeds its cap."""
    cap = (max_epochs * col("source_size")).cast("double")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        capped_size, uncapped_weight = source_stats.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_size or 0)) / uncapped_weight) <= scale
        ):
            return source_stats.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _find_cutoff_keys(
    keyed_docs: DataFrame, budgets: DataFrame, max_doc_count: int
) -> DataFrame:
    """Find each source's cutoff key, where the cumulative size is closest to its remaining budget (``rest``)."""
    # The log of an exponential variate has density below 1/e regardless of the weights, so buckets stay small.
    keyed_docs = keyed_docs.withColumn(
        "bucket", floor(col("key") * math.sqrt(max_doc_count + 1))
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("pool").orderBy("bucket"))
    cutoff_buckets = (
        keyed_docs.groupBy("pool", "bucket")
        .agg(F.sum("size").alias("size"))
        .join(budgets.select("pool", "rest"), "pool")
        .withColumn("rest", col("rest") - (cumulative_size - col("size")))
        .filter((col("rest") >= 0) & (col("rest") < col("size")))
        .select("pool", "bucket", "rest")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("pool").orderBy("key"))
    return (
        skew_safe_left_join(keyed_docs, materialize(cutoff_buckets), "pool", "bucket")
        .dropna(subset="rest")
        .groupBy("pool", "key", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("rest", col("rest") - (cumulative_size - col("size")))
        .filter((col("rest") >= 0) & (col("rest") < col("size")))
        .select(
            "pool",
            col("key").alias("last_key"),
            (2 * col("rest") > col("size")).alias("takes_last"),
        )
    )


def _build_sampling_plan(
    keyed_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per source with its size, target, number of full ``epochs`` and cutoff key."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_stats = materialize(
        keyed_docs.groupBy("pool")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(
            valid_weights.groupBy(_source_join_key()).agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            "pool",
            "left",
        )
        .fillna(0.0, "weight")
    )
    total_words, max_doc_count = source_stats.agg(
        F.sum("source_size"), F.max("documents")
    ).first()
    budgets = (
        _allocate_budget(
            source_stats, settings.share * (total_words or 0), settings.max_epochs
        )
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn("rest", col("target") - col("epochs") * col("source_size"))
    )
    plan = budgets.join(
        _find_cutoff_keys(keyed_docs, budgets, max_doc_count or 0), "pool", "left"
    )
    return materialize(
        plan.select("pool", "source_size", "target", "epochs", "last_key", "takes_last")
    )


def _with_copies(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    key, cutoff_key = col("key"), col("last_key")
    is_selected = coalesce(
        (key < cutoff_key) | ((key == cutoff_key) & col("takes_last")), lit(False)
    )
    copies = when(col("size") > 0, col("epochs") + is_selected.cast("int")).otherwise(0)
    return skew_safe_left_join(keyed_docs, plan, "pool").withColumn("copies", copies)


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many times each row of ``documents`` (``doc_id``, ``text``, ``source``) appears in the mix.

    ``weights`` has ``source`` and ``weight``. Returns ``doc_id``, ``source``, ``size`` (words split on ASCII
    whitespace), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (copies times size) for every row.
    Documents are never split, so a source misses its target by at most half a document. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts get no copies.
    Null, NaN or too low quality values are clamped to :data:`MIN_QUALITY`. Duplicate rows share a sampling key and
    are selected or skipped together, as one document. Other columns are ignored; empty input returns no rows.
    """
    keyed_docs = materialize(
        _assign_sampling_keys(documents, settings).select(
            "row.doc_id", "pool", "size", "key"
        )
    )
    sampled_size = (col("copies") * col("size")).alias("taken")
    mix = _with_copies(keyed_docs, _build_sampling_plan(keyed_docs, weights, settings))
    return mix.select(
        "doc_id", "pool.source", "size", "source_size", "target", "copies", sampled_size
    )


def mix_corpus(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`: one row per copy, with all columns and a 1-based ``epoch``.

    An existing ``epoch`` column in ``documents`` is overwritten.
    """
    keyed_docs = _assign_sampling_keys(documents, settings)
    mix = _with_copies(
        keyed_docs,
        _build_sampling_plan(materialize(keyed_docs.drop("row")), weights, settings),
    )
    epochs = F.slice(
        sequence(lit(1), lit(settings.max_epochs)), 1, col("copies").cast("int")
    )
    copies = mix.select("row", explode(epochs).alias("epoch"))
    return copies.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, sorted by code point with nulls last."""
    sort_order = col("source").asc_nulls_last()
    sources = documents.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(sources.withColumn("range", spark_partition_id()))
    # This global window processes only one row per range partition, regardless of the number of sources.
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        sources.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = lit([*map(float, cycle)])[rank % len(cycle)]
    return sources.join(broadcast(offsets), "range").select(
        "source", weight.alias("weight")
    )
