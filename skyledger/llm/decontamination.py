"""Detect and drop training documents that overlap with a benchmark, using a positional inverted index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.postings import PositionalIndex, tokenize
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SLOP = 2


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's word n-grams as phrase queries. An item shorter than ``ngram_size`` yields one phrase."""
    items = benchmark.select(
        col("item_id").alias("query_id"), tokenize("text").alias("terms")
    )
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("terms", start, ngram_size))
    return items.select("query_id", explode(ngrams).alias("terms"))


def _count_newly_covered_words(condition: Column) -> Column:
    """Among matches satisfying ``condition``, count the words of each not covered by an earlier one in its document."""
    preceding_rows = (
        Window.partitionBy("slot")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max(when(condition, col("end"))).over(preceding_rows)
    return when(
        condition, greatest(col("end") - greatest("start", prev_max_end), lit(0))
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = SLOP,
) -> DataFrame:
    """Measure how much of each document's ``text`` is covered by n-grams from the ``benchmark`` items' ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact n-gram matches), ``item_ids`` (sorted ids of the
    exactly matched items), ``contaminated`` (``n_hit`` is positive and at least ``threshold_percent`` of all words) and
    ``n_near`` (words covered by matches with up to ``slop`` inserted words, including exact matches).

    Null and empty texts in either input have no words. Duplicate documents each get a row; duplicate items count once.
    An item with a null ``item_id`` contributes hits but isn't listed. An empty benchmark produces no hits. Other
    columns are ignored.
    """
    index = PositionalIndex.build(
        documents, only_terms=benchmark.select(explode(tokenize("text")))
    )
    hits = (
        index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
        .withColumns(
            {
                "n_hit": _count_newly_covered_words(col("exact")),
                "n_near": _count_newly_covered_words(lit(True)),
            }
        )
        .groupBy("slot")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.sum("n_near").alias("n_near"),
            sort_array(collect_set(when(col("exact"), col("query_id")))).alias(
                "item_ids"
            ),
        )
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )
    return (
        index.documents()
        .join(hits, "slot", "left")
        .fillna(0, ["n_hit", "n_near"])
        .withColumn("item_ids", coalesce("item_ids", array()))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            "item_ids",
            is_contaminated.alias("contaminated"),
            "n_near",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags as contaminated, preserving all columns.

    The join key is a hash of id and text, so a null or duplicate ``doc_id`` doesn't cause clean texts to be dropped.
    """
    keyed_docs = documents.select(
        xxhash64("doc_id", "text").alias("doc_id"), "text", struct("*").alias("row")
    )
    metrics = measure_contamination(
        keyed_docs, benchmark, ngram_size, threshold_percent, slop=0
    )
    contaminated_ids = materialize(metrics.filter("contaminated").select("doc_id"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).select("row.*")
