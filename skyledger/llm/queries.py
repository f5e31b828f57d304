"""Queries that run each operator with its production parameters on the full input table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.llm.decontamination import measure_contamination
from skyledger.llm.embedding_dedup import cluster_embeddings
from skyledger.llm.language import identify_languages, train_language_model
from skyledger.llm.mixing import cyclic_weights, plan_mix
from skyledger.llm.personal_data import PII_TYPES, find_personal_data
from skyledger.llm.quality import score_quality, train_quality
from skyledger.llm.simhash import cluster_near_duplicates
from skyledger.llm.tables import read_table
from skyledger.llm.tokens import count_tokens
from skyledger.llm.toxicity import score_toxicity, train_toxicity
from skyledger.llm.url_filter import ALLOW, BLOCK, classify_urls

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched item IDs."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-category probabilities."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, train_toxicity(documents, read_table(spark, data_dir, "labels"))
    )


def url_rules(spark: SparkSession) -> DataFrame:
    """Return :data:`URL_RULES` as a DataFrame."""
    rules = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rules))
        .toDF("host", "path", "verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL, falling back to its aliases."""
    return classify_urls(read_table(spark, data_dir, "pages"), url_rules(spark))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster, computed within its label."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on all documents."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with per-type counts and a digest of the unobfuscated spans."""

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_plain_spans, PII_TYPES),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (size("spans") - size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    mix = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
