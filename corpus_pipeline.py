"""Build a training mix from raw documents: drop toxic, duplicate and contaminated texts, redact PII and mix sources.

Each stage takes the session, the previous stage's output and the input table directory. Its result is checkpointed as
Parquet on shared storage, so losing an executor only requires rerunning its in-flight tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.mixing import cyclic_weights, mix_corpus
from skyledger.llm.personal_data import redact_personal_data
from skyledger.llm.queries import SOURCE_WEIGHTS
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.tables import read_table
from skyledger.llm.toxicity import drop_toxic, train_toxicity
from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on the labelled data. Null and empty texts are kept."""
    classifier = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, classifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark n-grams. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by ``epoch``. Texts without words are dropped."""
    return mix_corpus(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Extra columns pass through unchanged.

    Each checkpoint is deleted once the next is written, so at most two copies of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = Folder(spark, new_scratch_path(spark))
    prev_stage = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir.path}/{name}")
        if prev_stage:
            scratch_dir.remove(prev_stage)
        docs = spark.read.parquet(f"{scratch_dir.path}/{name}")
        prev_stage = name
    return docs
