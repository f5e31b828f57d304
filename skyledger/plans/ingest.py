"""Ingestion jobs that write valid rows to a target table and invalid rows to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators.checks import DataCheckFailed
from skyledger.operators.staging import get_rejected_observations, filter_valid_readings
from skyledger.settings import DEFAULT_BOUNDS, TemperatureBounds
from skyledger.sources.csv_extract import RAW_RECORD, read_extract
from skyledger.sources.feed import unpack_messages
from skyledger.sources.published import DatePartitions, PublishedTable
from skyledger.sources.scratch import materialize


def split_observations(
    observations: DataFrame, output_dir: str, bounds: TemperatureBounds = DEFAULT_BOUNDS
) -> tuple[DataFrame, DataFrame]:
    """Write the rows accepted and rejected by staging, reconcile their counts with the source, and return both."""
    spark = observations.sparkSession
    accepted_table = PublishedTable(spark, f"{output_dir}/accepted_observations")
    rejected_table = PublishedTable(spark, f"{output_dir}/rejected_observations")
    accepted_table.replace(filter_valid_readings(observations, bounds))
    rejected_table.replace(get_rejected_observations(observations, bounds))
    stored_count = accepted_table.read().count() + rejected_table.read().count()
    source_count = observations.count()
    if stored_count != source_count:
        raise DataCheckFailed(
            f"the source has {source_count} rows, but {stored_count} were stored"
        )
    return accepted_table.read(), rejected_table.read()


def load_extract(
    spark: SparkSession, extract_path: str, output_dir: str, line_sep: str = "\n"
) -> tuple[DataFrame, DataFrame]:
    """Load a CSV extract of the source. Return the loaded rows and the raw text of malformed records."""
    target_table = PublishedTable(spark, f"{output_dir}/extract_observations")
    quarantine_table = PublishedTable(spark, f"{output_dir}/extract_quarantine")
    # Parse all columns once: with column pruning, Spark would only detect malformed values in the selected fields.
    records = materialize(read_extract(spark, extract_path, line_sep))
    target_table.replace(records.filter(col(RAW_RECORD).isNull()).drop(RAW_RECORD))
    quarantine_table.replace(
        records.filter(col(RAW_RECORD).isNotNull()).select(RAW_RECORD)
    )
    return target_table.read(), quarantine_table.read()


class FeedLoad:
    """Loader that stores readings parsed from provider messages and quarantines unparseable messages."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        partitioning = DatePartitions("fetch_date", "day")
        self.readings = PublishedTable(
            spark, f"{output_dir}/feed_readings", partitioning
        )
        self.quarantine = PublishedTable(
            spark, f"{output_dir}/feed_quarantine", partitioning
        )

    def load(self, messages: DataFrame) -> None:
        """Append new messages. Each table skips its existing message ids, so a failed load is safe to retry."""
        parsed_df = materialize(unpack_messages(messages))
        is_loaded = col("status") == "loaded"
        self._add_new(self.readings, parsed_df.filter(is_loaded).drop("body"))
        self._add_new(
            self.quarantine,
            parsed_df.filter(~is_loaded).drop(
                "observation_date", "temperature", "condition"
            ),
        )

    def outcome(self) -> DataFrame:
        """Return all stored readings plus one row per quarantined message."""
        return self.readings.read().unionByName(
            self.quarantine.read().drop("body"), allowMissingColumns=True
        )

    @staticmethod
    def _add_new(table: PublishedTable, df: DataFrame) -> None:
        if table.version:
            existing_ids = (
                table.read(table.partitions_of(df)).select("message_id").distinct()
            )
            df = df.join(existing_ids, "message_id", "left_anti")
        table.append(df)
        table.compact()
