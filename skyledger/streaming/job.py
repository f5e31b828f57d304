"""Base class and helpers for streaming jobs, which keep their checkpoint and tables in one output directory."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.published import PublishedTable
from skyledger.sources.scratch import materialize


class StreamJob(ABC):
    """Base class for streaming jobs. A new job with the same ``output_dir`` resumes from the last checkpoint."""

    def __init__(self, source: DataFrame, output_dir: str) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.output_dir = output_dir

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer().option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def is_batch_committed(table: PublishedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to ``table``. Spark replays the last batch after a crash."""
    return table.labels.get("batch", -1) >= batch_id


def merge_batch(
    table: PublishedTable,
    batch_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a batch's partial results into the affected partitions of ``table``, exactly once."""
    if is_batch_committed(table, batch_id):
        return
    if not table.version:
        table.replace(combine(batch_df), batch=batch_id)
        return
    batch_df = materialize(batch_df)
    partitions = table.partitions_of(batch_df)
    table.replace_partitions(
        partitions,
        combine(table.read(partitions).unionByName(batch_df)),
        batch=batch_id,
    )


def replace_rows(
    table: PublishedTable, old_rows: DataFrame, new_rows: DataFrame, batch_id: int
) -> None:
    """Replace the stored ``old_rows`` with ``new_rows``, rewriting only the partitions in which they differ.

    Neither DataFrame may contain duplicate rows or nulls.
    """
    signed_rows = old_rows.withColumn("sign", lit(-1)).unionByName(
        new_rows.withColumn("sign", lit(1))
    )
    changes = materialize(
        signed_rows.groupBy(old_rows.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    deletes, inserts = (
        changes.filter(col("sign") == sign).drop("sign") for sign in (-1, 1)
    )
    partitions = table.partitions_of(changes)
    unchanged = table.read(partitions).join(deletes, old_rows.columns, "left_anti")
    table.replace_partitions(partitions, unchanged.unionByName(inserts), batch=batch_id)
