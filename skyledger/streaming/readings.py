"""Streaming jobs that stage readings, deduplicate them, or track the latest one per station."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import timestamp_lit
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.staging import stage_observations, filter_valid_readings
from skyledger.sources.published import DatePartitions, PublishedTable
from skyledger.sources.scratch import materialize
from skyledger.streaming.job import StreamJob, is_batch_committed

# Deduplication key: rows that match on these columns are the same reading.
READING_KEY = ["station_id", "observation_date", "temperature"]


class StagingStream(StreamJob):
    """Stages observations as they arrive. It is stateless, and Spark's file sink commits each batch exactly once."""

    def writer(self) -> DataStreamWriter:
        return (
            stage_observations(self.source)
            .writeStream.format("parquet")
            .option("path", self._path())
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(stage_observations(self.source).schema).parquet(
            self._path()
        )

    def _path(self) -> str:
        return f"{self.output_dir}/staged_observations"


class DeduplicationStream(StreamJob):
    """Deduplicates readings by station, time and temperature, no matter how late a duplicate arrives.

    Without a watermark, ``dropDuplicates`` would keep a second copy of every reading in the state store. The output
    table already holds that history, so each micro-batch is checked against its matching date partitions. A small
    batch is broadcast for this lookup to avoid shuffling stored readings. Both the lookup and the deduplication
    within a batch use the full reading key, which avoids skew.
    """

    def __init__(
        self, observations: DataFrame, output_dir: str, grain: str = "day"
    ) -> None:
        super().__init__(observations, output_dir)
        partitioning = DatePartitions("observation_date", grain)
        self.table = PublishedTable(
            self.spark, f"{output_dir}/distinct_readings", partitioning
        )

    def writer(self) -> DataStreamWriter:
        return (
            filter_valid_readings(self.source)
            .select(*READING_KEY)
            .writeStream.foreachBatch(self._append_new)
        )

    def _append_new(self, readings: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        new_rows = readings.distinct()
        if self.table.version:
            new_rows = materialize(new_rows)
            existing = self.table.read(self.table.partitions_of(new_rows))
            new_rows = new_rows.join(
                existing.join(broadcast_if_small(new_rows), READING_KEY, "left_semi"),
                READING_KEY,
                "left_anti",
            )
        self.table.append(new_rows, batch=batch_id)
        self.table.compact()

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentConditionsStream(StreamJob):
    """Maintains each station's latest reading and reading count. State is one row per station.

    Timestamp ties are broken by the highest temperature, then by the condition that sorts last.
    """

    def __init__(self, observations: DataFrame, output_dir: str) -> None:
        super().__init__(observations, output_dir)
        self.table = PublishedTable(self.spark, f"{output_dir}/current_conditions")

    def writer(self) -> DataStreamWriter:
        condition = trim("condition").alias("weather_condition")
        reading = struct(
            col("observation_date").alias("observed_at"), "temperature", condition
        )
        updates = (
            filter_valid_readings(self.source)
            .groupBy("station_id")
            .agg(F.max(reading).alias("newest"), count("*").alias("reading_count"))
            .select("station_id", "newest.*", "reading_count")
        )
        return updates.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(materialize(updates), ["station_id"], batch=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def with_silence_flag(
    conditions: DataFrame, now: datetime, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Flag stale stations as ``is_silent``. Computed at read time, as they send no rows to trigger an update."""
    return conditions.withColumn(
        "is_silent", col("observed_at") < timestamp_lit(now - max_age)
    )
