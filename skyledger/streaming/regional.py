"""Streaming aggregates for the live regional dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import epoch_hour, hour_start
from skyledger.functions.exact import (
    READING_TYPE,
    floor_divide,
    mean_from_sum,
    sum_hundredths,
)
from skyledger.operators.regions import with_region
from skyledger.operators.staging import filter_valid_readings
from skyledger.sources.published import DatePartitions, PublishedTable
from skyledger.streaming.job import StreamJob, merge_batch

# A sliding window starts every three hours and spans two slide intervals.
SLIDE_HOURS = 3
SLIDES_PER_WINDOW = 2


def _build_merge_aggregations() -> list[Column]:
    agg_funcs = {
        "reading_count": F.sum,
        "min_temperature": F.min,
        "max_temperature": F.max,
        "total": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _aggregate_by_period(totals: DataFrame) -> DataFrame:
    return totals.groupBy("region_id", "period_start").agg(*_build_merge_aggregations())


class SlidingTemperatureStream(StreamJob):
    """Maintains per-region temperature statistics over sliding windows.

    A stream-static join would skew all readings of the busiest station onto one task. Instead, each micro-batch is
    pre-aggregated by station and slide interval, joined to the stations table, and merged into the affected windows.
    """

    def __init__(
        self,
        observations: DataFrame,
        stations: DataFrame,
        output_dir: str,
        grain: str = "month",
    ) -> None:
        super().__init__(observations, output_dir)
        self.stations = stations
        self.table = PublishedTable(
            self.spark,
            f"{output_dir}/regional_periods",
            DatePartitions("period_start", grain),
        )

    def writer(self) -> DataStreamWriter:
        readings = filter_valid_readings(self.source).select(
            "station_id", "observation_date", "temperature"
        )
        return readings.writeStream.foreachBatch(self._add)

    def _add(self, readings: DataFrame, batch_id: int) -> None:
        temperature = col("temperature")
        slide_index = col("step")
        slide_totals = readings.groupBy(
            "station_id",
            floor_divide(epoch_hour(col("observation_date")), SLIDE_HOURS).alias(
                "step"
            ),
        ).agg(
            count("*").alias("reading_count"),
            F.min(temperature).cast(READING_TYPE).alias("min_temperature"),
            F.max(temperature).cast(READING_TYPE).alias("max_temperature"),
            sum_hundredths(temperature).alias("total"),
        )
        windowed_totals = (
            with_region(slide_totals, self.stations)
            .withColumn(
                "step",
                explode(sequence(slide_index - (SLIDES_PER_WINDOW - 1), slide_index)),
            )
            .withColumn("period_start", hour_start(slide_index * SLIDE_HOURS))
        )
        merge_batch(
            self.table,
            _aggregate_by_period(windowed_totals),
            _aggregate_by_period,
            batch_id,
        )

    def read(self) -> DataFrame:
        mean = mean_from_sum(col("total"), col("reading_count"))
        return self.table.read().withColumn("avg_temperature", mean).drop("total")
