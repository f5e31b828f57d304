"""Streaming jobs that maintain daily aggregates and update past days when late data arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_set,
    explode,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.days import DAY_KEY, get_usable_days
from skyledger.operators.staging import filter_valid_readings
from skyledger.operators.trends import trend_alerts
from skyledger.plans.incremental import IncrementalDailyMart
from skyledger.sources.published import DatePartitions, PublishedTable
from skyledger.sources.scratch import materialize
from skyledger.streaming.job import StreamJob, replace_rows


class DailySummaryStream(StreamJob):
    """Maintains the per-station daily mart; each micro-batch is one increment of :class:`IncrementalDailyMart`."""

    def __init__(
        self, observations: DataFrame, output_dir: str, grain: str = "month"
    ) -> None:
        super().__init__(observations, output_dir)
        self.mart = IncrementalDailyMart(self.spark, output_dir, grain=grain)

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.mart.absorb)

    def read(self) -> DataFrame:
        return self.mart.daily.read().drop("last_increment")


def _collect_places_by_station(partitions: DataFrame) -> DataFrame:
    return partitions.groupBy("station_id").agg(
        sort_array(collect_set("place")).alias("places")
    )


class TrendAlertStream(StreamJob):
    """Maintains the current set of warming and cooling alerts.

    The state store holds fixed-size aggregates per station-day, and each micro-batch emits the usable days it changed.
    A changed day can affect only its own alert and that of the station's next usable day, so only those are recomputed.
    A small index table lists the partitions that hold data for each station, which locates the previous and next days
    regardless of the gap between them. A usable day cannot become unusable, so stored days never need to be deleted.
    """

    def __init__(
        self, observations: DataFrame, output_dir: str, grain: str = "month"
    ) -> None:
        super().__init__(observations, output_dir)
        partitioning = DatePartitions("data_date", grain)
        self.days = PublishedTable(
            self.spark, f"{output_dir}/usable_days", partitioning
        )
        self.alerts = PublishedTable(
            self.spark, f"{output_dir}/trend_alerts", partitioning
        )
        self.calendars = PublishedTable(self.spark, f"{output_dir}/station_calendars")

    def writer(self) -> DataStreamWriter:
        updates = get_usable_days(filter_valid_readings(self.source)).select(
            *DAY_KEY, "avg_temperature"
        )
        return updates.writeStream.outputMode("update").foreachBatch(self._revise)

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        if not self.alerts.version:
            self.days.replace(updates)
            self.calendars.replace(
                _collect_places_by_station(self._places(self.days.read()))
            )
            self.alerts.replace(trend_alerts(self.days.read()), batch=batch_id)
            return
        updates = materialize(updates)
        if updates.isEmpty():
            return
        self.days.upsert(updates, DAY_KEY)
        days = self.days.read(self._partitions_around(updates)).join(
            updates, "station_id", "left_semi"
        )
        station_window = Window.partitionBy("station_id").orderBy("data_date")
        flagged = days.join(
            updates.select(*DAY_KEY, lit(True).alias("changed")), DAY_KEY, "left"
        )
        days = materialize(
            flagged.withColumn(
                "reopened", bool_or("changed").over(station_window.rowsBetween(-1, 0))
            )
        )
        affected = days.filter("reopened")
        old_alerts = self.alerts.read(self.alerts.partitions_of(affected)).join(
            affected, DAY_KEY, "left_semi"
        )
        replace_rows(
            self.alerts,
            old_alerts,
            trend_alerts(days).join(affected, DAY_KEY, "left_semi"),
            batch_id,
        )

    def _places(self, days: DataFrame) -> DataFrame:
        return days.select(
            "station_id", self.days.partitioning.first_date().alias("place")
        ).distinct()

    def _partitions_around(self, updates: DataFrame) -> list[str]:
        """Index the updated days' partitions and return them with each station's previous and next partitions."""
        partitions = self._places(updates)
        indexed = self.calendars.read().select(
            "station_id", explode("places").alias("place")
        )
        if not partitions.subtract(
            indexed.join(updates, "station_id", "left_semi")
        ).isEmpty():
            self.calendars.replace(
                _collect_places_by_station(indexed.union(partitions))
            )
        position = array_position("places", col("place"))
        adjacent = array(*[get("places", position + offset) for offset in (-2, -1, 0)])
        dates = partitions.join(self.calendars.read(), "station_id").select(
            explode(adjacent).alias("data_date")
        )
        return self.days.partitions_of(dates)

    def read(self) -> DataFrame:
        return self.alerts.read()
