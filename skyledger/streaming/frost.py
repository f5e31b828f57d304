"""Streaming jobs for per-station frost episodes and delivery frost alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import (
    HOUR,
    interval_lit,
    from_micros,
    epoch_hour,
    to_micros,
)
from skyledger.functions.exact import floor_divide
from skyledger.functions.labels import is_freezing
from skyledger.operators.logistics import FROST_AGGREGATIONS, frost_around_departure
from skyledger.operators.staging import filter_valid_readings
from skyledger.sources.published import DatePartitions, PublishedTable
from skyledger.sources.scratch import materialize
from skyledger.streaming.job import (
    StreamJob,
    merge_batch,
    is_batch_committed,
    replace_rows,
)

# Maximum gap between consecutive freezing readings in one episode.
EPISODE_MAX_GAP_HOURS = 3

# Time window around a departure in which frost raises an alert.
HOURS_BEFORE_DEPARTURE = 1
HOURS_AFTER_DEPARTURE = 2

DEPARTURE_KEY = ("delivery_id", "station_id", "departed_at")


def _filter_freezing_readings(observations: DataFrame) -> DataFrame:
    readings = filter_valid_readings(observations).filter(
        is_freezing(col("temperature"))
    )
    return readings.select("station_id", "observation_date", "temperature")


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each station's episodes that overlap or are at most ``EPISODE_MAX_GAP_HOURS`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("episode_start")
    max_prior_end = F.max("episode_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "after_pause",
            col("episode_start")
            > max_prior_end + interval_lit(EPISODE_MAX_GAP_HOURS * HOUR),
        )
        .withColumn("episode", count_if("after_pause").over(station_window))
        .groupBy("station_id", "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("reading_count").alias("reading_count"),
            F.min("lowest_temperature").alias("lowest_temperature"),
        )
        .drop("episode")
    )


class FrostEpisodeStream(StreamJob):
    """Maintains each station's frost episodes, merging those that a late reading connects.

    Spark's session windows require a watermark, which would drop late rows, and shuffle all of a station's readings to
    one task. Instead, readings are pre-aggregated into time buckets as wide as the maximum gap, so each bucket belongs
    to a single episode. The cost of merging these partial episodes with the stored ones is bounded by the time range,
    not the number of readings. A micro-batch rewrites only the partitions in which an episode changes.
    """

    def __init__(
        self, observations: DataFrame, output_dir: str, grain: str = "month"
    ) -> None:
        super().__init__(observations, output_dir)
        self.table = PublishedTable(
            self.spark,
            f"{output_dir}/frost_episodes",
            DatePartitions("episode_end", grain),
        )

    def writer(self) -> DataStreamWriter:
        return _filter_freezing_readings(self.source).writeStream.foreachBatch(
            self._add
        )

    def _add(self, readings: DataFrame, batch_id: int) -> None:
        time_bucket = floor_divide(
            epoch_hour(col("observation_date")), EPISODE_MAX_GAP_HOURS
        )
        new_episodes = readings.groupBy("station_id", time_bucket.alias("block")).agg(
            F.min("observation_date").alias("episode_start"),
            F.max("observation_date").alias("episode_end"),
            count("*").alias("reading_count"),
            F.min("temperature").alias("lowest_temperature"),
        )
        if not self.table.version:
            self.table.replace(merge_episodes(new_episodes), batch=batch_id)
        elif not is_batch_committed(self.table, batch_id):
            new_episodes = materialize(new_episodes.drop("block"))
            existing = materialize(self._within_reach(new_episodes))
            replace_rows(
                self.table,
                existing,
                merge_episodes(existing.unionByName(new_episodes)),
                batch_id,
            )

    def _within_reach(self, new_episodes: DataFrame) -> DataFrame:
        """Return stored episodes within the maximum gap of the time range covered by their station's new episodes."""
        gap = interval_lit(EPISODE_MAX_GAP_HOURS * HOUR)
        bounds = [
            (F.min("episode_start") - gap).alias("earliest"),
            (F.max("episode_end") + gap).alias("latest"),
        ]
        start_date, end_micros = (
            new_episodes.agg(*bounds)
            .select(col("earliest").cast("date"), to_micros(col("latest")))
            .first()
        )
        if start_date is None:
            return self.table.read([])
        # episode_end has no upper bound, but Parquet statistics skip files in which every episode starts too late.
        candidates = self.table.read_since(start_date).filter(
            col("episode_start") <= from_micros(lit(end_micros))
        )
        overlaps = (col("episode_end") >= col("earliest")) & (
            col("episode_start") <= col("latest")
        )
        station_bounds = new_episodes.groupBy("station_id").agg(*bounds)
        return (
            candidates.join(station_bounds, "station_id")
            .filter(overlaps)
            .select(candidates.columns)
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _aggregate_by_delivery(alerts: DataFrame) -> DataFrame:
    aggregations = [
        agg_func(name).alias(name) for name, agg_func in FROST_AGGREGATIONS.items()
    ]
    return alerts.groupBy(*DEPARTURE_KEY).agg(*aggregations)


def _join_departures_to_frost(departures: DataFrame, frost: DataFrame) -> DataFrame:
    return frost_around_departure(
        departures, frost, HOURS_BEFORE_DEPARTURE, HOURS_AFTER_DEPARTURE
    )


def _read_candidate_partitions(
    table: PublishedTable, df: DataFrame, time_col: str
) -> DataFrame:
    """Read the partitions of ``table`` that could contain a join match for any ``time_col`` value in ``df``."""
    margin = interval_lit(max(HOURS_BEFORE_DEPARTURE, HOURS_AFTER_DEPARTURE) * HOUR)
    bounds = df.select(
        explode(array(col(time_col) - margin, col(time_col) + margin)).alias(
            table.partitioning.column
        )
    )
    return table.read(table.partitions_of(bounds))


class DeliveryFrostAlertStream(StreamJob):
    """Maintains one alert per delivery with frost at its station around departure. Either input may arrive first.

    A stream-stream join would emit every delivery-reading pair and skew the busiest station onto a single task.
    Instead, both inputs are stored as tables and joined incrementally: each micro-batch joins new departures to all
    frost readings, and earlier departures to new frost readings. Each delivery must appear only once in its stream.
    """

    def __init__(
        self,
        observations: DataFrame,
        deliveries: DataFrame,
        output_dir: str,
        grain: str = "month",
    ) -> None:
        super().__init__(observations, output_dir)
        self.deliveries = deliveries
        departure_partitioning = DatePartitions("departed_at", grain)
        self.alerts = PublishedTable(
            self.spark, f"{output_dir}/frost_alerts", departure_partitioning
        )
        self.departures = PublishedTable(
            self.spark, f"{output_dir}/departures", departure_partitioning
        )
        self.frost = PublishedTable(
            self.spark, f"{output_dir}/frost", DatePartitions("first_frost_at", grain)
        )

    def writer(self) -> DataStreamWriter:
        departures = self.deliveries.select(*DEPARTURE_KEY).dropna()
        events = _filter_freezing_readings(self.source).unionByName(
            departures, allowMissingColumns=True
        )
        return events.writeStream.foreachBatch(self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(
            batch_df.groupBy(
                *DEPARTURE_KEY, col("observation_date").alias("first_frost_at")
            ).agg(
                count("*").alias("frost_readings"),
                F.min("temperature").alias("lowest_temperature"),
            )
        )
        departures = events.select(*DEPARTURE_KEY).dropna()
        frost = events.select("station_id", *FROST_AGGREGATIONS).dropna()
        # Commit the alerts first, while the other two tables still hold their pre-batch state.
        if not is_batch_committed(self.alerts, batch_id):
            merge_batch(
                self.alerts,
                self._new_matches(departures, frost),
                _aggregate_by_delivery,
                batch_id,
            )
        for table, new_rows in ((self.departures, departures), (self.frost, frost)):
            if not is_batch_committed(table, batch_id):
                table.append(new_rows, batch=batch_id)
                table.compact()

    def _new_matches(self, departures: DataFrame, frost: DataFrame) -> DataFrame:
        if not self.alerts.version:
            return _join_departures_to_frost(departures, frost)
        all_frost = _read_candidate_partitions(
            self.frost, departures, "departed_at"
        ).unionByName(frost)
        earlier_departures = _read_candidate_partitions(
            self.departures, frost, "first_frost_at"
        )
        return _join_departures_to_frost(departures, all_frost).unionByName(
            _join_departures_to_frost(earlier_departures, frost)
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("departed_at")
