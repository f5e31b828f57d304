"""Incremental updates to the per-station daily mart, without re-aggregating historical observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.operators.daily import (
    aggregate_by_condition,
    merge_totals,
    summarize_totals,
)
from skyledger.operators.days import DAY_KEY
from skyledger.operators.staging import stage_observations
from skyledger.settings import BY_STATION, DEFAULT_BOUNDS, TemperatureBounds
from skyledger.sources.declared import read_source_files, list_source_files
from skyledger.sources.published import DatePartitions, PublishedTable


class IncrementalDailyMart:
    """Daily mart that is updated in numbered increments.

    Each increment appends partial aggregates to a totals table. The affected station-days are then recomputed from
    those totals alone and upserted. Both tables are labelled with their last applied increment, so a replayed
    increment is ignored and the next call recovers from a failure between the two writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        bounds: TemperatureBounds = DEFAULT_BOUNDS,
        grain: str = "month",
    ) -> None:
        self.bounds = bounds
        partitioning = DatePartitions("data_date", grain)
        self.totals = PublishedTable(spark, f"{output_dir}/daily_totals", partitioning)
        self.daily = PublishedTable(
            spark, f"{output_dir}/current_daily_summary", partitioning
        )
        self.files = PublishedTable(spark, f"{output_dir}/ingested_files")

    def absorb(self, observations: DataFrame, increment: int, **labels) -> None:
        """Ingest new raw rows as the given increment. Increment numbers must be strictly increasing."""
        if increment > self._last_increment(self.totals):
            labels = {
                "first_increment": increment,
                **self.totals.labels,
                **labels,
                "increment": increment,
            }
            self.totals.append(self._totals_of(observations, increment), **labels)
        self._publish_pending()
        self.totals.compact()

    def refresh(self, data_dir: str) -> None:
        """Ingest only the new source files in ``data_dir`` as the next increment.

        New data is detected by file rather than by row timestamp, so rows with a null or early ``created_at`` are kept.
        If a previously ingested file was modified or deleted, the increment rebuilds the mart from all files.
        """
        self._publish_pending()
        spark = self.files.spark
        increment = self._last_increment(self.totals) + 1
        source_files = list_source_files(spark, data_dir, "observations")
        committed_version = self.totals.labels.get("files_version")
        ingested_files = (
            self.files.read_version(committed_version)
            if committed_version
            else source_files.limit(0)
        )
        is_append_only = (
            committed_version and ingested_files.subtract(source_files).isEmpty()
        )
        paths = [
            row.path
            for row in (
                source_files.subtract(ingested_files)
                if is_append_only
                else source_files
            ).collect()
        ]
        if is_append_only and not paths:
            return
        # The file manifest is committed only once the totals reference its version, so a crash in between skips no files.
        self.files.replace(source_files)
        observations = read_source_files(spark, data_dir, "observations", paths)
        files_version = self.files.version
        if is_append_only:
            self.absorb(observations, increment, files_version=files_version)
            return
        labels = {
            "increment": increment,
            "first_increment": increment,
            "files_version": files_version,
        }
        self.totals.replace(self._totals_of(observations, increment), **labels)
        self._publish_pending()

    def _totals_of(self, observations: DataFrame, increment: int) -> DataFrame:
        totals = aggregate_by_condition(
            stage_observations(observations, self.bounds), BY_STATION
        )
        return totals.withColumn("last_increment", lit(increment))

    @staticmethod
    def _last_increment(table: PublishedTable) -> int:
        return table.labels.get("increment", -1)

    def _publish_pending(self) -> None:
        """Upsert the station-days affected by increments that are in the totals table but not yet in the daily table."""
        last_ingested = self._last_increment(self.totals)
        last_published = self._last_increment(self.daily)
        if last_published == last_ingested:
            return
        extra_columns = ["last_increment"]
        if last_ingested == self.totals.labels["first_increment"]:
            self.daily.replace(
                summarize_totals(self.totals.read(), BY_STATION, extra_columns),
                **self._progress(),
            )
            return
        partitions = self.totals.partitions_changed_after(
            self.daily.labels.get("totals_version", 0)
        )
        totals = self.totals.read(partitions)
        changed_keys = (
            totals.filter(col("last_increment") > last_published)
            .select(*DAY_KEY)
            .distinct()
        )
        merged_totals = merge_totals(
            totals.join(changed_keys, DAY_KEY, "left_semi"), BY_STATION, extra_columns
        )
        daily_df = summarize_totals(merged_totals, BY_STATION, extra_columns)
        if self.daily.version:
            daily_df = daily_df.unionByName(
                self.daily.read(partitions).join(changed_keys, DAY_KEY, "left_anti")
            )
        self.daily.replace_partitions(partitions, daily_df, **self._progress())

    def _progress(self) -> dict:
        return {
            "increment": self._last_increment(self.totals),
            "totals_version": self.totals.version,
        }
