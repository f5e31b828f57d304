"""Build the models in dependency order: the staging view, the daily table and the trends table."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from skyledger.clocks import SYSTEM_CLOCK, Clock
from skyledger.functions.clock import month_start
from skyledger.operators.checks import DataCheckFailed
from skyledger.operators.corrections import find_stale_days
from skyledger.operators.daily import summarize_daily
from skyledger.operators.reports import summarize_business
from skyledger.operators.staging import stage_observations
from skyledger.operators.trends import compute_trends
from skyledger.settings import DEFAULT_BOUNDS, POOLED, TemperatureBounds
from skyledger.sources.published import DatePartitions, PublishedTable

STAGING_VIEW = "stg_observations"


def register_staging_view(
    observations: DataFrame, bounds: TemperatureBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Register the staged observations as a temporary SQL view and return it. No data is written."""
    stage_observations(observations, bounds).createOrReplaceTempView(STAGING_VIEW)
    return observations.sparkSession.table(STAGING_VIEW)


class Marts:
    """The daily and trends tables under ``output_dir``, pooled or per location depending on ``keys``.

    Both are partitioned by ``grain``, the unit of backfill rewrites and of partition pruning in dashboard queries.
    It defaults to month, or to year for pooled tables, which have only one row per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: Sequence[str] = POOLED,
        grain: str | None = None,
        clock: Clock = SYSTEM_CLOCK,
    ) -> None:
        self.keys = tuple(keys)
        partitioning = DatePartitions(
            "data_date", grain or ("month" if self.keys else "year")
        )
        self.suffix = "".join(f"_by_{key.removesuffix('_id')}" for key in self.keys)
        self.daily_name, self.trends_name = (
            f"daily_weather_summary{self.suffix}",
            f"weather_trends{self.suffix}",
        )
        self.daily = PublishedTable(
            spark, f"{output_dir}/{self.daily_name}", partitioning, clock=clock
        )
        # Skip repartitioning: the trends span few partitions, so each task can write its own files to all of them.
        self.trends = PublishedTable(
            spark,
            f"{output_dir}/{self.trends_name}",
            partitioning,
            regroup=False,
            clock=clock,
        )

    @property
    def bounds(self) -> TemperatureBounds:
        """The bounds used to build the stored daily table, or the defaults if it doesn't exist."""
        return TemperatureBounds(*self.daily.labels.get("bounds", ()))

    def build_daily(
        self,
        observations: DataFrame,
        run_date: date,
        bounds: TemperatureBounds = DEFAULT_BOUNDS,
    ) -> None:
        """Fully refresh the daily table."""
        self.daily.replace(
            self._summarize(observations, bounds),
            **self._daily_labels(run_date, bounds),
        )

    def build_trends(self, run_date: date) -> None:
        """Fully refresh the trends table from the stored daily table."""
        self.trends.replace(
            compute_trends(self.daily.read(), run_date, self.keys),
            **self._trends_labels(run_date),
        )

    def rebuild(
        self,
        observations: DataFrame,
        run_date: date,
        bounds: TemperatureBounds = DEFAULT_BOUNDS,
    ) -> None:
        """Unconditionally rebuild both tables in dependency order."""
        self.build_daily(observations, run_date, bounds)
        self.build_trends(run_date)

    def resume(
        self,
        observations: DataFrame,
        run_date: date,
        bounds: TemperatureBounds = DEFAULT_BOUNDS,
    ) -> None:
        """Resume the rebuild for ``run_date``, skipping any table that it has already published."""
        if self.daily.labels != self._daily_labels(run_date, bounds):
            self.build_daily(observations, run_date, bounds)
        if self.trends.labels != self._trends_labels(run_date):
            self.build_trends(run_date)

    def backfill(
        self,
        observations: DataFrame,
        start: date,
        end: date,
        bounds: TemperatureBounds = DEFAULT_BOUNDS,
    ) -> None:
        """Rebuild the daily rows from ``start`` to ``end`` inclusive, rewriting only the affected partitions.

        Days that no longer have a valid row are deleted. Call :meth:`build_trends` to propagate the change downstream.
        """
        if start > end:
            raise ValueError(f"the range starts on {start}, after its end on {end}")
        partitions = self.daily.partitioning.covering(start, end)
        rebuilt_df = self._summarize(
            observations.filter(col("fetch_date").between(start, end)), bounds
        )
        daily_df = (
            self.daily.read(partitions)
            .filter(~col("data_date").between(start, end))
            .unionByName(rebuilt_df)
        )
        self.daily.replace_partitions(partitions, daily_df, **self.daily.labels)

    def audit(self, observations: DataFrame) -> DataFrame:
        """Return the days where the stored daily table differs from the source, using the bounds it was built with."""
        return find_stale_days(
            self.daily.read(), self._summarize(observations, self.bounds), self.keys
        )

    def business_summary(self) -> DataFrame:
        """Return each location's latest day and trend from the stored tables. Raise if the daily table is empty."""
        daily_df = self.daily.read()
        if daily_df.isEmpty():
            raise DataCheckFailed(
                "the daily table is empty, so there is nothing to summarise"
            )
        return summarize_business(daily_df, self.trends.read(), self.keys)

    def offer_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        self.daily.read().createOrReplaceTempView(self.daily_name)
        self.trends.read().createOrReplaceTempView(self.trends_name)

    def _summarize(
        self, observations: DataFrame, bounds: TemperatureBounds
    ) -> DataFrame:
        return summarize_daily(
            stage_observations(observations, bounds, self.keys), self.keys
        )

    @staticmethod
    def _daily_labels(run_date: date, bounds: TemperatureBounds) -> dict:
        return {
            "run_date": run_date.isoformat(),
            "bounds": [float(bounds.min_temp), float(bounds.max_temp)],
        }

    def _trends_labels(self, run_date: date) -> dict:
        return {"run_date": run_date.isoformat(), "daily_version": self.daily.version}


def describe_layers(staging_df: DataFrame, marts: Marts) -> DataFrame:
    """Return control totals by layer and month for a published per-station build."""

    def project_layer(name: str, df: DataFrame, temperature_column: str) -> DataFrame:
        temperature = col(temperature_column).cast("decimal(8,2)").alias("temperature")
        return df.select(
            lit(name).alias("layer"), "station_id", "data_date", temperature
        )

    layers = (
        project_layer("staging", staging_df, "temperature_celsius")
        .unionByName(project_layer("daily", marts.daily.read(), "avg_temperature"))
        .unionByName(project_layer("trends", marts.trends.read(), "avg_temperature"))
    )
    return layers.groupBy(
        "layer", month_start(col("data_date")).alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
        F.sum("temperature").cast("decimal(20,2)").alias("temperature_sum"),
    )


def describe_builds(marts: Marts) -> DataFrame:
    """Return the storage ``state`` and control totals of each daily table version. Totals are null if ``removed``."""
    table, builds = marts.daily, []
    totals = {
        "row_count": count("*"),
        "observation_count": zeroifnull(F.sum("total_observations")),
        "temperature_sum": zeroifnull(F.sum("avg_temperature")).cast("decimal(20,2)"),
    }
    for version in range(1, table.version + 1):
        is_readable = table.is_readable(version)
        state = (
            "current"
            if version == table.version
            else "kept" if is_readable else "removed"
        )
        builds.append(
            (table.read_version(version) if is_readable else table.read([])).agg(
                lit(date.fromisoformat(table.labels_at(version)["run_date"])).alias(
                    "run_date"
                ),
                lit(state).alias("state"),
                *[
                    when(lit(is_readable), total).alias(name)
                    for name, total in totals.items()
                ],
            )
        )
    return reduce(DataFrame.union, builds)
