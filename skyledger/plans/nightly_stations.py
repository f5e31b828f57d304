"""The nightly run for a station network, with quality gates evaluated independently for each station.

The gates are column expressions rather than tasks, so one pass evaluates all stations and no station blocks another.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skyledger.functions.clock import timestamp_lit
from skyledger.functions.labels import freshness_status
from skyledger.operators.checks import count_failures_by_station, is_expected
from skyledger.operators.loads import get_awaited_loads
from skyledger.operators.notices import failure_notices
from skyledger.operators.reports import summarize_business
from skyledger.plans.night import Night, TaskCrashed
from skyledger.settings import BY_STATION
from skyledger.sources.scratch import materialize

# Maps each failure outcome to the failed task and the error message for its notice.
FAILURES = {
    "no_load": ("wait_for_load", "no load finished in time"),
    "no_data": ("freshness", "the source has no rows for the expected date"),
    "checks_failed": ("checks", "the data checks found failures"),
    "no_summary": ("summary", "the daily table has no rows for the station"),
}


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _compute_gate_metrics(
    observations: DataFrame, loads: DataFrame, daily_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the load detection time, expected-date row count and check failures per station in either source table."""
    metric_dfs = [
        loads,
        observations.select(
            "station_id", is_expected(run_date).cast("int").alias("records")
        ),
        count_failures_by_station(observations, daily_df).select(
            "station_id", col("failures").alias("check_failures")
        ),
    ]
    counts = [
        coalesce(F.sum(column), lit(0)).alias(column)
        for column in ("records", "check_failures")
    ]
    return (
        _union_all(metric_dfs)
        .groupBy("station_id")
        .agg(F.min("load_seen_at").alias("load_seen_at"), *counts)
    )


def _outcome() -> Column:
    return (
        when(col("load_seen_at").isNull(), "no_load")
        .when(col("records") == 0, "no_data")
        .when(col("check_failures") > 0, "checks_failed")
        .when(col("summary").isNull(), "no_summary")
        .otherwise("published")
    )


def _failures(outcomes: DataFrame) -> DataFrame:
    failure_exprs = [
        when(
            col("outcome") == outcome,
            struct(lit(task).alias("task"), lit(error).alias("error")),
        )
        for outcome, (task, error) in FAILURES.items()
    ]
    failed_df = outcomes.filter(col("outcome") != "published").withColumn(
        "failure", coalesce(*failure_exprs)
    )
    return failed_df.select("station_id", "failure.*")


class StationRun(Night):
    """Nightly pipeline for a network of stations."""

    keys = BY_STATION

    def run(self) -> DataFrame:
        """Wait for loads, rebuild the marts, write a summary or failure notice per station, and return the outcomes.

        If a task also fails on retry, write a failure notice with a null station and raise ``TaskCrashed``.
        """
        try:
            loads = self._attempt(self.wait_for_load)
            self._attempt(self.build)
            outcomes = self._attempt(self.checks, loads)
            self._attempt(self.summary, outcomes)
            self._attempt(self.notice, outcomes)
        except TaskCrashed as exc:
            failure_df = self._errors({exc.task: exc.error}).withColumn(
                "station_id", lit(None).cast("bigint")
            )
            self._record(
                failure_notices(failure_df, self.run_date, BY_STATION),
                "failure_notices",
            )
            raise
        return outcomes.select(
            "station_id",
            "load_seen_at",
            "records",
            (freshness_status(col("records")) == "warn").alias("limited_data"),
            "check_failures",
            "outcome",
            *[
                f"summary.{name}"
                for name in ("summary_date", "avg_temperature", "assessment", "trend")
            ],
        )

    def wait_for_load(self) -> DataFrame:
        """Return each station in the load log with the poll times (``load_seen_at``) at which its load was detected.

        Polling always continues until the timeout, since any poll may discover a new station.
        """
        snapshots = []
        for now, load_runs in self._looks_at_loads():
            loaded_df = get_awaited_loads(load_runs, self.run_date, now).select(
                "station_id", timestamp_lit(now).alias("load_seen_at")
            )
            snapshots.append(
                materialize(
                    _union_all([loaded_df, load_runs.select("station_id")]).distinct()
                )
            )
        return _union_all(snapshots)

    def build(self) -> None:
        """Rebuild both marts."""
        self.marts.rebuild(self._observations(), self.run_date, self.bounds)

    def checks(self, loads: DataFrame) -> DataFrame:
        """Evaluate the quality gates for each station and write the outcomes."""
        daily_df = self.marts.daily.read()
        summaries = summarize_business(daily_df, self.marts.trends.read(), BY_STATION)
        outcomes = (
            _compute_gate_metrics(self._observations(), loads, daily_df, self.run_date)
            .join(
                summaries.select("station_id", struct("*").alias("summary")),
                "station_id",
                "left",
            )
            .withColumn("outcome", _outcome())
            .withColumn("summary", when(col("outcome") == "published", col("summary")))
        )
        return self._record(outcomes, "run_log")

    def summary(self, outcomes: DataFrame) -> None:
        """Write the summaries of the stations that passed."""
        self._record(
            outcomes.filter(col("outcome") == "published").select("summary.*"),
            "business_summary",
        )

    def notice(self, outcomes: DataFrame) -> None:
        """Write a failure notice for each station that failed."""
        self._record(
            failure_notices(_failures(outcomes), self.run_date, BY_STATION),
            "failure_notices",
        )
