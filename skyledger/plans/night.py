"""Shared logic for both nightly runs: reading sources, polling for loads, retrying tasks and storing run results."""

import logging
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from skyledger.clocks import SYSTEM_CLOCK, Clock
from skyledger.operators.notices import failure_notices
from skyledger.plans.marts import Marts
from skyledger.settings import (
    DEFAULT_BOUNDS,
    LOAD_POLL_INTERVAL,
    LOAD_TIMEOUT,
    RETRY_DELAY,
    RUN_TIME,
    TemperatureBounds,
)
from skyledger.sources.declared import read_observations, read_source, unused_keys
from skyledger.sources.published import DatePartitions, PublishedTable

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_RUN_DATE_PARTITIONS = DatePartitions("run_date", "day")


class TaskCrashed(RuntimeError):
    """Raised when a task and its retry both fail with an unexpected error."""

    def __init__(self, task: str, error: str) -> None:
        super().__init__(f"{task} broke off twice: {error}")
        self.task, self.error = task, error


def overwrite_run_partition(df: DataFrame, path: str, run_date: date) -> DataFrame:
    """Write ``df`` to the ``run_date`` partition, replacing any earlier attempt's output, and return the stored rows."""
    table = PublishedTable(df.sparkSession, path, _RUN_DATE_PARTITIONS, regroup=False)
    partitions = [_RUN_DATE_PARTITIONS.of_date(run_date)]
    table.replace_partitions(partitions, df.withColumn("run_date", lit(run_date)))
    return table.read(partitions).select(*df.columns)


class Night:
    """Base class for a nightly run that reads ``input_dir`` and writes ``output_dir``, grouped by location ``keys``."""

    keys: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        run_date: date,
        bounds: TemperatureBounds = DEFAULT_BOUNDS,
        retry_delay: timedelta = RETRY_DELAY,
        clock: Clock = SYSTEM_CLOCK,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.run_date = run_date
        self.bounds = bounds
        self.retry_delay = retry_delay
        self.clock = clock
        self.marts = Marts(spark, output_dir, self.keys, clock=clock)
        self._retried: dict[str, str] = {}

    def _observations(self) -> DataFrame:
        return read_observations(self.spark, self.input_dir, self.keys)

    def _looks_at_loads(self) -> Iterator[tuple[datetime, DataFrame]]:
        """Yield the poll time and a fresh read of the load log until timeout. Historical runs poll only once."""
        deadline = (
            min(datetime.combine(self.run_date, RUN_TIME), self.clock.now())
            + LOAD_TIMEOUT
        )
        while True:
            now = self.clock.now()
            yield now, read_source(
                self.spark, self.input_dir, "load_runs", unused_keys(self.keys)
            )
            if now >= deadline:
                return
            self.clock.sleep(
                max(
                    min(now + LOAD_POLL_INTERVAL, deadline) - self.clock.now(),
                    timedelta(0),
                )
            )

    def _attempt(self, task: Callable[..., Result], *args: DataFrame) -> Result:
        """Run a task. On an exception, write a notice and retry once. Returned data check failures are not retried."""
        try:
            return task(*args)
        except Exception as error:
            log.warning(
                "%s broke off; trying again in %s",
                task.__name__,
                self.retry_delay,
                exc_info=True,
            )
            self._retried[task.__name__] = f"{type(error).__name__}: {error}"
        self.clock.sleep(self.retry_delay)
        try:
            # Write the notice after the retry delay, since the outage that failed the task could also fail this write.
            notices = failure_notices(
                self._errors(self._retried), self.run_date, consequence="is retrying"
            )
            self._record(notices, "retry_notices")
            return task(*args)
        except Exception as error:
            log.exception("%s broke off again", task.__name__)
            raise TaskCrashed(
                task.__name__, f"{type(error).__name__}: {error}"
            ) from error

    def _errors(self, task_errors: dict[str, str]) -> DataFrame:
        rows = [
            struct(lit(task).alias("task"), lit(error).alias("error"))
            for task, error in task_errors.items()
        ]
        return self.spark.tvf.inline(array(*rows))

    def _record(self, df: DataFrame, table_name: str) -> DataFrame:
        return overwrite_run_partition(
            df, f"{self.output_dir}/{table_name}{self.marts.suffix}", self.run_date
        )

    def _recorded(self, table_name: str) -> DataFrame:
        table = PublishedTable(
            self.spark, f"{self.output_dir}/{table_name}{self.marts.suffix}"
        )
        return table.read([_RUN_DATE_PARTITIONS.of_date(self.run_date)])
