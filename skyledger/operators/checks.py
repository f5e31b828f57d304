"""Data quality checks that gate the nightly run. Each returns result rows, which :func:`enforce_checks` acts on."""

import logging
import warnings
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    posexplode,
    when,
)

from skyledger.functions.exact import decimal_literal
from skyledger.functions.labels import freshness_status
from skyledger.functions.slots import by_slot
from skyledger.operators.joins import semi_join
from skyledger.settings import BY_STATION, DEFAULT_LIMITS, POOLED, PlausibilityLimits
from skyledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Source columns that must not be null.
NOT_NULL_COLUMNS = ("id", "observation_date", "temperature", "fetch_date")

# Number of consecutive ids whose counts are packed into one row.
ID_BLOCK_SIZE = 16


class DataCheckFailed(RuntimeError):
    """Raised when data fails a check that a job depends on. ``report`` holds the full results, if available."""

    def __init__(self, message: str, report: DataFrame | None = None) -> None:
        super().__init__(message)
        self.report = report


class DataCheckWarning(DataCheckFailed, UserWarning):
    """A check failure issued through :mod:`warnings` in non-strict mode, so the job can still return its report."""


def expected_date(run_date: date) -> date:
    """Return the collection date that a run requires: the day before ``run_date``."""
    return run_date - timedelta(days=1)


def find_duplicate_ids(
    observations: DataFrame, keys: Sequence[str] = POOLED
) -> DataFrame:
    """Return the non-null ids that occur more than once within a location.

    Grouping by id would shuffle one row per source row, far more than the rest of the nightly run combined. Ids are
    assigned sequentially, so consecutive ids share a file and can be pre-aggregated in blocks before the shuffle.
    """
    slot = col("slot")
    block_counts = (
        observations.filter(col("id").isNotNull())
        .withColumn("slot", pmod("id", lit(ID_BLOCK_SIZE)))
        .groupBy(*keys, (col("id") - slot).alias("first_id"))
        .agg(by_slot("count(*)", "slot", ID_BLOCK_SIZE).alias("counts"))
    )
    return (
        block_counts.select(
            *keys, "first_id", posexplode("counts").alias("slot", "occurrences")
        )
        .filter(col("occurrences") > 1)
        .select(*keys, (col("first_id") + slot).alias("id"))
    )


def describe_duplicate_ids(observations: DataFrame) -> DataFrame:
    """Count the rows, distinct row versions and distinct stations for each duplicate id.

    Duplicate ids are found first, so only their rows are compared across all columns.
    """
    duplicate_rows = semi_join(
        observations, materialize(find_duplicate_ids(observations))
    )
    versions = duplicate_rows.groupBy(*observations.columns).count()
    return versions.groupBy("id").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("versions"),
        count_distinct("station_id").alias("station_count"),
    )


def count_nulls(
    observations: DataFrame,
    keys: Sequence[str] = POOLED,
    columns: Sequence[str] = NOT_NULL_COLUMNS,
) -> DataFrame:
    """Count nulls in a single pass, returning one row of ``check_name`` and ``failures`` per column.

    With ``keys``, counts are per location, and locations without nulls are omitted. Filtering to rows with a null
    first lets Parquet skip null-free row groups using their statistics.
    """
    rows_with_nulls = observations.filter(
        reduce(or_, [col(column).isNull() for column in columns])
    )
    null_counts = [
        count_if(col(column).isNull()).alias(f"not_null_{column}") for column in columns
    ]
    return (
        rows_with_nulls.groupBy(*keys)
        .agg(*null_counts)
        .unpivot(list(keys), None, "check_name", "failures")
    )


def find_implausible_days(
    daily: DataFrame,
    keys: Sequence[str] = POOLED,
    limits: PlausibilityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the days whose mean temperature is outside the limits, or whose range is negative or too wide."""
    daily_range = col("max_temperature") - col("min_temperature")
    is_plausible = col("avg_temperature").between(
        decimal_literal(limits.min_daily_avg), decimal_literal(limits.max_daily_avg)
    ) & daily_range.between(0, decimal_literal(limits.max_daily_range))
    return daily.filter(~is_plausible).select(
        *keys, "data_date", "avg_temperature", "min_temperature", "max_temperature"
    )


def _count_failures(
    observations: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    limits: PlausibilityLimits,
) -> DataFrame:
    def count_violations(check_name: str, violations: DataFrame) -> DataFrame:
        return violations.groupBy(*keys).agg(
            lit(check_name).alias("check_name"), count("*").alias("failures")
        )

    return (
        count_violations("unique_id", find_duplicate_ids(observations, keys))
        .unionByName(count_nulls(observations, keys))
        .unionByName(
            count_violations(
                "temperature_range", find_implausible_days(daily, keys, limits)
            )
        )
    )


def with_status(failure_counts: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``fail`` if a check has any failures, otherwise ``pass``."""
    return failure_counts.withColumn(
        "status", when(col("failures") > 0, "fail").otherwise("pass")
    )


def run_checks(
    observations: DataFrame,
    daily: DataFrame,
    limits: PlausibilityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the five source checks and the daily mart check. Always returns six rows."""
    return with_status(_count_failures(observations, daily, POOLED, limits))


def count_failures_by_station(
    observations: DataFrame,
    daily: DataFrame,
    limits: PlausibilityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count failures per station for the checks in :func:`run_checks`. A check without failures may have no row."""
    return _count_failures(observations, daily, BY_STATION, limits)


def is_expected(run_date: date) -> Column:
    """Return whether a row's ``fetch_date`` is the collection date that the run requires."""
    return col("fetch_date") == expected_date(run_date)


def freshness(observations: DataFrame, run_date: date) -> DataFrame:
    """Summarise the raw rows, valid or not, collected on the day before the run. Always returns one row."""
    summary = observations.filter(is_expected(run_date)).agg(
        lit(expected_date(run_date)).alias("expected_date"),
        count("*").alias("record_count"),
        F.min("observation_date").alias("first_observation"),
        F.max("observation_date").alias("last_observation"),
    )
    return summary.withColumn("status", freshness_status(col("record_count")))


def raise_or_warn(message: str, report: DataFrame, strict: bool) -> None:
    """Raise :class:`DataCheckFailed` if ``strict``, else issue a :class:`DataCheckWarning`. Both include the report."""
    if strict:
        raise DataCheckFailed(message, report)
    warnings.warn(DataCheckWarning(message, report), stacklevel=3)


def enforce_checks(report: DataFrame, strict: bool = True) -> bool:
    """Enforce a report with one ``status`` row per check, returning ``True`` if no check failed.

    ``warn`` results are logged; ``fail`` results are passed to :func:`raise_or_warn`.
    """
    failures = []
    for result in report.filter(col("status").isin("warn", "fail")).collect():
        message = ", ".join(
            f"{name}={value}" for name, value in result.asDict().items()
        )
        if result.status == "warn":
            log.warning("data check warns: %s", message)
        else:
            failures.append(message)
    if failures:
        raise_or_warn("; ".join(failures), report, strict)
    return not failures
