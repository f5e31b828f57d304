"""Shared input readers and helpers for the named queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.clock import timestamp_lit
from skyledger.operators.climate import archive_days
from skyledger.operators.days import get_usable_days
from skyledger.operators.staging import filter_valid_readings
from skyledger.plans.marts import Marts
from skyledger.settings import RUN_TIME
from skyledger.sources.declared import read_observations, read_source
from skyledger.sources.scratch import new_scratch_path

# Default nightly run date for the named queries.
RUN_DATE = date(2024, 4, 9)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations that pass staging validation."""
    return filter_valid_readings(read_observations(spark, data_dir))


def read_usable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days with sufficient hourly coverage."""
    return get_usable_days(read_readings(spark, data_dir))


def read_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the daily records of the multi-year climate archive."""
    return archive_days(read_source(spark, data_dir, "climate_archive"))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station register."""
    return read_source(spark, data_dir, "stations")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a query's output tables, defaulting to a new scratch path."""
    return output_dir or new_scratch_path(spark)


def get_or_build_daily(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    run_date: date,
    output_dir: str | None,
) -> Marts:
    """Return the marts under ``output_dir``, building the daily table only if it is missing."""
    marts = Marts(spark, resolve_output_dir(spark, output_dir), keys)
    if not marts.daily.version:
        marts.build_daily(read_observations(spark, data_dir, keys), run_date)
    return marts


def get_or_build_marts(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    run_date: date,
    output_dir: str | None,
) -> Marts:
    """Return the marts under ``output_dir``, building the daily and trends tables only if they are missing."""
    marts = get_or_build_daily(spark, data_dir, keys, run_date, output_dir)
    if not marts.trends.version:
        marts.build_trends(run_date)
    return marts


def is_available_as_of(run_date: date) -> Column:
    """Return a predicate for rows created before the run on ``run_date``. A null ``created_at`` always matches."""
    return col("created_at").isNull() | (
        col("created_at") < timestamp_lit(datetime.combine(run_date, RUN_TIME))
    )
