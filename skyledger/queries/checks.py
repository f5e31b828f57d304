"""The nightly run's data quality checks, exposed as individual queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import checks
from skyledger.operators.days import aggregate_station_days
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import RUN_DATE, read_readings, get_or_build_daily
from skyledger.settings import BY_STATION, POOLED
from skyledger.sources.declared import read_observations
from skyledger.sources.scratch import materialize

_IMPLAUSIBLE = "(avg_temperature NOT BETWEEN -30 AND 45 OR max_temperature - min_temperature NOT BETWEEN 0 AND 40)"


def check_unique_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids, distinguishing exact duplicates from conflicting rows."""
    return checks.describe_duplicate_ids(read_observations(spark, data_dir))


CHECK_UNIQUE_ID_SQL = """
    SELECT id, count(*) AS occurrences,
           count(DISTINCT (station_id, observation_date, temperature, condition, fetch_date, created_at)) AS versions,
           count(DISTINCT station_id) AS station_count
    FROM observations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each required source column."""
    return checks.with_status(checks.count_nulls(read_observations(spark, data_dir)))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT 'not_null_{column}' AS check_name, count(*) - count({column}) AS failures,
               if(failures > 0, 'fail', 'pass') AS status FROM observations"""
    for column in ("id", "observation_date", "temperature", "fetch_date")
)


def check_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days whose average temperature or daily range is outside plausible bounds."""
    return checks.find_implausible_days(
        aggregate_station_days(read_readings(spark, data_dir)), BY_STATION
    )


CHECK_TEMPERATURE_RANGE_SQL = f"""
    SELECT station_id, data_date, avg_temperature, min_temperature, max_temperature
    FROM {sql.DAYS} WHERE {_IMPLAUSIBLE}"""


def check_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all six checks on the source and the stored pooled daily table, building the table only if it is missing.

    On failure, emit ``DataCheckWarning``, or raise ``DataCheckFailed`` if ``strict``. Both include the report.
    """
    daily_df = get_or_build_daily(
        spark, data_dir, POOLED, run_date, output_dir
    ).daily.read()
    report = materialize(
        checks.run_checks(read_observations(spark, data_dir, POOLED), daily_df)
    )
    checks.enforce_checks(report, strict)
    return report


CHECK_REPORT_SQL = f"""
    SELECT *, if(failures > 0, 'fail', 'pass') AS status
    FROM (
        SELECT 'unique_id' AS check_name, count(*) AS failures FROM ({CHECK_UNIQUE_ID_SQL})
        UNION ALL SELECT check_name, failures FROM ({CHECK_NOT_NULL_SQL})
        UNION ALL SELECT 'temperature_range', count(*) FROM ({sql.daily(by_station=False)}) WHERE {_IMPLAUSIBLE})"""


def check_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, strict: bool = True
) -> DataFrame:
    """Check that the day before ``run_date`` has enough raw rows.

    If it has none and ``strict`` is set, raise ``DataCheckFailed`` with the report.
    """
    report = materialize(
        checks.freshness(read_observations(spark, data_dir, POOLED), run_date)
    )
    checks.enforce_checks(report, strict)
    return report


CHECK_FRESHNESS_SQL = f"""
    SELECT DATE '2024-04-08' AS expected_date, count(*) AS record_count, min(observation_date) AS first_observation,
           max(observation_date) AS last_observation, {sql.freshness("count(*)")} AS status
    FROM observations WHERE fetch_date = DATE '2024-04-08'"""
