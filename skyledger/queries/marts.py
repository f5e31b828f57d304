"""Queries that build and rebuild the staging view and the daily and trends marts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from skyledger.operators.staging import stage_observations
from skyledger.plans.marts import Marts, describe_layers, register_staging_view
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import RUN_DATE, is_available_as_of, resolve_output_dir
from skyledger.settings import BY_STATION, POOLED, TemperatureBounds
from skyledger.sources.declared import read_observations

MILD_CLIMATE = TemperatureBounds(min_temp=-10, max_temp=35)


def stg_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view of valid readings, cast, trimmed and categorised."""
    return register_staging_view(read_observations(spark, data_dir))


STG_OBSERVATIONS_SQL = sql.staging()


def stg_quality_filter_custom_bounds(
    spark: SparkSession, data_dir: str, bounds: TemperatureBounds = MILD_CLIMATE
) -> DataFrame:
    """Stage observations with custom temperature bounds, defaulting to the narrower range of a mild climate."""
    return stage_observations(read_observations(spark, data_dir), bounds)


STG_QUALITY_FILTER_CUSTOM_BOUNDS_SQL = sql.staging(-10, 35)


def publish_daily(
    observations: DataFrame, keys: Sequence[str], run_date: date, output_dir: str | None
) -> Marts:
    """Overwrite the daily table under ``output_dir``."""
    spark = observations.sparkSession
    marts = Marts(spark, resolve_output_dir(spark, output_dir), keys)
    marts.build_daily(observations, run_date)
    return marts


def publish_marts(
    observations: DataFrame, keys: Sequence[str], run_date: date, output_dir: str | None
) -> Marts:
    """Overwrite the daily and trends tables under ``output_dir``."""
    marts = publish_daily(observations, keys, run_date, output_dir)
    marts.build_trends(run_date)
    return marts


def daily_weather_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily mart with all stations pooled into one location."""
    return publish_daily(
        read_observations(spark, data_dir, POOLED), POOLED, run_date, output_dir
    ).daily.read()


DAILY_WEATHER_SUMMARY_SQL = sql.daily(by_station=False)


def daily_weather_summary_by_station(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily mart with one row per station and day."""
    return publish_daily(
        read_observations(spark, data_dir), BY_STATION, run_date, output_dir
    ).daily.read()


DAILY_WEATHER_SUMMARY_BY_STATION_SQL = sql.daily(by_station=True)


def weather_trends(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the pooled trends mart from the stored daily table and return it in descending date order."""
    marts = publish_marts(
        read_observations(spark, data_dir, POOLED), POOLED, run_date, output_dir
    )
    return marts.trends.read().orderBy(desc("data_date"))


WEATHER_TRENDS_SQL = sql.trends(by_station=False)


def weather_trends_by_station(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the per-station trends mart from the stored daily table."""
    return publish_marts(
        read_observations(spark, data_dir), BY_STATION, run_date, output_dir
    ).trends.read()


WEATHER_TRENDS_BY_STATION_SQL = sql.trends(by_station=True)


def roundtrip_daily_mart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the per-station daily mart and query its files with plain SQL, as a dashboard would."""
    return spark.sql(
        publish_daily(
            read_observations(spark, data_dir), BY_STATION, run_date, output_dir
        ).daily.as_sql()
    )


ROUNDTRIP_DAILY_MART_SQL = DAILY_WEATHER_SUMMARY_BY_STATION_SQL


def rebuild_marts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the staging view and both per-station marts, then return control totals per layer and month."""
    observations = read_observations(spark, data_dir)
    staging = register_staging_view(observations)
    return describe_layers(
        staging, publish_marts(observations, BY_STATION, run_date, output_dir)
    )


REBUILD_MARTS_SQL = f"""
    SELECT layer, {sql.month("data_date")} AS month_start, count(*) AS row_count,
           count(DISTINCT station_id) AS station_count, min(data_date) AS first_date, max(data_date) AS last_date,
           sum(value) AS temperature_sum
    FROM (
        SELECT 'staging' AS layer, station_id, data_date, temperature_celsius AS value FROM ({STG_OBSERVATIONS_SQL})
        UNION ALL SELECT 'daily', station_id, data_date, avg_temperature FROM {sql.DAYS}
        UNION ALL SELECT 'trends', station_id, data_date, avg_temperature FROM ({WEATHER_TRENDS_BY_STATION_SQL}))
    GROUP BY 1, 2"""


def rebuild_marts_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a failure between the daily and trends builds, resume the rebuild and return the trends table."""
    observations = read_observations(spark, data_dir)
    marts_dir = resolve_output_dir(spark, output_dir)
    previous_run_date = run_date - timedelta(days=1)
    publish_marts(
        observations.filter(is_available_as_of(previous_run_date)),
        BY_STATION,
        previous_run_date,
        marts_dir,
    )
    publish_daily(observations, BY_STATION, run_date, marts_dir)

    restarted_marts = Marts(spark, marts_dir, BY_STATION)
    restarted_marts.resume(observations, run_date)
    return restarted_marts.trends.read()


REBUILD_MARTS_RESTART_SQL = WEATHER_TRENDS_BY_STATION_SQL
