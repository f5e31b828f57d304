"""Narrow, non-materialized views of staging and the per-station marts, for inspecting one rule at a time.

Each view selects a few columns from the full model, so Spark prunes the unused columns and aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators.daily import CATEGORY_COUNTS, summarize_daily
from skyledger.operators.days import DAY_KEY
from skyledger.operators.staging import stage_observations
from skyledger.operators.trends import (
    ROLLING_MEANS,
    compute_trends,
    compute_trend_history,
    filter_trusted_days,
)
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import RUN_DATE
from skyledger.settings import BY_STATION
from skyledger.sources.declared import read_observations

_STAGING = f"({sql.staging()})"
_DAILY = f"({sql.daily(by_station=True)})"
_TRENDS = f"({sql.trend_history(by_station=True)})"


def _build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_observations(read_observations(spark, data_dir))


def _build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_daily(_build_staging(spark, data_dir), BY_STATION)


def _build_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_trend_history(_build_daily(spark, data_dir), BY_STATION)


def stg_type_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's timestamps, date and two-decimal temperature after casting."""
    cast_columns = (
        "observation_timestamp",
        "temperature_celsius",
        "data_date",
        "record_created_at",
    )
    return _build_staging(spark, data_dir).select("id", *cast_columns)


STG_TYPE_CASTS_SQL = f"""
    SELECT id, observation_timestamp, temperature_celsius, data_date, record_created_at FROM {_STAGING}"""


def stg_trim_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's trimmed weather condition."""
    return _build_staging(spark, data_dir).select("id", "weather_condition")


STG_TRIM_CONDITION_SQL = f"SELECT id, weather_condition FROM {_STAGING}"


def stg_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's observation hour and the day of week it was fetched."""
    return _build_staging(spark, data_dir).select(
        "id", "observation_hour", "day_of_week"
    )


STG_CALENDAR_PARTS_SQL = f"SELECT id, observation_hour, day_of_week FROM {_STAGING}"


def stg_temperature_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's rounded temperature and the category of its unrounded value."""
    return _build_staging(spark, data_dir).select(
        "id", "temperature_celsius", "temperature_category"
    )


STG_TEMPERATURE_CATEGORY_SQL = (
    f"SELECT id, temperature_celsius, temperature_category FROM {_STAGING}"
)


def stg_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass the staging null and range checks."""
    return _build_staging(spark, data_dir).select(
        "id", "station_id", "observation_timestamp"
    )


STG_QUALITY_FILTER_SQL = f"SELECT id, station_id, observation_timestamp FROM {_STAGING}"


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature minimum, maximum and range per station-day."""
    return _build_daily(spark, data_dir).select(
        *DAY_KEY, "min_temperature", "max_temperature", "temperature_range"
    )


DAILY_EXTREMES_SQL = f"SELECT station_id, data_date, min_temperature, max_temperature, temperature_range FROM {_DAILY}"


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per station-day, computed exactly and rounded once."""
    return _build_daily(spark, data_dir).select(*DAY_KEY, "avg_temperature")


DAILY_MEAN_SQL = f"SELECT station_id, data_date, avg_temperature FROM {_DAILY}"


def daily_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviation of temperature per station-day."""
    return _build_daily(spark, data_dir).select(*DAY_KEY, "temperature_std_dev")


DAILY_DISPERSION_SQL = (
    f"SELECT station_id, data_date, temperature_std_dev FROM {_DAILY}"
)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, distinct hours and distinct conditions per station-day."""
    return _build_daily(spark, data_dir).select(
        *DAY_KEY, "total_observations", "unique_hours_observed", "condition_changes"
    )


DAILY_COUNTS_SQL = f"""
    SELECT station_id, data_date, total_observations, unique_hours_observed, condition_changes FROM {_DAILY}"""


def daily_predominant_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent condition per station-day."""
    return _build_daily(spark, data_dir).select(*DAY_KEY, "predominant_condition")


DAILY_PREDOMINANT_CONDITION_SQL = (
    f"SELECT station_id, data_date, predominant_condition FROM {_DAILY}"
)


def daily_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each of the five temperature categories per station-day."""
    return _build_daily(spark, data_dir).select(*DAY_KEY, *CATEGORY_COUNTS)


DAILY_CATEGORY_HOURS_SQL = f"""
    SELECT station_id, data_date, freezing_hours, cold_hours, mild_hours, warm_hours, hot_hours FROM {_DAILY}"""


def daily_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of week and weekday/weekend label per station-day."""
    return _build_daily(spark, data_dir).select(*DAY_KEY, "day_of_week", "day_type")


DAILY_DAY_TYPE_SQL = (
    f"SELECT station_id, data_date, day_of_week, day_type FROM {_DAILY}"
)


def daily_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and the resulting assessment per station-day."""
    return _build_daily(spark, data_dir).select(
        *DAY_KEY, "avg_temperature", "daily_temperature_assessment"
    )


DAILY_ASSESSMENT_SQL = f"SELECT station_id, data_date, avg_temperature, daily_temperature_assessment FROM {_DAILY}"


def daily_quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hour count and the resulting quality flag per station-day."""
    return _build_daily(spark, data_dir).select(
        *DAY_KEY, "unique_hours_observed", "data_quality_flag"
    )


DAILY_QUALITY_FLAG_SQL = f"SELECT station_id, data_date, unique_hours_observed, data_quality_flag FROM {_DAILY}"


def trend_quality_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days that pass the quality filter for trends."""
    return filter_trusted_days(_build_daily(spark, data_dir)).select(
        *DAY_KEY, "avg_temperature", "data_quality_flag"
    )


TREND_QUALITY_DAYS_SQL = f"""
    SELECT station_id, data_date, avg_temperature, data_quality_flag FROM {_DAILY} WHERE unique_hours_observed >= 12"""


def trend_rolling_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three seven-row rolling means over each station's full history."""
    return _build_trends(spark, data_dir).select(*DAY_KEY, *ROLLING_MEANS)


TREND_ROLLING_7_SQL = f"""
    SELECT station_id, data_date, rolling_avg_7day, rolling_min_7day, rolling_max_7day FROM {_TRENDS}"""


def trend_warmup_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the trend rows in each station's warm-up period, where rolling means are still null."""
    return _build_trends(spark, data_dir).select(
        *DAY_KEY, col("rolling_avg_7day").isNull().alias("is_warming_up")
    )


TREND_WARMUP_MASK_SQL = f"""
    SELECT station_id, data_date, row_number() OVER (PARTITION BY station_id ORDER BY data_date) < 7 AS is_warming_up
    FROM {sql.USABLE}"""


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and weekly temperature changes over each station's full history."""
    return _build_trends(spark, data_dir).select(
        *DAY_KEY, "temp_change_daily", "temp_change_weekly"
    )


TREND_CHANGES_SQL = f"SELECT station_id, data_date, temp_change_daily, temp_change_weekly FROM {_TRENDS}"


def trend_daily_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label days as warming, cooling or stable over each station's full history."""
    return _build_trends(spark, data_dir).select(
        *DAY_KEY, "temp_change_daily", "daily_trend"
    )


TREND_DAILY_LABEL_SQL = (
    f"SELECT station_id, data_date, temp_change_daily, daily_trend FROM {_TRENDS}"
)


def trend_vs_recent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label days as above, below or near the rolling mean over each station's full history."""
    return _build_trends(spark, data_dir).select(
        *DAY_KEY, "avg_temperature", "rolling_avg_7day", "trend_vs_recent_average"
    )


TREND_VS_RECENT_LABEL_SQL = f"""
    SELECT station_id, data_date, avg_temperature, rolling_avg_7day, trend_vs_recent_average FROM {_TRENDS}"""


def trend_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the trend rows within the retention period. Older days still contribute to their values."""
    retained_df = compute_trends(_build_daily(spark, data_dir), run_date, BY_STATION)
    return retained_df.select(*DAY_KEY, "rolling_avg_7day", "temp_change_weekly")


TREND_RETENTION_SQL = f"""
    SELECT station_id, data_date, rolling_avg_7day, temp_change_weekly FROM ({sql.trends(by_station=True)})"""
