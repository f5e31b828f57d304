"""Stakeholder reports and dashboard queries over the daily and trends marts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from skyledger.functions.exact import STATISTIC_TYPE
from skyledger.settings import ASSESSMENT_DASHBOARD_MONTHS, POOLED, TREND_DASHBOARD_DAYS

# data_date must come first in both tuples so that max() over a struct of these columns returns the latest row.
DAILY_REPORT_COLUMNS = (
    "data_date",
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "predominant_condition",
    "daily_temperature_assessment",
    "data_quality_flag",
)
TREND_REPORT_COLUMNS = (
    "data_date",
    "temp_change_daily",
    "daily_trend",
    "rolling_avg_7day",
)

RUN_REPORT_COLUMNS = {
    "summary_date": "string",
    "avg_temperature": STATISTIC_TYPE,
    **dict.fromkeys(
        (
            "temperature_range",
            "weather_condition",
            "assessment",
            "data_quality",
            "trend",
        ),
        "string",
    ),
    "temp_change": STATISTIC_TYPE,
    "rolling_avg": STATISTIC_TYPE,
    "records_processed": "bigint",
}


def _get_latest_rows(
    mart_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    latest_df = mart_df.groupBy(*keys).agg(
        F.max(struct(*value_columns)).alias("newest")
    )
    return latest_df.filter(col("newest").isNotNull()).select(*keys, "newest.*")


def get_latest_day(daily_df: DataFrame, keys: Sequence[str] = POOLED) -> DataFrame:
    """Return the latest daily mart row for each location, regardless of its quality flag."""
    return _get_latest_rows(daily_df, keys, DAILY_REPORT_COLUMNS)


def get_latest_trend(trends_df: DataFrame, keys: Sequence[str] = POOLED) -> DataFrame:
    """Return the latest trends mart row for each location."""
    return _get_latest_rows(trends_df, keys, TREND_REPORT_COLUMNS)


def _merge_by_key(
    keys: Sequence[str], left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    """Union two DataFrames and take the max of each non-key column per key. Unlike in a join, ``keys`` may be empty."""
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return union_df.groupBy(*keys).agg(
        *[
            F.max(column).alias(column)
            for column in union_df.columns
            if column not in keys
        ]
    )


def format_temperature(temperature: Column) -> Column:
    """Format a temperature for display, e.g. ``-3.50°C``."""
    return concat(temperature.cast("string"), lit("°C"))


def summarize_business(
    daily_df: DataFrame, trends_df: DataFrame, keys: Sequence[str] = POOLED
) -> DataFrame:
    """Combine each location's latest daily row with its latest trend row.

    The two rows are selected independently, so ``trend_date`` precedes ``summary_date`` when the latest day is
    incomplete. A null temperature change is reported as 0, and a rolling average of exactly 0 is reported as null.
    """
    latest_df = _merge_by_key(
        keys,
        daily_df.select(*keys, struct(*DAILY_REPORT_COLUMNS).alias("day")),
        trends_df.select(*keys, struct(*TREND_REPORT_COLUMNS).alias("recent")),
    )
    day, trend = col("day"), col("recent")
    return latest_df.filter(day.isNotNull()).select(
        *keys,
        day.data_date.alias("summary_date"),
        day.avg_temperature.alias("avg_temperature"),
        concat_ws(
            " to ",
            format_temperature(day.min_temperature),
            format_temperature(day.max_temperature),
        ).alias("temperature_range"),
        day.predominant_condition.alias("weather_condition"),
        day.daily_temperature_assessment.alias("assessment"),
        day.data_quality_flag.alias("data_quality"),
        trend.data_date.alias("trend_date"),
        coalesce(trend.daily_trend, lit("unknown")).alias("trend"),
        coalesce(trend.temp_change_daily, lit(0))
        .cast(STATISTIC_TYPE)
        .alias("temp_change"),
        when(trend.rolling_avg_7day != 0, trend.rolling_avg_7day).alias("rolling_avg"),
    )


def build_run_report(summary_df: DataFrame, freshness_df: DataFrame) -> DataFrame:
    """Return exactly one row with a single location's business summary and the run's processed record count.

    If the summary is empty, ``summary_date`` is ``unknown`` and the other summary columns are null.
    """
    merged_df = _merge_by_key(
        POOLED, summary_df.drop("trend_date"), freshness_df.select("record_count")
    )
    return merged_df.withColumns(
        {
            "summary_date": coalesce(
                col("summary_date").cast("string"), lit("unknown")
            ),
            "records_processed": when(col("record_count") > 0, col("record_count")),
        }
    ).drop("record_count")


def recent_trends(
    trends_df: DataFrame,
    run_date: date,
    keys: Sequence[str] = POOLED,
    days: int = TREND_DASHBOARD_DAYS,
) -> DataFrame:
    """Return the last ``days`` days of the trends mart in ascending date order, for the logistics dashboard."""
    return (
        trends_df.filter(col("data_date") >= run_date - timedelta(days))
        .select(
            *keys, "data_date", "avg_temperature", "rolling_avg_7day", "daily_trend"
        )
        .orderBy("data_date", *keys)
    )


def assessment_distribution(
    daily_df: DataFrame,
    run_date: date,
    keys: Sequence[str] = POOLED,
    months: int = ASSESSMENT_DASHBOARD_MONTHS,
) -> DataFrame:
    """Return the count and unrounded mean temperature of recent days per assessment, for the energy dashboard."""
    return (
        daily_df.filter(col("data_date") >= add_months(lit(run_date), -months))
        .groupBy(*keys, "daily_temperature_assessment")
        .agg(
            count("*").alias("day_count"),
            (F.sum("avg_temperature").cast("double") / count("*")).alias("avg_temp"),
        )
    )
