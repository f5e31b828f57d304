"""The trends mart, which uses row-based windows, and its calendar-based counterpart.

All windows run over daily rows, so a location's partition size is bounded by the date range, not by its reading count.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    first,
    lag,
    lit,
    month,
    when,
    year,
)

from skyledger.functions.exact import STATISTIC_TYPE, to_hundredths, mean_from_sum
from skyledger.functions.labels import anomaly_label, trend_label
from skyledger.operators.days import calendar_window, value_at_day_offset
from skyledger.settings import POOLED, RETENTION_DAYS, TREND_WINDOW_ROWS

TRUSTED_FLAGS = ("complete", "good")
ROLLING_MEANS = {
    "rolling_avg_7day": "avg_temperature",
    "rolling_min_7day": "min_temperature",
    "rolling_max_7day": "max_temperature",
}


def filter_trusted_days(daily_df: DataFrame) -> DataFrame:
    """Return the daily mart rows whose quality flag qualifies them for trend calculations."""
    return daily_df.filter(col("data_quality_flag").isin(*TRUSTED_FLAGS))


def compute_trend_history(
    daily_df: DataFrame, keys: Sequence[str] = POOLED
) -> DataFrame:
    """Compute rolling averages, temperature changes and trend labels for every trusted day.

    Window offsets count trusted rows, so the weekly lag spans more than a week when days are missing. Rolling averages
    are null until the window frame is full.
    """
    window = Window.partitionBy(*keys).orderBy("data_date")
    rolling_window = window.rowsBetween(1 - TREND_WINDOW_ROWS, 0)
    is_window_full = count("*").over(rolling_window) == TREND_WINDOW_ROWS
    mean = col("avg_temperature")
    metrics_df = filter_trusted_days(daily_df).select(
        *keys,
        "data_date",
        *ROLLING_MEANS.values(),
        "predominant_condition",
        *[
            when(
                is_window_full, F.sum(to_hundredths(col(source))).over(rolling_window)
            ).alias(name)
            for name, source in ROLLING_MEANS.items()
        ],
        (mean - lag(mean).over(window)).cast(STATISTIC_TYPE).alias("temp_change_daily"),
        (mean - lag(mean, TREND_WINDOW_ROWS).over(window))
        .cast(STATISTIC_TYPE)
        .alias("temp_change_weekly"),
    )
    return metrics_df.withColumns(
        {
            name: mean_from_sum(col(name), lit(TREND_WINDOW_ROWS))
            for name in ROLLING_MEANS
        }
    ).select(
        "*",
        trend_label(col("temp_change_daily")).alias("daily_trend"),
        anomaly_label(mean - col("rolling_avg_7day")).alias("trend_vs_recent_average"),
    )


def compute_trends(
    daily_df: DataFrame,
    run_date: date,
    keys: Sequence[str] = POOLED,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Build the trends mart: run :func:`compute_trend_history` on all days, then filter to the retention period."""
    return compute_trend_history(daily_df, keys).filter(
        col("data_date") >= run_date - timedelta(retention_days)
    )


def compute_calendar_changes(
    days_df: DataFrame, min_days_in_week: int = 4
) -> DataFrame:
    """Compute day-over-day, week-over-week and year-over-year changes; null if the comparison date is missing."""
    mean = col("avg_temperature")
    week_window = calendar_window(-6, 0)
    prev_year_window = (
        Window.partitionBy("station_id", month("data_date"), dayofmonth("data_date"))
        .orderBy(year("data_date"))
        .rangeBetween(-1, -1)
    )
    changes_df = days_df.select(
        "station_id",
        "data_date",
        mean,
        count("*").over(week_window).cast("int").alias("days_in_week"),
        F.sum(to_hundredths(mean)).over(week_window).alias("week_avg"),
        (mean - value_at_day_offset(mean, -1)).cast(STATISTIC_TYPE).alias("change_day"),
        (mean - value_at_day_offset(mean, -7))
        .cast(STATISTIC_TYPE)
        .alias("change_week"),
        (mean - first(mean).over(prev_year_window))
        .cast(STATISTIC_TYPE)
        .alias("change_year"),
    )
    day_count = col("days_in_week")
    return changes_df.withColumn(
        "week_avg",
        when(day_count >= min_days_in_week, mean_from_sum(col("week_avg"), day_count)),
    )


def trend_alerts(days_df: DataFrame) -> DataFrame:
    """Find days that are warming or cooling relative to the station's previous row, regardless of the date gap."""
    station_window = Window.partitionBy("station_id").orderBy("data_date")
    mean = col("avg_temperature")
    return (
        days_df.select(
            "station_id",
            "data_date",
            mean,
            lag("data_date").over(station_window).alias("previous_date"),
            (mean - lag(mean).over(station_window))
            .cast(STATISTIC_TYPE)
            .alias("temp_change_daily"),
        )
        .withColumn("daily_trend", trend_label(col("temp_change_daily")))
        .filter(col("daily_trend") != "stable")
    )
