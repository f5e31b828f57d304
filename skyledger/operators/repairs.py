"""Detect and repair daily loads that the provider sent in Fahrenheit.

Staging drops such a day's higher readings and misinterprets the lower ones as a heat wave. Detection uses the daily
median, which is robust to outliers and deviates strongly from the medians of the surrounding weeks unless converted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.functions.exact import (
    decimal_literal,
    fahrenheit_to_celsius,
    to_hundredths,
)
from skyledger.operators.days import calendar_window, calendar_median
from skyledger.operators.joins import skew_safe_left_join
from skyledger.settings import DEFAULT_BOUNDS, ERROR_CODES, TemperatureBounds
from skyledger.sources.scratch import materialize

# Each day is compared with a rolling median over CONTEXT_DAYS on either side, which needs at least MIN_DAYS of data
# including the day itself. Consecutive Fahrenheit days are detected as long as they are a minority in that window.
CONTEXT_DAYS = 10
MIN_DAYS = 3

# Thresholds for the deviation from the rolling median, in degrees, and for the factor by which conversion reduces it.
MIN_DEVIATION = 12
MIN_IMPROVEMENT = 3

# Readings more than this many degrees Fahrenheit from the daily median are dropped as outliers.
MAX_DEVIATION_FROM_MEDIAN = 27


def _filter_fahrenheit_candidates(
    observations: DataFrame, bounds: TemperatureBounds
) -> DataFrame:
    """Keep rows with a fetch date whose temperature is within bounds as Fahrenheit and is not an error code."""
    low, high = (
        decimal_literal(round(bound * 1.8 + 32, 3))
        for bound in (bounds.min_temp, bounds.max_temp)
    )
    is_error_code = col("temperature").isin(*map(decimal_literal, ERROR_CODES))
    return observations.filter(
        col("fetch_date").isNotNull()
        & col("temperature").between(low, high)
        & ~is_error_code
    )


def detect_fahrenheit_days(
    observations: DataFrame, bounds: TemperatureBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return ``station_id``, ``fetch_date`` and ``median`` (in hundredths) for each day detected as Fahrenheit."""
    median, baseline = col("median"), col("level")
    daily_medians = (
        _filter_fahrenheit_candidates(observations, bounds)
        .groupBy("station_id", col("fetch_date").alias("data_date"))
        # The median keeps one count per distinct value, so the bounds cap its memory use regardless of row count.
        .agg(F.median(to_hundredths(col("temperature"))).alias("median"))
        .withColumns(
            {
                "level": calendar_median(median, -CONTEXT_DAYS, CONTEXT_DAYS),
                "days": count("*").over(calendar_window(-CONTEXT_DAYS, CONTEXT_DAYS)),
            }
        )
    )
    # Both deviations are in units of 1/900 degree, so no rounding error from division can affect the comparisons.
    raw_deviation = 9 * F.abs(median - baseline)
    converted_deviation = F.abs(5 * (median - 3200) - 9 * baseline)
    return daily_medians.filter(
        (col("days") >= MIN_DAYS)
        & (raw_deviation > 900 * MIN_DEVIATION)
        & (raw_deviation > MIN_IMPROVEMENT * converted_deviation)
    ).select("station_id", col("data_date").alias("fetch_date"), median)


def repair_fahrenheit(
    observations: DataFrame, bounds: TemperatureBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return the plausible rows of detected Fahrenheit days in Celsius, with the original ``reported_temperature``."""
    reported = col("temperature")
    fahrenheit_days = materialize(detect_fahrenheit_days(observations, bounds))
    return (
        skew_safe_left_join(
            _filter_fahrenheit_candidates(observations, bounds),
            fahrenheit_days,
            "station_id",
            "fetch_date",
        )
        .filter(
            F.abs(to_hundredths(reported) - col("median"))
            <= 100 * MAX_DEVIATION_FROM_MEDIAN
        )
        .withColumns(
            {
                "temperature": fahrenheit_to_celsius(reported),
                "reported_temperature": reported,
            }
        )
        .select(*observations.columns, "reported_temperature")
    )
