"""Station-day aggregates: a lightweight daily mart without weather conditions, used as input to most analyses."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, first, hour, percentile, unix_date

from skyledger.functions.bits import bitset_agg
from skyledger.functions.exact import READING_TYPE, rounded_mean
from skyledger.settings import MIN_USABLE_HOURS

DAY_KEY = ["station_id", "data_date"]


def aggregate_station_days(readings: DataFrame) -> DataFrame:
    """Aggregate readings per station and collection date, using a single shuffle with map-side aggregation.

    The temperatures match those of the daily mart; ``lowest_reading`` is the unrounded minimum.
    """
    temperature = col("temperature")
    return readings.groupBy("station_id", col("fetch_date").alias("data_date")).agg(
        rounded_mean(temperature).alias("avg_temperature"),
        F.min(temperature).cast(READING_TYPE).alias("min_temperature"),
        F.max(temperature).cast(READING_TYPE).alias("max_temperature"),
        F.min(temperature).alias("lowest_reading"),
        bit_count(bitset_agg(hour("observation_date"))).alias("hours_observed"),
    )


def get_usable_days(readings: DataFrame) -> DataFrame:
    """Return the station-days with enough observed hours to be representative of the whole day."""
    return aggregate_station_days(readings).filter(
        col("hours_observed") >= MIN_USABLE_HOURS
    )


def calendar_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-station window over station-days between two inclusive calendar-day offsets from the current row."""
    return (
        Window.partitionBy("station_id")
        .orderBy(unix_date("data_date"))
        .rangeBetween(start_offset, end_offset)
    )


def value_at_day_offset(value: Column | str, offset: int) -> Column:
    """Return ``value`` from the station-day ``offset`` calendar days later (earlier if negative), or null if absent."""
    return first(value).over(calendar_window(offset, offset))


def calendar_median(value: Column, start_offset: int, end_offset: int) -> Column:
    """Return the median of ``value`` over the station-days in a :func:`calendar_window`."""
    return percentile(value, 0.5).over(calendar_window(start_offset, end_offset))
