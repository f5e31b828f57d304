"""Hourly aggregates stored as arrays, with one row per station and calendar day.

Only the daily rows are shuffled and sorted, so the work per station is bounded by the number of days. Neighboring hours
are looked up by array index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    get,
    hour,
    lead,
    lit,
    sequence,
    when,
)

from skyledger.functions.clock import epoch_day
from skyledger.functions.slots import by_slot

HOURS_PER_DAY = 24


def hours_by_day(readings: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per station and observation ``day``, with an array of 24 hourly values for each SQL aggregate."""
    timestamp = col("observation_date")
    return (
        readings.withColumn("slot", hour(timestamp))
        .groupBy("station_id", epoch_day(timestamp).alias("day"))
        .agg(
            *[
                by_slot(aggregate, "slot", HOURS_PER_DAY).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
    )


def explode_hours(days: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Explode :func:`hours_by_day` output to one row per ``hour``, including hours without readings.

    Use :func:`value_at_hour_offset` to read the ``array_columns`` of the result.
    """
    station_window = Window.partitionBy("station_id").orderBy("day")
    day = col("day")

    def adjacent_day_array(column: str, offset: int) -> Column:
        null_array = array_repeat(
            lit(None).cast(days.schema[column].dataType.elementType), HOURS_PER_DAY
        )
        has_adjacent_day = lead(day, offset).over(station_window) == day + offset
        return when(
            has_adjacent_day, lead(column, offset).over(station_window)
        ).otherwise(null_array)

    return (
        days.withColumns(
            {
                c: concat(adjacent_day_array(c, -1), c, adjacent_day_array(c, 1))
                for c in array_columns
            }
        )
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .withColumn("hour", day.cast("long") * HOURS_PER_DAY + col("slot"))
    )


def value_at_hour_offset(column: str, offset: Column | int = 0) -> Column:
    """Return the station's value ``offset`` hours later (earlier if negative), or null if absent.

    Applies to :func:`explode_hours` output and supports offsets of up to one day in either direction.
    """
    return get(column, col("slot") + (HOURS_PER_DAY + offset))
