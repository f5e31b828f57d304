"""Weather metrics for logistics planning, based on the readings at each delivery's station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trim

from skyledger.functions.clock import HOUR, from_micros, to_micros
from skyledger.functions.exact import (
    READING_TYPE,
    from_hundredths,
    to_hundredths,
    mean_from_sum,
)
from skyledger.functions.labels import is_freezing, is_hot
from skyledger.operators.intervals import aggregate_over_intervals

FROST_AGGREGATIONS = {
    "first_frost_at": F.min,
    "frost_readings": F.sum,
    "lowest_temperature": F.min,
}


def is_late() -> Column:
    """Return whether a delivery arrived after the promised time, or null if either timestamp is null."""
    return col("arrived_at") > col("promised_at")


def _has_departure() -> Column:
    return col("station_id").isNotNull() & col("departed_at").isNotNull()


def with_departure_window(
    deliveries: DataFrame, hours_before: int, hours_after: int
) -> DataFrame:
    """Keep deliveries with a known departure and add the window bounds ``first`` and ``last``, in microseconds."""
    departure = to_micros(col("departed_at"))
    return deliveries.filter(_has_departure()).withColumns(
        {
            "first": departure - hours_before * HOUR,
            "last": departure + hours_after * HOUR,
        }
    )


def weather_at_departure(
    deliveries: DataFrame, readings: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Join each delivery to its station's latest reading as of departure, looking back at most ``max_age_hours``.

    Timestamp ties are broken by lowest temperature, then by condition in ascending order with nulls last.
    """
    event_time = col("at")
    condition = trim("condition")
    sort_key = struct(
        (-event_time).alias("age"),
        "temperature",
        condition.isNull().alias("unnamed"),
        condition.alias("condition"),
    )
    points = readings.select(
        "station_id",
        to_micros(col("observation_date")).alias("at"),
        "temperature",
        "condition",
    )
    flagged = deliveries.withColumn("is_late", is_late())
    intervals = with_departure_window(flagged, max_age_hours, 0).select(
        "delivery_id", "is_late", "station_id", "first", "last"
    )
    missing_departure = flagged.filter(~_has_departure()).select(
        "delivery_id", "is_late"
    )
    return (
        aggregate_over_intervals(
            intervals, points, {"reading": F.min}, {"reading": sort_key}
        )
        .unionByName(missing_departure, allowMissingColumns=True)
        .select(
            "delivery_id",
            from_micros(-col("reading.age")).alias("observed_at"),
            "reading.temperature",
            col("reading.condition").alias("weather_condition"),
            "is_late",
        )
    )


def trip_exposure(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the station's readings from departure to arrival for each completed trip, regardless of duration."""
    trips = deliveries.filter(
        _has_departure() & (col("arrived_at") >= col("departed_at"))
    ).select(
        "delivery_id",
        "station_id",
        to_micros(col("departed_at")).alias("first"),
        to_micros(col("arrived_at")).alias("last"),
    )
    temperature = col("temperature")
    counts = {
        "reading_count": lit(1),
        "freezing_count": is_freezing(temperature).cast("int"),
        "hot_count": is_hot(temperature).cast("int"),
    }
    statistics = {"lowest": F.min, "highest": F.max, "total": F.sum}
    measures = {**counts, **dict.fromkeys(statistics, to_hundredths(temperature))}
    points = readings.select(
        "station_id", to_micros(col("observation_date")).alias("at"), "temperature"
    )
    return aggregate_over_intervals(
        trips, points, {**dict.fromkeys(counts, F.sum), **statistics}, measures
    ).select(
        "delivery_id",
        *[coalesce(name, lit(0)).alias(name) for name in counts],
        from_hundredths(col("lowest"), READING_TYPE).alias("min_temperature"),
        from_hundredths(col("highest"), READING_TYPE).alias("max_temperature"),
        mean_from_sum(col("total"), col("reading_count")).alias("avg_temperature"),
    )


def frost_around_departure(
    deliveries: DataFrame, frost: DataFrame, hours_before: int, hours_after: int
) -> DataFrame:
    """Return the deliveries with frost in their departure window, along with the aggregated frost measures.

    ``frost`` holds the ``FROST_AGGREGATIONS`` measures per station and timestamp (``first_frost_at``).
    """
    intervals = with_departure_window(
        deliveries.select("delivery_id", "station_id", "departed_at"),
        hours_before,
        hours_after,
    )
    points = frost.withColumn("at", to_micros(col("first_frost_at")))
    return aggregate_over_intervals(intervals, points, FROST_AGGREGATIONS).filter(
        col("frost_readings") > 0
    )
