"""Validate the station register's entries and reconcile them with the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, when

from skyledger.functions import geo
from skyledger.operators.joins import skew_safe_left_join

# No time zone differs from local solar time by more than this.
MAX_ZONE_ERROR_MINUTES = 210

_MINUTES_PER_DEGREE = 4
_HALF_DAY_MINUTES = 720


def _explode_problems(df: DataFrame, problems: list[Column]) -> DataFrame:
    """Explode each row into one row per non-null entry of ``problems``."""
    return df.withColumn("problem", explode(array(*problems))).filter(
        col("problem").isNotNull()
    )


def find_register_mismatches(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unregistered stations, stations with no observations and rows outside a station's service dates."""
    daily_counts = observations.groupBy("station_id", "fetch_date").count()
    registered = stations.select(
        "station_id", "opened_on", "closed_on", lit(True).alias("listed")
    )
    problems = [
        when(col("listed").isNull(), "unknown_station"),
        when(col("fetch_date") < col("opened_on"), "before_opening"),
        when(col("fetch_date") > col("closed_on"), "after_closing"),
        when(col("count").isNull(), "never_reported"),
    ]
    return (
        _explode_problems(daily_counts.join(registered, "station_id", "full"), problems)
        .groupBy("station_id", "problem")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
        )
    )


def _matches_time_zone(longitude_col: str) -> Column:
    solar_offset = col("utc_offset_minutes") - col(longitude_col) * _MINUTES_PER_DEGREE
    wrapped_offset = (
        pmod(solar_offset + _HALF_DAY_MINUTES, lit(2 * _HALF_DAY_MINUTES))
        - _HALF_DAY_MINUTES
    )
    return F.abs(wrapped_offset) <= MAX_ZONE_ERROR_MINUTES


def validate_register(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per station and register ``problem`` that would affect the spatial, regional or local-time jobs.

    Coordinates are flagged as swapped if they are in range, or match the time zone, only when reversed.
    """
    coord_columns = ["latitude", "longitude"]
    duplicate_coords = (
        stations.filter(geo.is_located())
        .groupBy(*coord_columns)
        .count()
        .filter(col("count") > 1)
    )
    enriched = skew_safe_left_join(
        stations.join(duplicate_coords, coord_columns, "left"),
        regions.select("region_id", "region_name"),
        "region_id",
    )
    valid_if_swapped = col("longitude").between(-90, 90) & col("latitude").between(
        -180, 180
    )
    coord_problem = (
        when(col("latitude").isNull() | col("longitude").isNull(), "no_coordinates")
        .when(
            ~geo.is_located(),
            when(valid_if_swapped, "swapped_coordinates").otherwise(
                "impossible_coordinates"
            ),
        )
        .when(
            ~_matches_time_zone("longitude")
            & valid_if_swapped
            & _matches_time_zone("latitude"),
            "swapped_coordinates",
        )
        .when(~_matches_time_zone("longitude"), "wrong_time_zone")
    )
    problems = [
        coord_problem,
        when(col("count").isNotNull(), "shared_coordinates"),
        when(col("utc_offset_minutes").isNull(), "no_time_zone"),
        when(col("region_id").isNull(), "no_region"),
        when(
            col("region_id").isNotNull() & col("region_name").isNull(), "unknown_region"
        ),
        when(col("closed_on") < col("opened_on"), "closed_before_opening"),
    ]
    return _explode_problems(enriched, problems).select(
        "station_id", "station_name", "problem"
    )
