"""Spatial queries over stations and their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators import spatial
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.neighbour_medians import compare_with_neighbours
from skyledger.operators.neighbourhoods import Neighbourhoods, find_neighbourhoods
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import read_stations, read_usable_days


def _load_neighbourhoods(spark: SparkSession, data_dir: str) -> Neighbourhoods:
    return find_neighbourhoods(read_stations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each station's nearest active neighbours, for use as fallbacks during outages."""
    stations = read_stations(spark, data_dir)
    return nearest_neighbours(
        stations, stations.filter(col("closed_on").isNull()), count
    )


NEAREST_STATIONS_SQL = f"""
    SELECT station_id,
           row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km * 1000), neighbour_id)
               AS neighbour_rank,
           neighbour_id, distance_km, elevation_diff_m
    FROM (
        SELECT a.station_id, b.station_id AS neighbour_id, {sql.distance("a", "b")} AS distance_km,
               CAST(b.elevation_m AS BIGINT) - a.elevation_m AS elevation_diff_m
        FROM {sql.LOCATED_STATIONS} a JOIN {sql.LOCATED_STATIONS} b ON a.station_id <> b.station_id AND b.closed_on IS NULL)
    QUALIFY neighbour_rank <= 3"""


def neighbour_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily mean with the median of neighbours within 25 km to detect sensor bias and unit errors."""
    return compare_with_neighbours(
        read_usable_days(spark, data_dir), _load_neighbourhoods(spark, data_dir)
    )


NEIGHBOUR_CONSISTENCY_CHECK_SQL = f"""
    WITH days AS {sql.USABLE}
    SELECT station_id, data_date, avg_temperature, len(means) AS neighbour_count,
           (means[(len(means) + 1) // 2] + means[len(means) // 2 + 1]) * 0.5 AS neighbour_median,
           avg_temperature - neighbour_median AS deviation, abs(deviation) > 5 AS is_suspect
    FROM (
        SELECT a.station_id, a.data_date, a.avg_temperature, list_sort(list(b.avg_temperature)) AS means
        FROM days a JOIN {sql.NEIGHBOUR_PAIRS} n USING (station_id)
        JOIN days b ON b.station_id = n.neighbour_id AND b.data_date = a.data_date GROUP BY 1, 2, 3)
    WHERE len(means) >= 3"""


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily means onto a quarter-degree latitude/longitude grid."""
    return spatial.interpolate_to_grid(
        read_usable_days(spark, data_dir), read_stations(spark, data_dir)
    )


TEMPERATURE_GRID_SQL = f"""
    WITH nodes AS (SELECT i / 4 AS latitude, unnest(range(-720, 720)) / 4 AS longitude FROM range(-359, 360) t(i)),
    weights AS (
        SELECT station_id, CAST(n.latitude AS DECIMAL(5, 2)) AS grid_lat,
               CAST(n.longitude AS DECIMAL(5, 2)) AS grid_lon,
               {sql.distance("s", "n")} AS km, 1 / pow(greatest(km, 1), 2) AS weight
        FROM {sql.LOCATED_STATIONS} s JOIN nodes n ON n.latitude BETWEEN s.latitude - 0.25 AND s.latitude + 0.25 WHERE km <= 25)
    SELECT grid_lat, grid_lon, data_date, count(*) AS station_count,
           sum(avg_temperature * weight) / sum(weight) AS temperature
    FROM {sql.USABLE} JOIN weights USING (station_id) GROUP BY 1, 2, 3"""


def frost_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frost events as connected components of freezing station-days adjacent in space or time."""
    return spatial.find_frost_outbreaks(
        read_usable_days(spark, data_dir), _load_neighbourhoods(spark, data_dir)
    )


def spatial_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily means from neighbours, propagating estimates where the neighbours also lack data."""
    return spatial.fill_from_neighbours(
        read_usable_days(spark, data_dir), _load_neighbourhoods(spark, data_dir)
    )
