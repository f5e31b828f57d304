"""Queries for exact and approximate regional weather aggregates."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import estimates, regions
from skyledger.operators.days import aggregate_station_days
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import read_readings, read_stations, read_usable_days
from skyledger.sources.declared import read_source

_CHAINS = """
    RECURSIVE chains AS (
        SELECT region_id AS origin, [region_id] AS path, * FROM climate_regions
        UNION ALL
        SELECT origin, list_append(path, r.region_id), r.*
        FROM chains c JOIN climate_regions r ON r.region_id = c.parent_id WHERE NOT list_contains(path, r.region_id))"""


def _read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "climate_regions")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard aggregates for every combination of region, month and day type."""
    return regions.build_reading_cube(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


DASHBOARD_CUBE_SQL = f"""
    SELECT grouping(region_id, month_start, day_type) AS rollup_level, region_id, month_start, day_type,
           count(*) AS reading_count, count(DISTINCT station_id) AS station_count,
           count(*) FILTER (temperature < 0) AS freezing_count, count(*) FILTER (temperature > 30) AS hot_count,
           {sql.EXTREMES_AND_MEAN}
    FROM (
        SELECT *, {sql.month("fetch_date")} AS month_start, {sql.day_type("fetch_date")} AS day_type
        FROM {sql.VALID} LEFT JOIN stations USING (station_id))
    GROUP BY CUBE (region_id, month_start, day_type) HAVING count(*) > 0"""


def regional_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest and three coldest station-days per region and month."""
    return regions.find_extreme_days(
        read_usable_days(spark, data_dir), read_stations(spark, data_dir)
    )


REGIONAL_EXTREME_DAYS_SQL = " UNION ALL ".join(
    f"""SELECT region_id, {sql.month("data_date")} AS month_start, '{kind}' AS extreme_kind,
               row_number() OVER (PARTITION BY region_id, month_start
                                  ORDER BY avg_temperature {direction}, data_date, station_id) AS place_no,
               station_id, station_name, data_date, avg_temperature
        FROM {sql.USABLE} JOIN stations USING (station_id) WHERE region_id IS NOT NULL QUALIFY place_no <= 3"""
    for kind, direction in (("warmest", "DESC"), ("coldest", "ASC"))
)


def regional_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days outside their region's limits, inheriting unset limits from the nearest ancestor with them."""
    station_days = aggregate_station_days(read_readings(spark, data_dir))
    return regions.find_regional_limit_violations(
        station_days, read_stations(spark, data_dir), _read_regions(spark, data_dir)
    )


REGIONAL_RANGE_CHECK_SQL = f"""
    WITH {_CHAINS},
    limits AS (
        SELECT origin AS region_id, any_value(min_daily_avg ORDER BY len(path)) AS low,
               any_value(max_daily_avg ORDER BY len(path)) AS high,
               any_value(max_daily_range ORDER BY len(path)) AS wide
        FROM chains GROUP BY 1)
    SELECT station_id, data_date, avg_temperature, max_temperature - min_temperature AS temperature_range,
           coalesce(low, -30) AS min_daily_avg, coalesce(high, 45) AS max_daily_avg,
           coalesce(wide, 40) AS max_daily_range,
           CASE WHEN avg_temperature < min_daily_avg THEN 'too_cold' WHEN avg_temperature > max_daily_avg THEN 'too_hot'
                WHEN temperature_range > max_daily_range THEN 'too_wide' END AS violation
    FROM {sql.DAYS} LEFT JOIN stations USING (station_id) LEFT JOIN limits USING (region_id)
    WHERE violation IS NOT NULL"""


def region_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily station weather to every level of the region hierarchy."""
    station_days = read_usable_days(spark, data_dir)
    return regions.roll_up_regions(
        station_days, read_stations(spark, data_dir), _read_regions(spark, data_dir)
    )


REGION_TREE_ROLLUP_SQL = f"""
    WITH {_CHAINS}
    SELECT c.region_id, data_date, (SELECT count(*) FROM chains WHERE origin = c.region_id) AS region_depth,
           count(*) AS station_count, {sql.mean("avg_cents")} AS avg_temperature,
           min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature
    FROM {sql.USABLE} JOIN stations s USING (station_id) JOIN chains c ON c.origin = s.region_id GROUP BY 1, 2"""


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles per region and month."""
    return estimates.estimate_regional_quantiles(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-hour counts per day and over the trailing 30 days."""
    return estimates.estimate_network_coverage(read_readings(spark, data_dir))


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weather conditions that appear in at least one percent of each month's rows."""
    return estimates.find_frequent_conditions(read_readings(spark, data_dir))


APPROX_FREQUENT_CONDITIONS_SQL = f"""
    SELECT *, CAST(sum(estimated_count) OVER (PARTITION BY month_start) AS BIGINT) AS month_total
    FROM (
        SELECT {sql.month("fetch_date")} AS month_start, trimmed AS weather_condition, count(*) AS estimated_count
        FROM {sql.VALID} WHERE condition IS NOT NULL GROUP BY 1, 2)
    QUALIFY estimated_count * 100 >= month_total"""
