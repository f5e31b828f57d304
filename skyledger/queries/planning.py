"""Queries that join weather with external data for energy and logistics planning."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import energy, logistics
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import read_readings, read_stations, read_usable_days
from skyledger.sources.declared import read_source


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days per station and month, with year-to-date totals."""
    return energy.monthly_degree_days(read_usable_days(spark, data_dir))


DEGREE_DAYS_SQL = f"""
    SELECT *, sum(heating_degree_days) OVER w AS heating_year_to_date,
           sum(cooling_degree_days) OVER w AS cooling_year_to_date
    FROM (
        SELECT station_id, {sql.month("data_date")} AS month_start, count(*) AS usable_days,
               sum(greatest(15 - avg_temperature, 0)) AS heating_degree_days,
               sum(greatest(avg_temperature - 25, 0)) AS cooling_degree_days
        FROM {sql.USABLE} GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY station_id, year(month_start) ORDER BY month_start)"""


def energy_by_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy usage by region, temperature assessment and day type."""
    usage = read_source(spark, data_dir, "energy_usage")
    return energy.usage_by_assessment(
        usage, read_usable_days(spark, data_dir), read_stations(spark, data_dir)
    )


ENERGY_BY_ASSESSMENT_SQL = f"""
    SELECT region_id, coalesce({sql.assessment("avg_temperature")}, 'unknown') AS assessment,
           {sql.day_type("data_date")} AS day_type, count(*) AS meter_days, count(DISTINCT meter_id) AS meter_count,
           sum(kwh) AS total_kwh, {sql.ratio("sum(CAST(kwh * 1000 AS BIGINT))", "10 * count(*)")} AS avg_kwh
    FROM {sql.METER_DAYS} LEFT JOIN {sql.USABLE} USING (station_id, data_date) LEFT JOIN stations USING (station_id)
    GROUP BY 1, 2, 3"""


def energy_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each meter's base load and its heating and cooling sensitivity."""
    return energy.fit_demand_curves(
        read_source(spark, data_dir, "energy_usage"), read_usable_days(spark, data_dir)
    )


def delivery_weather_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery to its station's latest reading as of departure."""
    return logistics.weather_at_departure(
        read_source(spark, data_dir, "deliveries"), read_readings(spark, data_dir)
    )


DELIVERY_WEATHER_AT_DEPARTURE_SQL = f"""
    SELECT delivery_id, observation_date AS observed_at, temperature, trimmed AS weather_condition,
           arrived_at > promised_at AS is_late
    FROM deliveries d LEFT JOIN {sql.VALID} v
      ON v.station_id = d.station_id AND observation_date BETWEEN departed_at - INTERVAL 3 HOURS AND departed_at
    QUALIFY row_number() OVER (PARTITION BY delivery_id
                               ORDER BY observation_date DESC, temperature, trimmed NULLS LAST) = 1"""


def delivery_temperature_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each delivery's temperature exposure between departure and arrival."""
    return logistics.trip_exposure(
        read_source(spark, data_dir, "deliveries"), read_readings(spark, data_dir)
    )


DELIVERY_TEMPERATURE_EXPOSURE_SQL = f"""
    SELECT delivery_id, count(cents) AS reading_count, count(*) FILTER (temperature < 0) AS freezing_count,
           count(*) FILTER (temperature > 30) AS hot_count, {sql.EXTREMES_AND_MEAN}
    FROM deliveries d LEFT JOIN {sql.VALID} v
      ON v.station_id = d.station_id AND observation_date BETWEEN departed_at AND arrived_at
    WHERE d.station_id IS NOT NULL AND arrived_at >= departed_at GROUP BY 1"""
