"""Queries for monitoring loads, source data quality and sensor health."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import loads, quality, register, sensors
from skyledger.operators.checks import expected_date
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import RUN_DATE, read_readings, read_stations
from skyledger.sources.declared import (
    OBSERVATION_COLUMNS,
    read_observations,
    read_source,
)

FIRST_COLLECTION = date(2023, 1, 1)

_SERIES = f"""(
    SELECT station_id, observation_date, min(temperature) AS temperature FROM {sql.VALID} GROUP BY 1, 2)
    WINDOW series AS (PARTITION BY station_id ORDER BY observation_date)"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loader's reported row counts with the source table, per station and fetch date."""
    return loads.reconcile_loads(
        read_observations(spark, data_dir), read_source(spark, data_dir, "load_runs")
    )


LOAD_RECONCILIATION_SQL = """
    SELECT station_id, fetch_date, count(load_id) AS attempts, count(*) FILTER (ok) AS successes,
           if(count(*) FILTER (ok AND sent IS NULL) = 0, CAST(sum(sent) FILTER (ok) AS BIGINT), NULL) AS rows_sent,
           count(*) - attempts AS rows_stored,
           CASE WHEN successes + rows_stored = 0 THEN 'not_loaded' WHEN successes = 0 THEN 'unconfirmed'
                WHEN rows_stored < rows_sent THEN 'shortfall' WHEN rows_stored > rows_sent THEN 'surplus'
                WHEN rows_stored = rows_sent THEN 'match' ELSE 'unknown' END AS verdict,
           count(*) FILTER (ok AND finished_at <= fetch_date + INTERVAL '27 hours 5 minutes') > 0 AS on_time
    FROM (
        SELECT station_id, fetch_date, load_id, load_state = 'success' AS ok, rows_sent AS sent, finished_at
        FROM load_runs
        UNION ALL BY NAME SELECT station_id, fetch_date FROM observations WHERE fetch_date IS NOT NULL)
    GROUP BY 1, 2"""


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions and dates with widespread load failures, and the error that affected the most stations."""
    return loads.find_incidents(
        read_source(spark, data_dir, "load_runs"), read_stations(spark, data_dir)
    )


LOAD_INCIDENTS_SQL = """
    WITH runs AS (
        SELECT *, load_state = 'failed' AS failed,
               lower(trim(split_part(coalesce(error_text, 'unknown'), ':', 1), ' ')) AS error,
               bool_or(load_state = 'success') OVER (PARTITION BY station_id, fetch_date) AS loaded
        FROM load_runs JOIN stations USING (station_id) WHERE region_id IS NOT NULL)
    SELECT region_id, fetch_date, count(DISTINCT station_id) AS station_count,
           count(DISTINCT station_id) FILTER (failed) AS failed_stations,
           count(DISTINCT station_id) FILTER (failed AND NOT loaded) AS unrecovered,
           first(error ORDER BY met_by DESC, error) AS main_error
    FROM (
        SELECT *, count(DISTINCT station_id) FILTER (failed) OVER (PARTITION BY region_id, fetch_date, error) AS met_by
        FROM runs)
    GROUP BY 1, 2 HAVING failed_stations >= 3 AND failed_stations >= 0.4 * station_count"""


def freshness_calendar(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    since: date = FIRST_COLLECTION,
) -> DataFrame:
    """Run the freshness check for every station and in-service date, including dates with no data."""
    observations = read_observations(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return loads.freshness_by_date(
        observations, stations, since, expected_date(run_date)
    )


FRESHNESS_CALENDAR_SQL = f"""
    SELECT *, expected_date - max(expected_date) FILTER (status = 'pass')
              OVER (PARTITION BY station_id ORDER BY expected_date) AS days_since_pass
    FROM (
        SELECT s.station_id, CAST(day AS DATE) AS expected_date, count(o.station_id) AS record_count,
               {sql.freshness("record_count")} AS status
        FROM stations s
        JOIN generate_series(DATE '2023-01-01', DATE '2024-04-08', INTERVAL 1 DAY) calendar(day)
          ON day >= coalesce(opened_on, day) AND day <= coalesce(closed_on, day)
        LEFT JOIN observations o ON o.station_id = s.station_id AND o.fetch_date = CAST(day AS DATE)
        GROUP BY 1, 2)"""


def ingestion_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag percentiles per fetch date, and count the rows that missed their nightly run."""
    return loads.compute_ingestion_lags(read_observations(spark, data_dir))


INGESTION_LAG_PERCENTILES_SQL = """
    SELECT fetch_date, n AS row_count, lags[(50 * n + 99) // 100] AS p50_seconds,
           lags[(95 * n + 99) // 100] AS p95_seconds, lags[(99 * n + 99) // 100] AS p99_seconds,
           lags[n] AS max_seconds, late_rows, future_rows
    FROM (
        SELECT fetch_date, count(*) AS n,
               list_sort(list(floor((epoch_us(created_at) - epoch_us(observation_date)) * 0.000001)::BIGINT)) AS lags,
               count(*) FILTER (created_at >= fetch_date + INTERVAL 27 HOURS) AS late_rows,
               count(*) FILTER (created_at < observation_date) AS future_rows
        FROM observations WHERE observation_date IS NOT NULL AND fetch_date IS NOT NULL AND created_at IS NOT NULL
        GROUP BY 1)"""


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 minutes between a station's consecutive readings."""
    return sensors.find_gaps(read_readings(spark, data_dir))


OBSERVATION_GAPS_SQL = f"""
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
           (epoch_us(date_trunc('hour', gap_end)) - epoch_us(date_trunc('hour', gap_start))) // 3600000000 - 1
               AS missing_hours
    FROM (SELECT station_id, lag(observation_date) OVER series AS gap_start, observation_date AS gap_end FROM {_SERIES})
    WHERE gap_end > gap_start + INTERVAL 90 MINUTES"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station reports the same in-range temperature for several hours."""
    return sensors.find_stuck_runs(read_readings(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
    SELECT station_id, min(observation_date) AS run_start, max(observation_date) AS run_end, count(*) AS point_count,
           temperature
    FROM (
        SELECT *, sum(if(same, 0, 1)) OVER (PARTITION BY station_id ORDER BY observation_date) AS run
        FROM (
            SELECT *, temperature = lag(temperature) OVER series
                      AND observation_date <= lag(observation_date) OVER series + INTERVAL 3 HOURS AS same
            FROM {_SERIES}))
    GROUP BY station_id, run, temperature HAVING point_count >= 6 AND run_end >= run_start + INTERVAL 5 HOURS"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that spike above or below both the previous and the next reading."""
    return sensors.find_spikes(read_readings(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""
    SELECT * EXCLUDE (is_close), if(temperature > next_temperature, 'up', 'down') AS direction
    FROM (
        SELECT *, lag(temperature) OVER series AS previous_temperature,
               lead(temperature) OVER series AS next_temperature,
               lag(observation_date) OVER series >= observation_date - INTERVAL 2 HOURS
               AND lead(observation_date) OVER series <= observation_date + INTERVAL 2 HOURS AS is_close
        FROM {_SERIES})
    WHERE is_close AND (temperature > greatest(previous_temperature, next_temperature) + 8
                        OR temperature < least(previous_temperature, next_temperature) - 8)"""


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of every source column."""
    return quality.profile_columns(read_observations(spark, data_dir))


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, (SELECT count(*) FROM observations) AS row_count,
               (SELECT count(*) FROM observations WHERE {column} IS NULL) AS null_count, count(*) AS distinct_count,
               count(*) FILTER (n = 1) AS single_count, coalesce(max(n), 0) AS top_count
        FROM (SELECT count(*) AS n FROM observations WHERE {column} IS NOT NULL GROUP BY {column})"""
    for column in OBSERVATION_COLUMNS
)


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their percentage of usable days."""
    return quality.score_stations(read_observations(spark, data_dir))


STATION_QUALITY_SCORECARD_SQL = f"""
    SELECT *, rank() OVER (ORDER BY usable_percent DESC) AS quality_rank
    FROM (
        SELECT station_id, raw_rows, valid_rows, valid_rows - times AS repeated_readings,
               count(*) FILTER (hours >= 20) AS complete_days, count(*) FILTER (hours BETWEEN 12 AND 19) AS good_days,
               count(*) FILTER (hours < 12) AS incomplete_days,
               coalesce(max(data_date) - min(data_date) + 1 - count(hours), 0) AS missing_days,
               coalesce({sql.ratio("10000 * (complete_days + good_days)", "count(hours) + missing_days")}, 0)
                   AS usable_percent
        FROM (
            SELECT station_id, count(*) AS raw_rows, count(*) FILTER {sql.is_valid()} AS valid_rows,
                   count(DISTINCT observation_date) FILTER {sql.is_valid()} AS times
            FROM observations GROUP BY 1)
        LEFT JOIN {sql.DAYS} USING (station_id) GROUP BY 1, 2, 3, 4)"""


def check_station_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown stations, stations with no observations and rows outside a station's service dates."""
    return register.find_register_mismatches(
        read_observations(spark, data_dir), read_stations(spark, data_dir)
    )


CHECK_STATION_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT station_id, '{problem}' AS problem, count(o.station_id) AS row_count, min(fetch_date) AS first_date,
               max(fetch_date) AS last_date
        FROM observations o FULL JOIN stations s USING (station_id) WHERE {condition} GROUP BY 1"""
    for problem, condition in (
        ("unknown_station", "s.station_id IS NULL"),
        ("before_opening", "fetch_date < opened_on"),
        ("after_closing", "fetch_date > closed_on"),
        ("never_reported", "o.station_id IS NULL"),
    )
)


def check_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the station register for missing, swapped or duplicate coordinates, bad time zones and unknown regions."""
    return register.validate_register(
        read_stations(spark, data_dir), read_source(spark, data_dir, "climate_regions")
    )


CHECK_STATION_REGISTER_SQL = """
    WITH entries AS (
        SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS located,
               abs(longitude) <= 90 AND abs(latitude) <= 180 AND NOT isnan(latitude + longitude) AS could_swap,
               abs(abs(utc_offset_minutes - 4 * longitude) % 1440 - 720) >= 510 AS suits,
               abs(abs(utc_offset_minutes - 4 * latitude) % 1440 - 720) >= 510 AS would_suit,
               count(*) OVER (PARTITION BY latitude, longitude) AS at_place,
               region_id IN (SELECT region_id FROM climate_regions) AS has_region
        FROM stations)
    SELECT station_id, station_name, unnest(list_distinct([
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
             WHEN could_swap AND (NOT located OR would_suit AND NOT suits) THEN 'swapped_coordinates'
             WHEN NOT located THEN 'impossible_coordinates' WHEN NOT suits THEN 'wrong_time_zone' END,
        if(located AND at_place > 1, 'shared_coordinates', NULL), if(utc_offset_minutes IS NULL, 'no_time_zone', NULL),
        CASE WHEN region_id IS NULL THEN 'no_region' WHEN NOT has_region THEN 'unknown_region' END,
        if(closed_on < opened_on, 'closed_before_opening', NULL)])) AS problem
    FROM entries"""
