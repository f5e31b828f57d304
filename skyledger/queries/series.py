"""Hourly and daily time series queries for each station."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import intraday, patterns
from skyledger.operators.conditions import count_family_transitions
from skyledger.operators.trends import compute_calendar_changes
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import read_readings, read_stations, read_usable_days
from skyledger.sources.declared import read_source


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station and local date, including daytime and nighttime means."""
    return intraday.summarize_local_days(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


LOCAL_DAY_SUMMARY_SQL = f"""
    SELECT station_id, CAST(clock AS DATE) AS local_date, count(*) AS total_observations,
           count(DISTINCT hour(clock)) AS unique_hours_observed, {sql.EXTREMES_AND_MEAN},
           {sql.mean("cents", "FILTER (hour(clock) BETWEEN 6 AND 17)")} AS daytime_avg,
           {sql.mean("cents", "FILTER (hour(clock) NOT BETWEEN 6 AND 17)")} AS night_avg
    FROM {sql.LOCAL_TIME_READINGS} GROUP BY 1, 2"""


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings to hourly intervals and interpolate short gaps."""
    return intraday.interpolate_hourly_gaps(read_readings(spark, data_dir))


HOURLY_GAP_FILL_SQL = f"""
    WITH observed AS (
        SELECT station_id, date_trunc('hour', observation_date) AS hour_start, {sql.mean("cents")} AS temperature,
               count(*) AS reading_count
        FROM {sql.VALID} GROUP BY 1, 2),
    gaps AS (
        SELECT station_id, hour_start, {sql.to_hundredths("temperature")} AS a, lead({sql.to_hundredths("temperature")}) OVER w AS b,
               date_diff('hour', hour_start, lead(hour_start) OVER w) AS span
        FROM observed WINDOW w AS (PARTITION BY station_id ORDER BY hour_start))
    SELECT *, 'observed' AS origin FROM observed
    UNION ALL
    SELECT station_id, hour_start + to_hours(k), {sql.ratio("a * (span - k) + b * k", "span")}, 0, 'interpolated'
    FROM gaps JOIN range(1, 6) steps(k) ON k < span WHERE span <= 6"""


def rolling_24h_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean temperature over the trailing 24 hours for each reading."""
    return intraday.compute_rolling_24h_stats(read_readings(spark, data_dir))


ROLLING_24H_EXTREMES_SQL = f"""
    SELECT DISTINCT *, max_temperature - min_temperature > 40 AS range_exceeded
    FROM (
        SELECT station_id, observation_date, count(*) OVER w AS reading_count,
               min(cents) OVER w * 0.01 AS min_temperature, max(cents) OVER w * 0.01 AS max_temperature,
               {sql.mean("cents", "OVER w")} AS avg_temperature
        FROM {sql.VALID}
        WINDOW w AS (PARTITION BY station_id ORDER BY epoch_us(observation_date) RANGE 86399999999 PRECEDING))"""


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature by hour of day for each station and month."""
    return intraday.compute_diurnal_profile(read_readings(spark, data_dir))


DIURNAL_PROFILE_SQL = f"""
    WITH dated AS (SELECT *, {sql.month("observation_date")} AS month_start FROM {sql.VALID})
    SELECT * EXCLUDE (month_avg), avg_temperature - month_avg AS departure,
           row_number() OVER (PARTITION BY station_id, month_start ORDER BY avg_temperature DESC, observation_hour) = 1
               AS is_warmest
    FROM (
        SELECT station_id, month_start, hour(observation_date) AS observation_hour, count(*) AS reading_count,
               {sql.mean("cents")} AS avg_temperature, count(*) FILTER (temperature < 0) AS freezing_count
        FROM dated GROUP BY 1, 2, 3)
    JOIN (SELECT station_id, month_start, {sql.mean("cents")} AS month_avg FROM dated GROUP BY 1, 2)
    USING (station_id, month_start)"""


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transition counts and probabilities between condition families for each station."""
    return count_family_transitions(
        read_readings(spark, data_dir), read_source(spark, data_dir, "condition_terms")
    )


CONDITION_TRANSITIONS_SQL = f"""
    WITH hours AS (SELECT * FROM {sql.HOUR_FAMILIES} WHERE known_family IS NOT NULL)
    SELECT a.station_id, a.known_family AS from_family, b.known_family AS to_family, count(*) AS transition_count,
           count(*) / sum(count(*)) OVER (PARTITION BY a.station_id, a.known_family) AS probability
    FROM hours a JOIN hours b ON b.station_id = a.station_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
    GROUP BY 1, 2, 3"""


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each usable day with the dates exactly one calendar day, week and year earlier."""
    return compute_calendar_changes(read_usable_days(spark, data_dir))


CALENDAR_TRENDS_SQL = f"""
    WITH days AS {sql.USABLE}
    SELECT station_id, a.data_date, a.avg_temperature, count(*) FILTER (a.data_date - b.data_date < 7) AS days_in_week,
           if(days_in_week >= 4, {sql.mean("b.avg_cents", "FILTER (a.data_date - b.data_date < 7)")}, NULL) AS week_avg,
           a.avg_temperature - max(b.avg_temperature) FILTER (a.data_date - b.data_date = 1) AS change_day,
           a.avg_temperature - max(b.avg_temperature) FILTER (a.data_date - b.data_date = 7) AS change_week,
           a.avg_temperature - max(b.avg_temperature) FILTER (year(a.data_date) - year(b.data_date) = 1
               AND month(a.data_date) = month(b.data_date) AND day(a.data_date) = day(b.data_date)) AS change_year
    FROM days a JOIN days b USING (station_id) WHERE a.data_date - b.data_date BETWEEN 0 AND 366 GROUP BY 1, 2, 3"""


def heat_and_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of at least three consecutive hot days or three consecutive freezing days."""
    return patterns.find_spells(read_usable_days(spark, data_dir))


HEAT_AND_FROST_SPELLS_SQL = " UNION ALL ".join(
    f"""SELECT station_id, '{spell_kind}' AS spell_kind, min(data_date) AS start_date, max(data_date) AS end_date,
               count(*) AS day_count, first({column} ORDER BY {column} {direction}) AS peak_temperature,
               first(data_date ORDER BY {column} {direction}, data_date) AS peak_date
        FROM (
            SELECT *, data_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY data_date) AS INT) AS spell
            FROM {sql.USABLE} WHERE {column} {condition})
        GROUP BY station_id, spell HAVING count(*) >= 3"""
    for spell_kind, column, condition, direction in (
        ("heat", "max_temperature", "> 30", "DESC"),
        ("frost", "min_temperature", "< 0", "ASC"),
    )
)


def analog_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three past weeks most similar to each station's latest week, with the next day's mean for each."""
    return patterns.find_analogs(read_usable_days(spark, data_dir))


ANALOG_WEEKS_SQL = f"""
    WITH days AS {sql.USABLE},
    weeks AS (
        SELECT station_id, a.data_date AS week_end, a.data_date - b.data_date AS back, b.avg_temperature AS value
        FROM days a JOIN days b USING (station_id) WHERE a.data_date - b.data_date BETWEEN 0 AND 6
        QUALIFY count(*) OVER (PARTITION BY station_id, a.data_date) = 7),
    latest AS (SELECT * FROM weeks QUALIFY week_end = max(week_end) OVER (PARTITION BY station_id)),
    distances AS (
        SELECT station_id, q.week_end AS query_end, w.week_end AS analog_end,
               sum((q.value - w.value) * (q.value - w.value)) AS squared_distance
        FROM latest q JOIN weeks w USING (station_id, back) WHERE w.week_end < q.week_end - 6 GROUP BY 1, 2, 3)
    SELECT d.station_id,
           row_number() OVER (PARTITION BY d.station_id ORDER BY squared_distance, analog_end DESC) AS match_rank,
           query_end, analog_end, squared_distance, n.avg_temperature AS next_day_avg
    FROM distances d LEFT JOIN days n ON n.station_id = d.station_id AND n.data_date = analog_end + 1
    QUALIFY match_rank <= 3"""


def smoothed_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each station's daily means, adjusting for gaps and clipping outliers."""
    return patterns.smooth_days(read_usable_days(spark, data_dir))


SMOOTHED_DAILY_TEMPERATURE_SQL = f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT station_id, data_date, avg_temperature, data_date - lag(data_date) OVER w AS gap_days,
               row_number() OVER w AS step
        FROM {sql.USABLE} WINDOW w AS (PARTITION BY station_id ORDER BY data_date)),
    levels AS (
        SELECT *, CAST(NULL AS DOUBLE) AS expected, CAST(avg_temperature AS DOUBLE) AS smoothed FROM days WHERE step = 1
        UNION ALL
        SELECT d.*, p.smoothed, p.smoothed + (1 - pow(0.75, d.gap_days))
               * greatest(-8 * d.gap_days, least(8 * d.gap_days, d.avg_temperature - p.smoothed))
        FROM levels p JOIN days d ON d.station_id = p.station_id AND d.step = p.step + 1)
    SELECT * EXCLUDE (step) FROM levels"""
