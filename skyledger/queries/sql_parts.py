"""DuckDB SQL fragments shared by the ``*_SQL`` statements. They favour readability over performance."""


def to_hundredths(expr: str) -> str:
    """Return SQL that rounds a decimal expression and scales it to integer hundredths."""
    return f"CAST(round({expr}, 2) * 100 AS BIGINT)"


def ratio(total_hundredths: str, count: str) -> str:
    """Return SQL that divides hundredths by a count, giving a two-place decimal rounded half away from zero."""
    rounded = f"sign({total_hundredths}) * ((2 * abs({total_hundredths}) + ({count})) // (2 * nullif({count}, 0)))"
    return f"(CAST({rounded} AS DECIMAL(18, 0)) * 0.01)"


def mean(hundredths: str, suffix: str = "") -> str:
    """Return SQL for the exactly rounded mean of values in hundredths; ``suffix`` is a FILTER or OVER clause."""
    return ratio(f"sum({hundredths}) {suffix}", f"count({hundredths}) {suffix}")


def assessment(value: str) -> str:
    """Return SQL that maps a daily mean temperature to its assessment category."""
    return f"""CASE WHEN {value} > 30 THEN 'hot' WHEN {value} > 25 THEN 'warm' WHEN {value} > 15 THEN 'comfortable'
        WHEN {value} >= 5 THEN 'cold' WHEN {value} < 5 THEN 'very_cold' END"""


def quality(hour_count: str) -> str:
    """Return SQL that maps a count of distinct hours to a data quality flag."""
    return f"CASE WHEN {hour_count} < 12 THEN 'incomplete' WHEN {hour_count} < 20 THEN 'good' ELSE 'complete' END"


def freshness(record_count: str) -> str:
    """Return SQL that maps a record count to a freshness status."""
    return f"CASE WHEN {record_count} >= 12 THEN 'pass' WHEN {record_count} > 0 THEN 'warn' ELSE 'fail' END"


def day_type(date_expr: str) -> str:
    """Return SQL that classifies a date as weekend or weekday."""
    return f"if(isodow({date_expr}) >= 6, 'weekend', 'weekday')"


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between two table aliases with latitude and longitude columns."""
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))"""


def is_valid(min_temp: int = -40, max_temp: int = 50) -> str:
    """Return the SQL predicate that validates a raw row for staging."""
    return f"""(temperature >= {min_temp} AND temperature <= {max_temp}
        AND observation_date IS NOT NULL AND fetch_date IS NOT NULL)"""


def valid_readings(
    source: str = "observations", min_temp: int = -40, max_temp: int = 50
) -> str:
    """Return SQL for valid ``source`` rows, adding temperature in hundredths (``cents``) and the trimmed condition."""
    return f"""(SELECT *, {to_hundredths("temperature")} AS cents, regexp_replace(condition, '^ +| +$', '', 'g') AS trimmed
        FROM {source} WHERE {is_valid(min_temp, max_temp)})"""


def days(source: str = "observations") -> str:
    """Return SQL that aggregates the valid readings in ``source`` by station and day."""
    return f"""(
    SELECT station_id, fetch_date AS data_date, {mean("cents")} AS avg_temperature,
           min(cents) * 0.01 AS min_temperature, max(cents) * 0.01 AS max_temperature,
           min(temperature) AS lowest_reading, count(DISTINCT hour(observation_date)) AS hours
    FROM {valid_readings(source)} GROUP BY 1, 2)"""


def usable_days(source: str = "observations") -> str:
    """Return SQL for the station-days in ``source`` with readings in at least 12 distinct hours."""
    return f"(SELECT *, {to_hundredths('avg_temperature')} AS avg_cents FROM {days(source)} WHERE hours >= 12)"


VALID = valid_readings()
DAYS = days()
USABLE = usable_days()

EXTREMES_AND_MEAN = f"""min(cents) * 0.01 AS min_temperature, max(cents) * 0.01 AS max_temperature,
    {mean("cents")} AS avg_temperature"""

LOCAL_TIME_READINGS = f"""(
    SELECT v.*, observation_date + to_minutes(coalesce(utc_offset_minutes, 0)) AS clock
    FROM {VALID} v LEFT JOIN stations USING (station_id))"""

HOUR_FAMILIES = f"""(
    SELECT station_id, date_trunc('hour', observation_date) AS hour_start,
           first(condition_family ORDER BY severity DESC NULLS LAST, condition_family) AS known_family
    FROM {VALID} LEFT JOIN condition_terms ON term = translate(
        trim(condition, ' ' || chr(9) || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY 1, 2)"""

LOCATED_STATIONS = (
    "(SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"
)

NEIGHBOUR_PAIRS = f"""(
    SELECT a.station_id, b.station_id AS neighbour_id
    FROM {LOCATED_STATIONS} a JOIN {LOCATED_STATIONS} b ON a.station_id <> b.station_id AND {distance("a", "b")} <= 25)"""

METER_DAYS = """(
    SELECT meter_id, station_id, usage_date AS data_date, max(kwh) AS kwh
    FROM energy_usage WHERE kwh >= 0 GROUP BY 1, 2, 3)"""

ARCHIVE_DAYS = """(
    SELECT station_id, record_date, min(low_temp) AS low, max(high_temp) AS high,
           CAST((min(low_temp) + max(high_temp)) * 50 AS BIGINT) AS mean_cents
    FROM climate_archive WHERE -40 <= low_temp AND low_temp <= high_temp AND high_temp <= 50 GROUP BY 1, 2)"""


def staging(min_temp: int = -40, max_temp: int = 50) -> str:
    """Return SQL for the staging view."""
    return f"""
    SELECT id, station_id, observation_date AS observation_timestamp, cents * 0.01 AS temperature_celsius,
           trimmed AS weather_condition, fetch_date AS data_date, created_at AS record_created_at,
           hour(observation_date) AS observation_hour, isodow(fetch_date) % 7 AS day_of_week,
           CASE WHEN temperature > 30 THEN 'hot' WHEN temperature > 20 THEN 'warm' WHEN temperature > 10 THEN 'mild'
                WHEN temperature >= 0 THEN 'cold' ELSE 'freezing' END AS temperature_category
    FROM {valid_readings("observations", min_temp, max_temp)}"""


def daily(by_station: bool, source: str = "observations") -> str:
    """Return SQL for the daily mart built from ``source``."""
    station_key = "station_id, " if by_station else ""
    variance_x4 = "4 * (n * squares - total * total) // nullif(n * (n - 1), 0)"
    return f"""
    SELECT {station_key}data_date, low * 0.01 AS min_temperature, high * 0.01 AS max_temperature,
           {ratio("total", "n")} AS avg_temperature, (high - low) * 0.01 AS temperature_range,
           (CAST(floor(sqrt({variance_x4})) AS BIGINT) + 1) // 2 * 0.01 AS temperature_std_dev,
           n AS total_observations, hours AS unique_hours_observed, predominant_condition, condition_changes,
           n - from_0 AS freezing_hours, from_0 - over_10 AS cold_hours, over_10 - over_20 AS mild_hours,
           over_20 - over_30 AS warm_hours, over_30 AS hot_hours,
           isodow(data_date) % 7 AS day_of_week, {day_type("data_date")} AS day_type,
           {assessment("avg_temperature")} AS daily_temperature_assessment, {quality("hours")} AS data_quality_flag
    FROM (
        SELECT {station_key}fetch_date AS data_date, min(cents) AS low, max(cents) AS high, sum(cents) AS total,
               sum(cents * cents) AS squares, count(*) AS n, count(DISTINCT hour(observation_date)) AS hours,
               first(trimmed ORDER BY frequency DESC, trimmed) AS predominant_condition,
               count(DISTINCT trimmed) AS condition_changes,
               count(*) FILTER (temperature >= 0) AS from_0, count(*) FILTER (temperature > 10) AS over_10,
               count(*) FILTER (temperature > 20) AS over_20, count(*) FILTER (temperature > 30) AS over_30
        FROM (SELECT *, count(trimmed) OVER (PARTITION BY {station_key}fetch_date, trimmed) AS frequency FROM {valid_readings(source)})
        GROUP BY {station_key}fetch_date)"""


def trend_history(by_station: bool, source: str = "observations") -> str:
    """Return SQL for the trends mart built from ``source``, without the retention filter."""
    station_key, partition_clause = (
        ("station_id, ", "PARTITION BY station_id") if by_station else ("", "")
    )
    rolling_columns = ", ".join(
        f"if(count(*) OVER week = 7, {mean(to_hundredths(f'{stat}_temperature'), 'OVER week')}, NULL) AS rolling_{stat}_7day"
        for stat in ("avg", "min", "max")
    )
    return f"""
    SELECT *, if(abs(temp_change_daily) > 3, if(temp_change_daily > 0, 'warming', 'cooling'), 'stable') AS daily_trend,
           if(abs(avg_temperature - rolling_avg_7day) > 2,
              if(avg_temperature > rolling_avg_7day, 'above_average', 'below_average'),
              'normal') AS trend_vs_recent_average
    FROM (
        SELECT {station_key}data_date, avg_temperature, min_temperature, max_temperature, predominant_condition, {rolling_columns},
               avg_temperature - lag(avg_temperature) OVER series AS temp_change_daily,
               avg_temperature - lag(avg_temperature, 7) OVER series AS temp_change_weekly
        FROM ({daily(by_station, source)}) WHERE unique_hours_observed >= 12
        WINDOW series AS ({partition_clause} ORDER BY data_date), week AS ({partition_clause} ORDER BY data_date ROWS 6 PRECEDING))"""


def trends(by_station: bool, source: str = "observations") -> str:
    """Return SQL for the trends mart built from ``source``, with retention applied for run date 2024-04-09."""
    return f"SELECT * FROM ({trend_history(by_station, source)}) WHERE data_date >= DATE '2024-01-10'"
