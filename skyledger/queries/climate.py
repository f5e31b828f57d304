"""Queries for climate normals, anomalies, temperature records and long-term trends."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, seasons
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import read_archive_days, read_usable_days


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly normals and percentile thresholds per station from the climate archive."""
    return climate.monthly_normals(read_archive_days(spark, data_dir))


CLIMATE_NORMALS_SQL = f"""
    SELECT station_id, month(record_date) AS calendar_month, count(*) AS day_count,
           count(DISTINCT year(record_date)) AS year_count, {sql.mean("mean_cents")} AS normal_mean,
           {sql.mean(sql.to_hundredths("low"))} AS normal_low, {sql.mean(sql.to_hundredths("high"))} AS normal_high,
           list(low ORDER BY low)[(count(*) + 9) // 10] AS p10_low,
           list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS p90_high, count(*) FILTER (low < 0) AS frost_days
    FROM {sql.ARCHIVE_DAYS} GROUP BY 1, 2"""


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable day's temperature anomaly relative to the station's seasonal normal."""
    return climate.adjust_for_season(
        read_usable_days(spark, data_dir), read_archive_days(spark, data_dir)
    )


SEASONAL_ANOMALIES_SQL = f"""
    SELECT *, avg_temperature - normal_temperature AS anomaly,
           CASE WHEN anomaly > 2 THEN 'above_average' WHEN anomaly < -2 THEN 'below_average'
                WHEN anomaly IS NULL THEN 'unknown' ELSE 'normal' END AS anomaly_label
    FROM (
        SELECT d.station_id, data_date, avg_temperature, count(mean_cents) AS baseline_days,
               if(baseline_days >= 10, {sql.mean("mean_cents")}, NULL) AS normal_temperature
        FROM {sql.USABLE} d LEFT JOIN {sql.ARCHIVE_DAYS} a
          ON a.station_id = d.station_id AND abs(dayofyear(data_date) - dayofyear(record_date)) NOT BETWEEN 8 AND 357
        GROUP BY 1, 2, 3)"""


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that broke their station's record high or low for the calendar month."""
    return climate.broken_records(
        read_usable_days(spark, data_dir), read_archive_days(spark, data_dir)
    )


RECORD_BREAKING_DAYS_SQL = f"""
    WITH history AS (
        SELECT * FROM (
            SELECT station_id, data_date, min_temperature AS low, max_temperature AS high, 1 AS choice FROM {sql.USABLE}
            UNION ALL SELECT station_id, record_date, low, high, 2 FROM {sql.ARCHIVE_DAYS})
        QUALIFY choice = min(choice) OVER (PARTITION BY station_id, data_date)),
    sided AS (
        SELECT station_id, data_date, 'high' AS record_kind, high AS temperature, -high AS mildness FROM history
        UNION ALL SELECT station_id, data_date, 'low', low, low FROM history)
    SELECT station_id, data_date, record_kind, temperature, best.value AS previous_record, best.day AS previous_date
    FROM (
        SELECT *, count(*) OVER w AS earlier,
               min({{'mildness': mildness, 'day': data_date, 'value': temperature}}) OVER w AS best
        FROM sided
        WINDOW w AS (PARTITION BY station_id, record_kind, month(data_date) ORDER BY data_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE earlier >= 60 AND mildness < best.mildness"""


def long_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend per decade with the outlier-robust seasonal Theil-Sen slope."""
    return climate.decadal_slopes(read_archive_days(spark, data_dir))


LONG_TERM_TREND_SQL = f"""
    WITH months AS (
        SELECT station_id, year(record_date) AS y, month(record_date) AS m, {sql.mean("mean_cents")} AS value
        FROM {sql.ARCHIVE_DAYS} GROUP BY 1, 2, 3 HAVING count(*) >= 20)
    SELECT station_id, count(*) AS pair_count, CAST(sum(sign(b.value - a.value)) AS BIGINT) AS sign_sum,
           10 * median(CAST(b.value - a.value AS DOUBLE) / (b.y - a.y)) AS slope_per_decade
    FROM months a JOIN months b USING (station_id, m) WHERE a.y < b.y GROUP BY 1 HAVING count(*) >= 12"""


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual harmonic with a linear trend for each station with at least two years of archive data."""
    return climate.seasonal_curves(read_archive_days(spark, data_dir))


def frost_free_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's frost-free seasons with their bounding frost dates and growing degree days."""
    return seasons.find_frost_free_seasons(read_archive_days(spark, data_dir))


FROST_FREE_SEASONS_SQL = f"""
    SELECT station_id, last_frost, first_frost, first_frost - last_frost - 1 AS season_days, count(*) AS days_on_record,
           sum(greatest(mean_cents - 500, 0))::BIGINT * 0.01 AS growing_degree_days
    FROM (
        SELECT *, max(record_date) FILTER (low < 0) OVER (PARTITION BY station_id ORDER BY record_date) AS last_frost,
               min(record_date) FILTER (low < 0) OVER (PARTITION BY station_id ORDER BY record_date DESC) AS first_frost
        FROM {sql.ARCHIVE_DAYS})
    WHERE low >= 0 GROUP BY 1, 2, 3 HAVING season_days >= 60 AND days_on_record >= 0.8 * season_days"""


def temperature_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 10- and 50-year heat and cold return levels per station, for sizing heating and cooling."""
    return seasons.estimate_return_levels(read_archive_days(spark, data_dir))


TEMPERATURE_RETURN_LEVELS_SQL = f"""
    WITH years AS (
        SELECT station_id, year(record_date) AS year, unnest(['heat', 'cold']) AS extreme_kind, unnest([1, -1]) AS side,
               unnest([max(high), min(low)]) AS extreme
        FROM {sql.ARCHIVE_DAYS} GROUP BY 1, 2 HAVING count(*) >= 300),
    fits AS (
        SELECT station_id, extreme_kind, count(DISTINCT a.year) AS year_count, side * max(side * a.extreme) AS record,
               avg(a.extreme) AS mean, side * avg(abs(a.extreme - b.extreme)) / 2 / ln(2) AS scale
        FROM years a JOIN years b USING (station_id, extreme_kind, side)
        WHERE a.year <> b.year GROUP BY 1, 2, side HAVING year_count >= 5)
    SELECT station_id, extreme_kind, year_count, record,
           mean - scale * ({seasons.EULER_GAMMA} + ln(-ln(0.9))) AS level_10y,
           mean - scale * ({seasons.EULER_GAMMA} + ln(-ln(0.98))) AS level_50y
    FROM fits"""
