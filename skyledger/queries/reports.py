"""Summary and dashboard queries over the stored marts. Missing marts are built; existing ones are never modified."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import reports
from skyledger.operators.checks import freshness
from skyledger.plans.nightly import publish_success_notice
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    RUN_DATE,
    resolve_output_dir,
    get_or_build_daily,
    get_or_build_marts,
)
from skyledger.settings import (
    ASSESSMENT_DASHBOARD_MONTHS,
    BY_STATION,
    POOLED,
    TREND_DASHBOARD_DAYS,
)
from skyledger.sources.declared import read_observations

_NEWEST = (
    "QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY data_date DESC) = 1"
)
_DAY_COLUMNS = """d.avg_temperature,
    d.min_temperature::DECIMAL(5, 2) || '°C to ' || d.max_temperature::DECIMAL(5, 2) || '°C' AS temperature_range,
    d.predominant_condition AS weather_condition, d.daily_temperature_assessment AS assessment,
    d.data_quality_flag AS data_quality"""
_TREND_COLUMNS = """if(d.data_date IS NULL, NULL, coalesce(t.daily_trend, 'unknown')) AS trend,
    if(d.data_date IS NULL, NULL, coalesce(t.temp_change_daily, 0)) AS temp_change,
    nullif(t.rolling_avg_7day, 0) AS rolling_avg"""


def latest_daily(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest row per station from the stored daily table."""
    marts = get_or_build_daily(spark, data_dir, BY_STATION, run_date, output_dir)
    return reports.get_latest_day(marts.daily.read(), BY_STATION)


LATEST_DAILY_SQL = f"""
    SELECT station_id, data_date, avg_temperature, min_temperature, max_temperature, predominant_condition,
           daily_temperature_assessment, data_quality_flag
    FROM ({sql.daily(by_station=True)}) {_NEWEST}"""


def latest_trend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest row per station from the stored trends table."""
    marts = get_or_build_marts(spark, data_dir, BY_STATION, run_date, output_dir)
    return reports.get_latest_trend(marts.trends.read(), BY_STATION)


LATEST_TREND_SQL = f"""
    SELECT station_id, data_date, temp_change_daily, daily_trend, rolling_avg_7day
    FROM ({sql.trends(by_station=True)}) {_NEWEST}"""


def business_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each station's latest daily row to its latest trend. Raises if the daily table is empty."""
    return get_or_build_marts(
        spark, data_dir, BY_STATION, run_date, output_dir
    ).business_summary()


BUSINESS_SUMMARY_SQL = f"""
    SELECT station_id, d.data_date AS summary_date, {_DAY_COLUMNS}, t.data_date AS trend_date, {_TREND_COLUMNS}
    FROM ({LATEST_DAILY_SQL}) d LEFT JOIN ({LATEST_TREND_SQL}) t USING (station_id)"""


def run_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the success notice for the pooled marts and return its contents."""
    observations = read_observations(spark, data_dir, POOLED)
    marts_dir = resolve_output_dir(spark, output_dir)
    marts = get_or_build_marts(spark, data_dir, POOLED, run_date, marts_dir)
    return publish_success_notice(
        marts, freshness(observations, run_date), marts_dir, run_date
    )


RUN_REPORT_SQL = f"""
    SELECT coalesce(CAST(d.data_date AS VARCHAR), 'unknown') AS summary_date, {_DAY_COLUMNS}, {_TREND_COLUMNS},
           nullif(records, 0) AS records_processed
    FROM (SELECT count(*) AS records FROM observations WHERE fetch_date = DATE '2024-04-08')
    LEFT JOIN (SELECT * FROM ({sql.daily(by_station=False)}) ORDER BY data_date DESC LIMIT 1) d ON true
    LEFT JOIN (SELECT * FROM ({sql.trends(by_station=False)}) ORDER BY data_date DESC LIMIT 1) t ON true"""


def bi_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the last 30 days of each station's stored trends, oldest first, for the logistics dashboard."""
    marts = get_or_build_marts(spark, data_dir, BY_STATION, run_date, output_dir)
    recent_trends = marts.trends.read_since(run_date - timedelta(TREND_DASHBOARD_DAYS))
    return reports.recent_trends(recent_trends, run_date, BY_STATION)


BI_WEEKLY_TREND_SQL = f"""
    SELECT station_id, data_date, avg_temperature, rolling_avg_7day, daily_trend
    FROM ({sql.trends(by_station=True)}) WHERE data_date >= DATE '2024-03-10'"""


def bi_assessment_distribution(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the past year's day count and mean temperature per station and assessment, for the energy dashboard."""
    marts = get_or_build_daily(spark, data_dir, BY_STATION, run_date, output_dir)
    year, month = divmod(
        12 * run_date.year + run_date.month - 1 - ASSESSMENT_DASHBOARD_MONTHS, 12
    )
    return reports.assessment_distribution(
        marts.daily.read_since(date(year, month + 1, 1)), run_date, BY_STATION
    )


BI_ASSESSMENT_DISTRIBUTION_SQL = f"""
    SELECT station_id, {sql.assessment("avg_temperature")} AS daily_temperature_assessment, count(*) AS day_count,
           CAST(avg(avg_temperature) AS DOUBLE) AS avg_temp
    FROM {sql.DAYS} WHERE data_date >= DATE '2023-04-09' GROUP BY 1, 2"""
