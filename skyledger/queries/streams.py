"""Streaming jobs that run until all available files in their source directory are processed.

When rerun with the same ``output_dir``, a query resumes from its checkpoint and reads only new files.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import sql_parts as sql
from skyledger.queries.ingest import LOAD_FEED_MESSAGES_SQL
from skyledger.queries.inputs import RUN_DATE, resolve_output_dir, read_stations
from skyledger.settings import RUN_TIME
from skyledger.sources.declared import stream_source
from skyledger.streaming.daily import DailySummaryStream, TrendAlertStream
from skyledger.streaming.feed import FeedStream
from skyledger.streaming.frost import DeliveryFrostAlertStream, FrostEpisodeStream
from skyledger.streaming.readings import (
    CurrentConditionsStream,
    DeduplicationStream,
    StagingStream,
    with_silence_flag,
)
from skyledger.streaming.regional import SlidingTemperatureStream


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_source(spark, data_dir, "observations")


def stream_feed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each provider response exactly once, quarantining malformed messages."""
    return FeedStream(
        stream_source(spark, data_dir, "feed_messages"),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


STREAM_FEED_MESSAGES_SQL = LOAD_FEED_MESSAGES_SQL


def stream_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage observations as they arrive and append them to a table."""
    return StagingStream(
        _observations(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_STAGING_SQL = sql.staging()


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the per-station daily mart, updating earlier days when late data arrives."""
    observations = stream_source(spark, data_dir, "observations", files_per_batch)
    return DailySummaryStream(
        observations, resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_DAILY_SUMMARY_SQL = sql.daily(by_station=True)


def stream_trend_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain warming and cooling alerts, retracting those invalidated by late data."""
    return TrendAlertStream(
        _observations(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_TREND_ALERTS_SQL = f"""
    SELECT *, if(temp_change_daily > 0, 'warming', 'cooling') AS daily_trend
    FROM (
        SELECT station_id, data_date, avg_temperature, lag(data_date) OVER w AS previous_date,
               avg_temperature - lag(avg_temperature) OVER w AS temp_change_daily
        FROM {sql.USABLE} WINDOW w AS (PARTITION BY station_id ORDER BY data_date))
    WHERE abs(temp_change_daily) > 3"""


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream so that each reading is emitted once."""
    return DeduplicationStream(
        _observations(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_DEDUPLICATE_SQL = (
    f"SELECT DISTINCT station_id, observation_date, temperature FROM {sql.VALID}"
)


def stream_sliding_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain regional temperature statistics over six-hour windows that slide every three hours."""
    observations = _observations(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return SlidingTemperatureStream(
        observations, stations, resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_SLIDING_TEMPERATURE_SQL = f"""
    SELECT region_id, period_start, count(*) AS reading_count, {sql.EXTREMES_AND_MEAN}
    FROM (
        SELECT *, date_trunc('hour', observation_date) - to_hours(hour(observation_date) % 3 + unnest([0, 3]))
               AS period_start
        FROM {sql.VALID} LEFT JOIN stations USING (station_id))
    GROUP BY 1, 2"""


def stream_current_conditions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each station's latest reading, flagging stations where it is over 24 hours old at run time."""
    latest = CurrentConditionsStream(
        _observations(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()
    return with_silence_flag(latest, datetime.combine(run_date, RUN_TIME))


STREAM_CURRENT_CONDITIONS_SQL = f"""
    SELECT station_id, observation_date AS observed_at, temperature, trimmed AS weather_condition,
           count(*) OVER (PARTITION BY station_id) AS reading_count,
           observation_date < TIMESTAMP '2024-04-08 03:00:00' AS is_silent
    FROM {sql.VALID}
    QUALIFY row_number() OVER (PARTITION BY station_id
                               ORDER BY observation_date DESC, temperature DESC, trimmed DESC NULLS LAST) = 1"""


def stream_frost_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's freezing readings into frost episodes, merging episodes connected by late data."""
    return FrostEpisodeStream(
        _observations(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_FROST_SESSIONS_SQL = f"""
    SELECT station_id, min(observation_date) AS episode_start, max(observation_date) AS episode_end,
           count(*) AS reading_count, min(temperature) AS lowest_temperature
    FROM (
        SELECT *, count(*) FILTER (observation_date > previous + INTERVAL 3 HOURS)
                  OVER (PARTITION BY station_id ORDER BY observation_date) AS episode
        FROM (
            SELECT *, lag(observation_date) OVER (PARTITION BY station_id ORDER BY observation_date) AS previous
            FROM {sql.VALID} WHERE temperature < 0))
    GROUP BY station_id, episode"""


def stream_delivery_frost_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the delivery and reading streams, maintaining an alert for each delivery with frost near departure time."""
    observations = _observations(spark, data_dir)
    deliveries = stream_source(spark, data_dir, "deliveries")
    return DeliveryFrostAlertStream(
        observations, deliveries, resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_DELIVERY_FROST_ALERTS_SQL = f"""
    SELECT delivery_id, station_id, min(observation_date) AS first_frost_at, count(*) AS frost_readings,
           min(temperature) AS lowest_temperature
    FROM deliveries JOIN {sql.VALID} USING (station_id)
    WHERE temperature < 0 AND observation_date BETWEEN departed_at - INTERVAL 1 HOUR AND departed_at + INTERVAL 2 HOURS
    GROUP BY 1, 2"""
