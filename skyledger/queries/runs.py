"""End-to-end nightly pipeline runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.checks import enforce_checks
from skyledger.plans.nightly import NightlyRun
from skyledger.plans.nightly_stations import StationRun
from skyledger.queries import sql_parts as sql
from skyledger.queries.checks import (
    CHECK_FRESHNESS_SQL,
    CHECK_REPORT_SQL,
    CHECK_TEMPERATURE_RANGE_SQL,
)
from skyledger.queries.inputs import RUN_DATE, resolve_output_dir
from skyledger.queries.reports import BUSINESS_SUMMARY_SQL
from skyledger.settings import DEFAULT_BOUNDS, TemperatureBounds

_TIMELY_LOADS = """(SELECT * FROM load_runs WHERE load_state = 'success' AND fetch_date = DATE '2024-04-08'
    AND finished_at <= TIMESTAMP '2024-04-09 03:05:00')"""


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    bounds: TemperatureBounds = DEFAULT_BOUNDS,
    strict: bool = False,
) -> DataFrame:
    """Run the nightly pipeline for all stations combined, report any failure, and return the six task statuses."""
    output_path = resolve_output_dir(spark, output_dir)
    run_log = NightlyRun(
        spark, data_dir, output_path, run_date, bounds, retry_delay=timedelta(0)
    ).run()
    enforce_checks(run_log, strict)
    return run_log


DAILY_RUN_SQL = f"""
    WITH daily AS ({sql.daily(by_station=False)}),
    tasks(task_order, task, status, records) AS (
        SELECT 1, 'wait_for_load', if(count(*) = 0, 'fail', 'pass'), count(*) FROM {_TIMELY_LOADS}
        UNION ALL SELECT 2, 'freshness', status, record_count FROM ({CHECK_FRESHNESS_SQL})
        UNION ALL SELECT 3, 'build', 'pass', (SELECT count(*) FROM daily) + count(*)
                  FROM ({sql.trends(by_station=False)})
        UNION ALL SELECT 4, 'checks', min(status), CAST(sum(failures) AS BIGINT) FROM ({CHECK_REPORT_SQL})
        UNION ALL SELECT 5, 'summary', if(count(*) = 0, 'fail', 'pass'), least(count(*), 1) FROM daily
        UNION ALL SELECT 6, 'notice', 'pass', 1)
    SELECT task_order, task, if(skipped, 'skipped', status) AS status, if(skipped, NULL, records) AS records
    FROM (SELECT *, task_order > min(task_order) FILTER (status = 'fail') OVER () AS skipped FROM tasks)"""


def daily_run_by_station(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    bounds: TemperatureBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Run the nightly pipeline with failures isolated per station, and return each station's outcome."""
    output_path = resolve_output_dir(spark, output_dir)
    return (
        StationRun(
            spark, data_dir, output_path, run_date, bounds, retry_delay=timedelta(0)
        )
        .run()
        .drop("load_seen_at")
    )


DAILY_RUN_BY_STATION_SQL = f"""
    WITH raw AS (
        SELECT station_id, count(*) FILTER (fetch_date = DATE '2024-04-08') AS fresh,
               4 * count(*) - count(id) - count(observation_date) - count(temperature) - count(fetch_date) AS blanks
        FROM observations GROUP BY 1),
    repeated AS (
        SELECT station_id, count(*) AS repeats
        FROM (SELECT station_id FROM observations GROUP BY station_id, id HAVING count(id) > 1) GROUP BY 1),
    implausible AS (SELECT station_id, count(*) AS bad_days FROM ({CHECK_TEMPERATURE_RANGE_SQL}) GROUP BY 1),
    summary AS ({BUSINESS_SUMMARY_SQL}),
    judged AS (
        SELECT station_id, coalesce(fresh, 0) AS records, records BETWEEN 1 AND 11 AS limited_data,
               coalesce(blanks, 0) + coalesce(repeats, 0) + coalesce(bad_days, 0) AS check_failures,
               CASE WHEN station_id NOT IN (SELECT station_id FROM {_TIMELY_LOADS}) THEN 'no_load'
                    WHEN records = 0 THEN 'no_data' WHEN check_failures > 0 THEN 'checks_failed'
                    WHEN station_id NOT IN (SELECT station_id FROM summary) THEN 'no_summary'
                    ELSE 'published' END AS outcome
        FROM (SELECT station_id FROM observations UNION SELECT station_id FROM load_runs)
        LEFT JOIN raw USING (station_id) LEFT JOIN repeated USING (station_id) LEFT JOIN implausible USING (station_id))
    SELECT j.*, s.summary_date, s.avg_temperature, s.assessment, s.trend
    FROM judged j LEFT JOIN summary s ON s.station_id = j.station_id AND j.outcome = 'published'"""
