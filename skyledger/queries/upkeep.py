"""Table maintenance: corrections, late-arriving data and retention."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.clocks import SYSTEM_CLOCK, SimulatedClock
from skyledger.operators import corrections
from skyledger.plans.incremental import IncrementalDailyMart
from skyledger.plans.marts import Marts, describe_builds
from skyledger.plans.upkeep import ObservationStore
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    RUN_DATE,
    is_available_as_of,
    resolve_output_dir,
    read_readings,
    get_or_build_daily,
)
from skyledger.queries.marts import publish_daily
from skyledger.settings import BY_STATION, GRACE_PERIOD, RUN_TIME
from skyledger.sources.declared import read_observations, read_source
from skyledger.sources.published import PublishedTable
from skyledger.sources.scratch import materialize, new_scratch_path

BACKFILL_RANGE = (date(2024, 3, 1), date(2024, 3, 31))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "observation_changes")


def _apply_corrections(
    spark: SparkSession, data_dir: str, observations: DataFrame
) -> DataFrame:
    return corrections.apply_changes(
        observations,
        materialize(corrections.get_latest_changes(_read_changes(spark, data_dir))),
    )


def _get_or_create_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ObservationStore:
    """Return the observation store, initializing it from the source on first use."""
    store = ObservationStore(spark, resolve_output_dir(spark, output_dir))
    if not store.live.version:
        store.live.replace(read_observations(spark, data_dir))
    return store


def merge_observation_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the observation store and return the updated live table."""
    store = _get_or_create_store(spark, data_dir, output_dir)
    store.merge(_read_changes(spark, data_dir))
    return store.live.read()


MERGE_OBSERVATION_CHANGES_SQL = """
    WITH winners AS (
        SELECT * FROM observation_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT * FROM observations ANTI JOIN winners USING (id)
    UNION ALL
    SELECT id, station_id, observation_date, temperature, condition, fetch_date, changed_at
    FROM winners WHERE change_kind = 'upsert'"""

_CORRECTED = f"({MERGE_OBSERVATION_CHANGES_SQL})"


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored daily mart from new source files, upserting only the affected station-days."""
    mart = IncrementalDailyMart(spark, resolve_output_dir(spark, output_dir))
    mart.refresh(data_dir)
    return mart.daily.read()


INCREMENTAL_DAILY_REFRESH_SQL = (
    f"SELECT *, 0 AS last_increment FROM ({sql.daily(by_station=True)})"
)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[date, date] = BACKFILL_RANGE,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the per-station daily mart, then backfill a date range from the corrected source."""
    observations = read_observations(spark, data_dir)
    marts = publish_daily(observations, BY_STATION, run_date, output_dir)
    marts.backfill(_apply_corrections(spark, data_dir, observations), *dates)
    return marts.daily.read()


BACKFILL_DATE_RANGE_SQL = f"""
    SELECT * FROM ({sql.daily(True)}) WHERE data_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    UNION ALL
    SELECT * FROM ({sql.daily(True, _CORRECTED)}) WHERE data_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""


def stale_mart_days(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit the stored daily mart against the corrected source; return the station-days to backfill, with reasons."""
    marts = get_or_build_daily(spark, data_dir, BY_STATION, run_date, output_dir)
    return marts.audit(
        _apply_corrections(spark, data_dir, read_observations(spark, data_dir))
    )


def _daily_cells_sql(source: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT station_id, data_date, total_observations AS readings,
                   CAST(COLUMNS(* EXCLUDE (station_id, data_date)) AS VARCHAR)
            FROM ({sql.daily(by_station=True, source=source)}))
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (station_id, data_date, readings)))))"""


STALE_MART_DAYS_SQL = f"""
    SELECT station_id, data_date,
           CASE WHEN a.readings IS NULL THEN 'missing' WHEN b.readings IS NULL THEN 'orphaned' ELSE 'outdated' END
               AS finding,
           a.readings AS stored_observations, b.readings AS source_observations,
           if(finding = 'outdated', string_agg(name, ',' ORDER BY name), NULL) AS changed_columns
    FROM {_daily_cells_sql("observations")} a FULL JOIN {_daily_cells_sql(_CORRECTED)} b USING (station_id, data_date, name)
    WHERE a.value IS DISTINCT FROM b.value GROUP BY 1, 2, a.readings, b.readings"""


def trend_restatements(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the trends mart rows that the pending corrections would add, remove or change."""
    return corrections.find_restated_trends(
        read_observations(spark, data_dir), _read_changes(spark, data_dir), run_date
    )


TREND_RESTATEMENTS_SQL = f"""
    SELECT station_id, data_date,
           CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END AS restatement,
           a.avg_temperature AS old_avg_temperature, b.avg_temperature AS new_avg_temperature,
           a.rolling_avg_7day AS old_rolling_avg_7day, b.rolling_avg_7day AS new_rolling_avg_7day,
           a.daily_trend AS old_daily_trend, b.daily_trend AS new_daily_trend
    FROM (SELECT station_id, data_date, t AS a FROM ({sql.trends(True)}) t)
    FULL JOIN (SELECT station_id, data_date, t AS b FROM ({sql.trends(True, _CORRECTED)}) t)
    USING (station_id, data_date)
    WHERE a IS DISTINCT FROM b"""


def daily_summary_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the version history (SCD Type 2) of each station-day across nightly runs."""
    history = PublishedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_summary_history"
    )
    history.replace(corrections.build_day_versions(read_readings(spark, data_dir)))
    return history.read()


DAILY_SUMMARY_HISTORY_SQL = f"""
    WITH seen AS (SELECT * FROM {sql.VALID} WHERE created_at IS NOT NULL),
    runs AS (
        SELECT DISTINCT station_id, fetch_date, CAST(created_at AS DATE) + if(hour(created_at) < 3, 0, 1) AS run
        FROM seen)
    SELECT station_id, fetch_date AS data_date, row_number() OVER versions AS version_no, run AS valid_from,
           lead(run) OVER versions AS valid_to, count(*) AS total_observations,
           count(DISTINCT hour(observation_date)) AS unique_hours_observed, {sql.mean("cents")} AS avg_temperature,
           {sql.quality("unique_hours_observed")} AS data_quality_flag
    FROM runs JOIN seen USING (station_id, fetch_date) WHERE created_at < run + INTERVAL 3 HOURS
    GROUP BY station_id, fetch_date, run
    WINDOW versions AS (PARTITION BY station_id, fetch_date ORDER BY run)"""


def archive_old_observations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Move the observation store's expired rows to a monthly archive and return control totals for both tiers.

    If this call created the store, it has no readers yet, so the live storage of the archived rows is reclaimed.
    """
    store = _get_or_create_store(spark, data_dir, output_dir)
    store.retire(run_date)
    store.live.reclaim(SYSTEM_CLOCK.now(), grace=timedelta(0))
    return store.describe_tiers()


ARCHIVE_OLD_OBSERVATIONS_SQL = """
    SELECT if(fetch_date < DATE '2024-01-10', 'archive', 'live') AS tier,
           coalesce(strftime(fetch_date, '%Y-%m'), 'none') AS fetch_month,
           count(*) AS row_count, count(DISTINCT id) AS id_count, sum(temperature) AS temperature_sum
    FROM observations GROUP BY 1, 2"""


def reclaim_mart_storage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Simulate three nightly builds of a new daily mart, reclaim storage an hour later, and return the build states."""
    observations = read_observations(spark, data_dir)
    build_dates = [run_date - timedelta(days_ago) for days_ago in (2, 1, 0)]
    clock = SimulatedClock(datetime.combine(build_dates[0], RUN_TIME))
    marts = Marts(spark, new_scratch_path(spark), BY_STATION, clock=clock)
    for build_date in build_dates:
        clock.sleep(datetime.combine(build_date, RUN_TIME) - clock.now())
        marts.build_daily(
            observations.filter(is_available_as_of(build_date)), build_date
        )
    marts.daily.reclaim(clock.now() + timedelta(hours=1), grace)
    return describe_builds(marts)


def _build_totals_sql(build_date: str, state: str) -> str:
    as_of_source = f"(SELECT * FROM observations WHERE (created_at >= TIMESTAMP '{build_date} 03:00:00') IS NOT TRUE)"
    return f"""SELECT DATE '{build_date}' AS run_date, '{state}' AS state, count(*) AS row_count,
           CAST(coalesce(sum(total_observations), 0) AS BIGINT) AS observation_count,
           coalesce(sum(avg_temperature), 0) AS temperature_sum FROM ({sql.daily(True, as_of_source)})"""


RECLAIM_MART_STORAGE_SQL = f"""{_build_totals_sql("2024-04-09", "current")} UNION ALL {_build_totals_sql("2024-04-08", "kept")}
    UNION ALL SELECT DATE '2024-04-07', 'removed', NULL, NULL, NULL"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many nightly runs it takes for station-days to stop changing, to help size the backfill window."""
    return corrections.profile_late_arrivals(
        corrections.build_day_versions(read_readings(spark, data_dir))
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
    WITH history AS (SELECT *, valid_from - data_date AS nights FROM ({DAILY_SUMMARY_HISTORY_SQL})),
    nights AS (
        SELECT a.nights AS nights_after,
               CAST(sum(a.total_observations - coalesce(b.total_observations, 0)) AS BIGINT) AS readings_added,
               count(*) - count(b.nights) AS new_days, count(b.nights) AS revised_days,
               max(abs(a.avg_temperature - b.avg_temperature)) AS largest_revision,
               (SELECT count(*) FROM history h WHERE h.valid_to IS NULL AND h.nights <= a.nights) AS settled,
               (SELECT count(*) FROM history h WHERE h.valid_to IS NULL) AS days
        FROM history a LEFT JOIN history b
            ON a.station_id = b.station_id AND a.data_date = b.data_date AND a.valid_from = b.valid_to
        GROUP BY 1)
    SELECT * EXCLUDE (settled, days), {sql.ratio("10000 * settled", "days")} AS settled_percent FROM nights"""
