"""Upstream load monitoring: timeliness, completeness and coverage of active stations."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    substring_index,
    trim,
    unix_date,
    when,
)

from skyledger.functions.clock import SECOND, interval_lit, next_run_time
from skyledger.functions.exact import floor_divide, trunc_divide
from skyledger.functions.labels import freshness_status
from skyledger.operators.checks import is_expected
from skyledger.operators.percentiles import count_bins, exact_percentiles
from skyledger.operators.regions import with_region
from skyledger.settings import LOAD_TIMEOUT, RUN_TIME


def _succeeded() -> Column:
    return col("load_state") == "success"


def _on_time() -> Column:
    deadline = next_run_time(col("fetch_date")) + interval_lit(
        LOAD_TIMEOUT // timedelta(microseconds=1)
    )
    return _succeeded() & (col("finished_at") <= deadline)


def get_awaited_loads(
    load_runs: DataFrame, run_date: date, checked_at: datetime
) -> DataFrame:
    """Return the successful loads that a run depends on and that finished within its timeout.

    If ``checked_at`` is within the timeout, every logged success is on time. After that, ``finished_at`` is checked.
    """
    within_timeout = checked_at <= datetime.combine(run_date, RUN_TIME) + LOAD_TIMEOUT
    return load_runs.filter(
        is_expected(run_date) & (_succeeded() if within_timeout else _on_time())
    )


def reconcile_loads(observations: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Reconcile the row counts reported by the loader with the source table, per station and fetch date."""
    keys = ["station_id", "fetch_date"]
    reported_rows = when(_succeeded(), col("rows_sent"))
    sent = load_runs.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(_succeeded()).alias("successes"),
        when(
            count(reported_rows) == count_if(_succeeded()), F.sum(reported_rows)
        ).alias("rows_sent"),
        bool_or(_on_time()).alias("on_time"),
    )
    stored = (
        observations.filter(col("fetch_date").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("rows_stored"))
    )
    joined = sent.join(stored, keys, "full").fillna(
        {"attempts": 0, "successes": 0, "rows_stored": 0, "on_time": False}
    )
    verdict = (
        when(
            col("successes") == 0,
            when(col("rows_stored") == 0, "not_loaded").otherwise("unconfirmed"),
        )
        .when(col("rows_sent").isNull(), "unknown")
        .when(col("rows_stored") < col("rows_sent"), "shortfall")
        .when(col("rows_stored") > col("rows_sent"), "surplus")
        .otherwise("match")
    )
    return joined.select(
        *keys,
        "attempts",
        "successes",
        "rows_sent",
        "rows_stored",
        verdict.alias("verdict"),
        "on_time",
    )


def find_incidents(
    load_runs: DataFrame,
    stations: DataFrame,
    min_stations: int = 3,
    min_percent: int = 40,
) -> DataFrame:
    """Find the regions and fetch dates where enough stations had a failed load to suggest a common cause.

    ``main_error`` is the error that affected the most stations, truncated at the first colon. ``unrecovered`` counts
    the failed stations with no successful retry.
    """
    group_keys = ["region_id", "fetch_date"]
    is_failed = col("load_state") == "failed"
    error_type = coalesce(
        lower(trim(substring_index("error_text", ":", 1))), lit("unknown")
    )
    load_statuses = load_runs.groupBy("station_id", "fetch_date").agg(
        bool_or(is_failed).alias("failed"), bool_or(_succeeded()).alias("loaded")
    )
    failed_count = col("failed_stations")
    incidents = (
        with_region(load_statuses, stations)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("station_count"),
            count_if("failed").alias("failed_stations"),
            count_if(col("failed") & ~col("loaded")).alias("unrecovered"),
        )
        .filter(
            (failed_count >= min_stations)
            & (100 * failed_count >= min_percent * col("station_count"))
        )
    )
    errors = (
        load_runs.filter(is_failed)
        .select("station_id", "fetch_date", error_type.alias("error"))
        .distinct()
    )
    main_errors = (
        with_region(errors, stations)
        .groupBy(*group_keys, "error")
        .count()
        .groupBy(*group_keys)
        .agg(min_by("error", struct(-col("count"), "error")).alias("main_error"))
    )
    return incidents.join(main_errors, group_keys)


def freshness_by_date(
    observations: DataFrame, stations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Check freshness per registered station and in-service date from ``start_date`` through ``end_date``."""
    start = greatest("opened_on", lit(start_date))
    end = least("closed_on", lit(end_date))
    expected_dates = (
        stations.filter(start <= end)
        .select(
            "station_id",
            explode(sequence(unix_date(start), unix_date(end))).alias("day"),
        )
        .select("station_id", date_from_unix_date("day").alias("expected_date"))
    )
    record_counts = (
        observations.filter(col("fetch_date").between(start_date, end_date))
        .groupBy("station_id", col("fetch_date").alias("expected_date"))
        .agg(count("*").alias("record_count"))
    )
    running_window = Window.partitionBy("station_id").orderBy("expected_date")
    last_pass_date = F.max(when(col("status") == "pass", col("expected_date"))).over(
        running_window
    )
    return (
        expected_dates.join(record_counts, ["station_id", "expected_date"], "left")
        .fillna({"record_count": 0})
        .withColumn("status", freshness_status(col("record_count")))
        .withColumn("days_since_pass", datediff("expected_date", last_pass_date))
    )


def compute_ingestion_lags(
    observations: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the lag from measurement to ingestion, in whole seconds, per fetch date.

    ``late_rows`` counts rows that missed their scheduled nightly run. ``future_rows`` counts rows ingested before
    their observation time, which suggests a clock running ahead.
    """
    keys, lag = ["fetch_date"], col("lag")
    lag_micros = trunc_divide(
        col("created_at") - col("observation_date"), interval_lit(1)
    )
    lags = observations.dropna(
        subset=["observation_date", "fetch_date", "created_at"]
    ).withColumn("lag", floor_divide(lag_micros, SECOND))
    bins = count_bins(
        lags,
        keys,
        "lag",
        F.max(lag).alias("longest"),
        count_if(col("created_at") >= next_run_time(col("fetch_date"))).alias("late"),
        count_if(lag < 0).alias("future"),
    )
    totals = bins.groupBy(*keys).agg(
        F.sum("size").alias("row_count"),
        F.max("longest").alias("max_seconds"),
        F.sum("late").alias("late_rows"),
        F.sum("future").alias("future_rows"),
    )
    percentile_columns = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    return totals.join(
        exact_percentiles(lags, bins, keys, "lag", percentile_columns), keys
    ).select(
        *keys,
        "row_count",
        *percentile_columns,
        "max_seconds",
        "late_rows",
        "future_rows",
    )
