"""Sensor fault detection on station time series: outages, spikes and stuck sensors.

Readings can be heavily skewed towards one station, so no window partition holds all of a station's readings. They are
first partitioned by day or aggregated by hour, so the size of any per-station sort is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lag,
    lead,
    lit,
    posexplode_outer,
    sequence,
    when,
)

from skyledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    interval_lit,
    from_micros,
    epoch_hour,
    to_micros,
)
from skyledger.functions.exact import decimal_literal, floor_divide, trunc_divide
from skyledger.operators.hours import hours_by_day


def find_gaps(readings_df: DataFrame, threshold_minutes: int = 90) -> DataFrame:
    """Find gaps between a station's consecutive readings that exceed ``threshold_minutes`` (at least 60)."""
    if threshold_minutes < 60:
        raise ValueError(
            "gaps shorter than an hour can lie inside one clock hour, where they aren't looked for"
        )
    days_df = hours_by_day(
        readings_df, firsts="min(observation_date)", lasts="max(observation_date)"
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    slot = col("slot")
    start = col("gap_start")
    end = col("gap_end")
    prev_timestamp = coalesce(
        get("lasts", slot - 1), array_max(F.slice("lasts", 1, slot)), "before_today"
    )
    return (
        days_df.withColumn("before_today", lag(array_max("lasts")).over(station_window))
        .select("*", posexplode_outer("firsts").alias("slot", "gap_end"))
        .withColumn("gap_start", prev_timestamp)
        .filter(end - start > interval_lit(threshold_minutes * MINUTE))
        .select(
            "station_id",
            start,
            end,
            trunc_divide(end - start, interval_lit(SECOND)).alias("gap_seconds"),
            (epoch_hour(end) - epoch_hour(start) - 1).alias("missing_hours"),
        )
    )


def _build_time_series(readings_df: DataFrame) -> DataFrame:
    """Deduplicate readings to one point per station and timestamp ``at``, keeping the minimum temperature."""
    points_df = readings_df.groupBy("station_id", "observation_date").agg(
        F.min("temperature").alias("temperature")
    )
    return points_df.select(
        "station_id", to_micros(col("observation_date")).alias("at"), "temperature"
    )


def find_spikes(
    readings_df: DataFrame, threshold_degrees: float = 8, within_hours: int = 2
) -> DataFrame:
    """Find points more than ``threshold_degrees`` above, or below, both adjacent points within ``within_hours``.

    Day partitions overlap by ``within_hours`` on each side so that adjacent points across midnight are still compared.
    """
    ts = col("at")
    max_gap = within_hours * HOUR
    value = col("temperature")
    overlapping_days = sequence(
        floor_divide(ts - max_gap, DAY), floor_divide(ts + max_gap, DAY)
    )
    window = Window.partitionBy("station_id", "day").orderBy("at")
    with_neighbours_df = (
        _build_time_series(readings_df)
        .withColumn("day", explode(overlapping_days))
        .withColumns(
            {
                "previous_temperature": when(
                    ts - lag(ts).over(window) <= max_gap, lag(value).over(window)
                ),
                "next_temperature": when(
                    lead(ts).over(window) - ts <= max_gap, lead(value).over(window)
                ),
            }
        )
    )
    prev_diff = value - col("previous_temperature")
    next_diff = value - col("next_temperature")
    threshold = decimal_literal(threshold_degrees)
    direction = when((prev_diff > threshold) & (next_diff > threshold), "up").when(
        (prev_diff < -threshold) & (next_diff < -threshold), "down"
    )
    return with_neighbours_df.filter(
        (col("day") == floor_divide(ts, DAY)) & direction.isNotNull()
    ).select(
        "station_id",
        from_micros(ts).alias("observation_date"),
        value,
        "previous_temperature",
        "next_temperature",
        direction.alias("direction"),
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_columns: list[str], can_merge: Column, max_gap: int
) -> DataFrame:
    """Merge each run into the previous one if ``can_merge`` holds, the gap is at most ``max_gap`` and the values match.

    A single point between two different values cannot be part of a run. Most points are like this, so they are
    filtered out before the aggregation.
    """
    window = Window.partitionBy(*partition_columns).orderBy("first")
    continues_run = (
        can_merge
        & (col("temperature") == lag("temperature").over(window))
        & (col("first") - lag("last").over(window) <= max_gap)
    )
    return (
        runs_df.withColumns(
            {
                "starts_run": ~coalesce(continues_run, lit(False)),
                "opens": lag("temperature").over(window).isNull(),
                "closes": lead("temperature").over(window).isNull(),
                "is_repeated": lead("temperature").over(window) == col("temperature"),
            }
        )
        .filter("points > 1 OR is_repeated OR NOT starts_run OR opens OR closes")
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*partition_columns, "run", "temperature")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("points").alias("points"),
            bool_or("opens").alias("opens"),
            bool_or("closes").alias("closes"),
        )
    )


def find_stuck_runs(
    readings_df: DataFrame,
    min_points: int = 6,
    min_hours: int = 5,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Find runs of identical consecutive values that span at least ``min_points`` points and ``min_hours`` hours.

    Runs are first detected within each day. Only a day's first and last runs can cross midnight, so only those, and
    the few that are already long enough, are passed to the per-station merge.
    """
    if min_points < 2:
        raise ValueError("it takes at least two points to repeat a value")
    max_gap = max_gap_hours * HOUR
    is_long_run = (col("points") >= min_points) & (
        col("last") - col("first") >= min_hours * HOUR
    )
    points_df = _build_time_series(readings_df).withColumns(
        {
            "day": floor_divide(col("at"), DAY),
            "first": col("at"),
            "last": col("at"),
            "points": lit(1),
        }
    )
    daily_runs_df = _merge_adjacent_runs(
        points_df, ["station_id", "day"], lit(True), max_gap
    )
    candidates_df = daily_runs_df.filter(col("opens") | col("closes") | is_long_run)
    return (
        _merge_adjacent_runs(candidates_df, ["station_id"], col("opens"), max_gap)
        .filter(is_long_run)
        .select(
            "station_id",
            from_micros(col("first")).alias("run_start"),
            from_micros(col("last")).alias("run_end"),
            col("points").alias("point_count"),
            "temperature",
        )
    )
