"""Patterns in daily station time series. Each series has at most one row per date and is processed in one pass."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    inline,
    lag,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from skyledger.functions.exact import decimal_literal, to_hundredths
from skyledger.functions.labels import is_freezing, is_hot
from skyledger.operators.days import DAY_KEY, calendar_window, value_at_day_offset


def find_spells(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find heat waves and frost periods: consecutive dates with a hot maximum or a freezing minimum."""
    high = col("max_temperature")
    low = col("min_temperature")
    spell_rules = [
        ("heat", is_hot(high), high, -high),
        ("frost", is_freezing(low), low, low),
    ]
    spell_structs = [
        when(
            condition,
            struct(
                lit(kind).alias("spell_kind"),
                peak.alias("peak"),
                sort_key.alias("mildness"),
            ),
        )
        for kind, condition, peak, sort_key in spell_rules
    ]
    spell_days = days.select(*DAY_KEY, inline(array(*spell_structs))).filter(
        col("spell_kind").isNotNull()
    )
    row_number = F.row_number().over(
        Window.partitionBy("station_id", "spell_kind").orderBy("data_date")
    )
    peak_day = F.min(struct("mildness", "data_date", "peak"))
    return (
        spell_days.withColumn("spell", unix_date("data_date") - row_number)
        .groupBy("station_id", "spell_kind", "spell")
        .agg(
            F.min("data_date").alias("start_date"),
            F.max("data_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            peak_day["peak"].alias("peak_temperature"),
            peak_day["data_date"].alias("peak_date"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )


def find_analogs(days: DataFrame, window_days: int = 7, top_n: int = 3) -> DataFrame:
    """Find each station's earlier gap-free periods most similar to its latest one, with the following day's mean."""
    periods = days.select(
        "station_id",
        col("data_date").alias("analog_end"),
        collect_list(to_hundredths(col("avg_temperature")))
        .over(calendar_window(1 - window_days, 0))
        .alias("means"),
        value_at_day_offset("avg_temperature", 1).alias("next_day_avg"),
    ).filter(size("means") == window_days)
    latest = col("latest")
    distance = sum(
        (col("means")[i] - latest.means[i]) * (col("means")[i] - latest.means[i])
        for i in range(window_days)
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        "distance", desc("analog_end")
    )
    return (
        periods.withColumn(
            "latest",
            F.max(struct("analog_end", "means")).over(Window.partitionBy("station_id")),
        )
        .filter(datediff(latest.analog_end, "analog_end") >= window_days)
        .withColumn("distance", distance)
        .select(
            "station_id",
            F.row_number().over(rank_window).alias("match_rank"),
            latest.analog_end.alias("query_end"),
            "analog_end",
            (col("distance") * decimal_literal(0.0001))
            .cast("decimal(14,4)")
            .alias("squared_distance"),
            "next_day_avg",
        )
        .filter(col("match_rank") <= top_n)
    )


def smooth_days(
    days: DataFrame, decay: float = 0.75, max_error_per_day: float = 8
) -> DataFrame:
    """Exponentially smooth each station's daily means, decaying more across gaps and clipping outliers.

    Clipping makes each value a non-linear function of the previous one, which a window function can't express. Spark
    sorts the rows and computes the weights; Python streams through them with the current level as its only state.
    """

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level = None
        for batch in batches:
            expected, smoothed = [], []
            for value, gain, limit in zip(
                batch.pop("value"), batch.pop("gain"), batch.pop("limit")
            ):
                is_series_start = limit < 0
                expected.append(None if is_series_start else level)
                level = (
                    value
                    if is_series_start
                    else level + gain * max(-limit, min(limit, value - level))
                )
                smoothed.append(level)
            yield batch.assign(
                expected=pd.Series(expected, dtype=float), smoothed=smoothed
            )

    station_window = Window.partitionBy("station_id").orderBy("data_date")
    days_with_gaps = days.select(
        *DAY_KEY,
        "avg_temperature",
        datediff("data_date", lag("data_date").over(station_window)).alias("gap_days"),
    )
    smoothing_input = days_with_gaps.withColumns(
        {
            "value": col("avg_temperature").cast("double"),
            "gain": 1 - F.pow(lit(decay), "gap_days"),
            "limit": coalesce(col("gap_days") * float(max_error_per_day), lit(-1.0)),
        }
    )
    schema = f"{days_with_gaps.schema.toDDL()}, expected double, smoothed double"
    return smoothing_input.sortWithinPartitions(*DAY_KEY).mapInPandas(
        smooth_batches, schema
    )
