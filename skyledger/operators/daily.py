"""Aggregations that build the daily mart.

The mart is built in two steps. :func:`aggregate_by_condition` reduces readings to one fixed-size row per day and
condition, and :func:`summarize_totals` rolls those up by day. Both use map-side aggregation, so a skewed location with
a third of all rows shuffles no more data than any other, and neither the distinct counts nor the most frequent
condition need an in-memory set. Totals from separate batches can be merged, which keeps the incremental and streaming
marts exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, struct, when

from skyledger.functions.bits import bitset_agg
from skyledger.functions.clock import day_of_week, day_type
from skyledger.functions.exact import (
    READING_TYPE,
    from_hundredths,
    to_hundredths,
    mean_from_sum,
    stddev_from_moments,
)
from skyledger.functions.labels import day_assessment, quality_flag
from skyledger.settings import POOLED, READING_CATEGORIES

CATEGORY_COUNTS = {
    f"{category}_hours": category for category in READING_CATEGORIES.labels
}


def aggregate_by_condition(
    staged: DataFrame, keys: Sequence[str] = POOLED
) -> DataFrame:
    """Compute mergeable totals per location, day and condition, with temperatures in hundredths of a degree."""
    value = col("value")
    return (
        staged.withColumn("value", to_hundredths(col("temperature_celsius")))
        .groupBy(*keys, "data_date", "weather_condition")
        .agg(
            count("*").alias("readings"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
            bitset_agg(col("observation_hour")).alias("hours"),
            *[
                count_if(col("temperature_category") == category).alias(column)
                for column, category in CATEGORY_COUNTS.items()
            ],
        )
    )


def _merge_aggregations() -> list[Column]:
    return [
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        bit_or("hours").alias("hours"),
        *[
            F.sum(column).alias(column)
            for column in ("readings", "total", "squares", *CATEGORY_COUNTS)
        ],
    ]


def merge_totals(
    totals: DataFrame, keys: Sequence[str] = POOLED, carry_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge the totals of multiple batches, keeping the maximum of each column in ``carry_columns``."""
    carry_aggs = [F.max(column).alias(column) for column in carry_columns]
    return totals.groupBy(*keys, "data_date", "weather_condition").agg(
        *_merge_aggregations(), *carry_aggs
    )


def summarize_totals(
    totals: DataFrame, keys: Sequence[str] = POOLED, carry_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the daily mart from ``totals``, which must have one row per location, day and condition."""
    condition = col("weather_condition")
    frequency_sort_key = when(
        condition.isNotNull(), struct((-col("readings")).alias("rarity"), condition)
    )
    daily_totals = totals.groupBy(*keys, "data_date").agg(
        *_merge_aggregations(),
        F.min(frequency_sort_key)["weather_condition"].alias("predominant_condition"),
        count(condition).alias("condition_changes"),
        *[F.max(column).alias(column) for column in carry_columns],
    )
    return daily_totals.withColumns(
        {
            "avg_temperature": mean_from_sum(col("total"), col("readings")),
            "unique_hours_observed": bit_count("hours").cast("long"),
        }
    ).select(
        *keys,
        "data_date",
        from_hundredths(col("lowest"), READING_TYPE).alias("min_temperature"),
        from_hundredths(col("highest"), READING_TYPE).alias("max_temperature"),
        "avg_temperature",
        from_hundredths(col("highest") - col("lowest")).alias("temperature_range"),
        stddev_from_moments(col("total"), col("squares"), col("readings")).alias(
            "temperature_std_dev"
        ),
        col("readings").alias("total_observations"),
        "unique_hours_observed",
        "predominant_condition",
        "condition_changes",
        *CATEGORY_COUNTS,
        day_of_week(col("data_date")).alias("day_of_week"),
        day_type(col("data_date")).alias("day_type"),
        day_assessment(col("avg_temperature")).alias("daily_temperature_assessment"),
        quality_flag(col("unique_hours_observed")).alias("data_quality_flag"),
        *carry_columns,
    )


def summarize_daily(staged: DataFrame, keys: Sequence[str] = POOLED) -> DataFrame:
    """Aggregate staged readings to one row per location and collection date.

    The ``*_hours`` columns count readings, not clock hours, and ``condition_changes`` counts distinct conditions,
    not transitions. Ties for the predominant condition go to the one that sorts first by code point.
    """
    return summarize_totals(aggregate_by_condition(staged, keys), keys)
