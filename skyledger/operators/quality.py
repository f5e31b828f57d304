"""Reading deduplication, source table profiling and station quality scores."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    hour,
    lit,
    struct,
    when,
)

from skyledger.functions.bits import bitset_agg
from skyledger.functions.exact import from_hundredths, round_divide
from skyledger.functions.labels import quality_flag
from skyledger.operators.staging import is_valid, filter_valid_readings
from skyledger.sources.scratch import materialize


def latest_versions(readings: DataFrame) -> DataFrame:
    """Deduplicate by station and observation time, keeping the last ingested row and the count of its ``copies``.

    The remaining columns break ties, so the result is deterministic. Uses an aggregate rather than a window so that
    duplicates are combined before the shuffle.
    """
    sort_key = struct("created_at", "id", "temperature", "fetch_date", "condition")
    return (
        readings.groupBy("station_id", "observation_date")
        .agg(F.max(sort_key).alias("latest"), count("*").alias("copies"))
        .select("*", "latest.*")
        .select(*readings.columns, "copies")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct, singleton and top-value counts, one row per column even for an empty table.

    Each column is counted in its native type with a separate column-pruned scan, so the table is read once in total.
    """

    def profile_column(column: str) -> DataFrame:
        occurrences = when(col("value").isNotNull(), col("count"))
        return (
            df.groupBy(col(column).alias("value"))
            .count()
            .agg(
                lit(column).alias("column_name"),
                F.sum("count").alias("row_count"),
                F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
                count("value").alias("distinct_count"),
                count_if(occurrences == 1).alias("single_count"),
                F.max(occurrences).alias("top_count"),
            )
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.columns)).fillna(0)


def _rank_by_percent(scores: DataFrame, percent_col: str, rank_col: str) -> DataFrame:
    """Add a descending competition rank, using a histogram of the at most 10,001 two-decimal percentages."""
    preceding_window = Window.orderBy(desc(percent_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        scores.groupBy(percent_col)
        .count()
        .withColumn(
            rank_col, coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
        )
    )
    return scores.join(broadcast(ranks), percent_col).select(*scores.columns, rank_col)


def score_stations(observations: DataFrame) -> DataFrame:
    """Count each station's raw, valid and duplicate rows and days per grade, and rank by percentage of usable days."""
    daily_grades = observations.groupBy(
        "station_id", when(is_valid(), col("fetch_date")).alias("day")
    ).agg(
        count("*").alias("rows"),
        quality_flag(bit_count(bitset_agg(hour("observation_date")))).alias("grade"),
    )
    is_valid_day = col("day").isNotNull()
    grades = {f"{grade}_days": grade for grade in ("complete", "good", "incomplete")}
    station_stats = daily_grades.groupBy("station_id").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(when(is_valid_day, col("rows")).otherwise(0)).alias("valid_rows"),
        *[
            count_if(is_valid_day & (col("grade") == grade)).alias(name)
            for name, grade in grades.items()
        ],
        coalesce(datediff(F.max("day"), F.min("day")) + 1, lit(0)).alias("span"),
    )
    distinct_timestamps = count_distinct("observation_date").alias("times")
    timestamp_counts = (
        filter_valid_readings(observations)
        .groupBy("station_id")
        .agg(distinct_timestamps)
    )
    usable_days = col("complete_days") + col("good_days")
    percent = from_hundredths(
        round_divide(usable_days * 10_000, greatest("span", lit(1))), "decimal(5,2)"
    )
    ranked = _rank_by_percent(
        materialize(station_stats.withColumn("usable_percent", percent)),
        "usable_percent",
        "rank",
    )
    return ranked.join(timestamp_counts, "station_id", "left").select(
        "station_id",
        "raw_rows",
        "valid_rows",
        (col("valid_rows") - coalesce("times", lit(0))).alias("repeated_readings"),
        *grades,
        (col("span") - usable_days - col("incomplete_days")).alias("missing_days"),
        "usable_percent",
        col("rank").alias("quality_rank"),
    )
