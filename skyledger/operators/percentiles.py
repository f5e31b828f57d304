"""Exact percentiles of groups that are too large to sort in one task.

The first pass builds a histogram with a bin width of 4096, which identifies the bin containing each target rank. The
second pass counts individual values in those bins only. Both use map-side aggregation, so no raw rows are shuffled.
Values must be integers, and neither values nor keys may be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftright, when

from skyledger.functions.exact import ceil_divide
from skyledger.operators.joins import semi_join
from skyledger.sources.scratch import materialize

BIN_BITS = 12


def _with_bin(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("bin", shiftright(value_col, BIN_BITS))


def count_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute the ``size`` of each group's bins and any extra ``aggregates`` in a single scan (first pass)."""
    return materialize(
        _with_bin(df, value_col)
        .groupBy(*keys, "bin")
        .agg(count("*").alias("size"), *aggregates)
    )


def _locate_percentiles(
    bins: DataFrame, keys: Sequence[str], percentiles: list[int]
) -> DataFrame:
    """Find the bin containing each percentile of each group, and the percentile's ``position`` within that bin."""
    group_window = Window.partitionBy(*keys)
    cumulative_bins = bins.withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("bin")) - col("size"),
            "total": F.sum("size").over(group_window),
        }
    )
    return (
        cumulative_bins.withColumn("percent", explode(lit(percentiles)))
        .withColumn(
            "position", ceil_divide(col("percent") * col("total"), 100) - col("before")
        )
        .filter(col("position").between(1, col("size")))
        .select(*keys, "bin", "percent", "position")
    )


def exact_percentiles(
    df: DataFrame,
    bins: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's value at rank ceil(p * n / 100), one column per entry of ``percentiles`` (second pass)."""
    target_bins = materialize(
        _locate_percentiles(bins, keys, sorted(set(percentiles.values())))
    )
    bin_window = Window.partitionBy(*keys, "percent").orderBy(value_col)
    return (
        semi_join(_with_bin(df, value_col), target_bins.select(*keys, "bin").distinct())
        .groupBy(*keys, "bin", value_col)
        .count()
        .join(target_bins, [*keys, "bin"])
        .withColumn("reached", F.sum("count").over(bin_window))
        .filter(col("reached") >= col("position"))
        .groupBy(*keys)
        .agg(
            *[
                F.min(when(col("percent") == p, col(value_col))).alias(name)
                for name, p in percentiles.items()
            ]
        )
    )
