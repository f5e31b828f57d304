"""Network-wide quantiles, distinct counts and frequent values, computed from mergeable sketches and aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    row_number,
    sequence,
    trim,
    when,
    xxhash64,
)

from skyledger.functions.clock import epoch_hour, month_start
from skyledger.functions.exact import decimal_literal
from skyledger.operators.joins import skew_safe_left_join

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# These sketch sizes give a rank error of about 0.15% for quantiles and a standard error near 0.8% for distinct counts.
QUANTILE_SKETCH_SIZE = 2000
DISTINCT_SKETCH_BITS = 14


def estimate_regional_quantiles(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate temperature quantiles per region and month using KLL sketches.

    Readings are joined to their region first, so each task keeps one bounded-size sketch per region and month.
    Per-station sketches would retain most readings uncompacted. Every estimate is an observed temperature.
    """
    temperatures = readings.select(
        "station_id", month_start(col("fetch_date")).alias("month_start"), "temperature"
    )
    sketch = kll_sketch_agg_bigint(
        (col("temperature") * 1000).cast("long"), QUANTILE_SKETCH_SIZE
    )
    estimates = kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values())))
    return (
        skew_safe_left_join(
            temperatures, stations.select("station_id", "region_id"), "station_id"
        )
        .groupBy("region_id", "month_start")
        .agg(count("*").alias("reading_count"), estimates.alias("estimates"))
        .withColumns(
            {
                name: (col("estimates")[index] * decimal_literal(0.001)).cast(
                    "decimal(9,3)"
                )
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("estimates")
    )


def estimate_network_coverage(
    readings: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct stations and station-hours per collection date and over a trailing window.

    A single scan builds two HyperLogLog sketches per date. Trailing counts come from the union of the daily sketches.
    """
    distinct_keys = {
        "stations": col("station_id"),
        "station_hours": xxhash64("station_id", epoch_hour(col("observation_date"))),
    }
    daily_sketches = readings.groupBy("fetch_date").agg(
        count("*").alias("readings"),
        *[
            hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ],
    )
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy(date_add("fetch_date", "age").alias("data_date"))
        .agg(
            F.max(when(is_current_day, col("readings"))).alias("reading_count"),
            *[
                F.max(when(is_current_day, hll_sketch_estimate(name))).alias(
                    f"{name}_day"
                )
                for name in distinct_keys
            ],
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(
                    f"{name}_{trailing_days}d"
                )
                for name in distinct_keys
            ],
        )
        .filter(col("reading_count").isNotNull())
    )


def find_frequent_conditions(
    readings: DataFrame, inverse_support: int = 100, num_shards: int = 256
) -> DataFrame:
    """Find conditions that make up at least ``1 / inverse_support`` of a month's non-null condition values.

    Map-side aggregation collapses common values before the shuffle, and the long tail is hashed evenly across
    ``num_shards`` shards. A value that is frequent in its month is also frequent in its shard, so each shard emits at
    most ``inverse_support`` candidates along with its total. Despite its name, ``estimated_count`` is currently exact.
    """
    counts = (
        readings.filter(col("condition").isNotNull())
        .groupBy(
            month_start(col("fetch_date")).alias("month_start"),
            trim("condition").alias("weather_condition"),
        )
        .agg(count("*").alias("estimated_count"))
        .withColumn("shard", pmod(xxhash64("weather_condition"), lit(num_shards)))
    )
    rank_window = Window.partitionBy("month_start", "shard").orderBy(
        desc("estimated_count"), "weather_condition"
    )
    shard_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled_count = col("estimated_count") * inverse_support
    month_total = F.sum(when(col("leads"), col("shard_total"))).over(
        Window.partitionBy("month_start")
    )
    return (
        counts.withColumns(
            {
                "shard_total": F.sum("estimated_count").over(shard_window),
                "leads": row_number().over(rank_window) == 1,
            }
        )
        .filter(col("leads") | (scaled_count >= col("shard_total")))
        .select(
            "month_start",
            "weather_condition",
            "estimated_count",
            month_total.alias("month_total"),
        )
        .filter(scaled_count >= col("month_total"))
    )
