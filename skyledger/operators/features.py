"""Point-in-time features for next-day prediction, using only the data available to each nightly run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, dayofyear, when

from skyledger.functions.bits import bitset_agg
from skyledger.functions.clock import next_run_time
from skyledger.functions.exact import READING_TYPE, rounded_mean
from skyledger.operators.days import DAY_KEY, value_at_day_offset
from skyledger.operators.regions import with_region
from skyledger.settings import MIN_USABLE_HOURS
from skyledger.sources.scratch import materialize

LAGS = {f"avg_lag_{days}": days for days in (1, 2, 7)}


def build_point_in_time_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one feature row per station-day that was usable given the rows stored before the next nightly run.

    Late-arriving rows are excluded from the features to avoid training-serving skew. They are included in the label
    ``target_avg``, the next day's final mean. The point-in-time and final aggregates are computed in a single pass.
    """
    temperature = col("temperature")
    hour = col("hour")
    on_time_temperature = when(col("in_time"), temperature)
    was_usable = bit_count(bitset_agg(when(col("in_time"), hour))) >= MIN_USABLE_HOURS
    days = (
        readings.withColumns(
            {
                "in_time": col("created_at") < next_run_time(col("fetch_date")),
                "hour": F.hour("observation_date"),
            }
        )
        .groupBy("station_id", col("fetch_date").alias("data_date"))
        .agg(
            when(was_usable, rounded_mean(on_time_temperature)).alias(
                "avg_temperature"
            ),
            F.min(on_time_temperature).cast(READING_TYPE).alias("min_temperature"),
            F.max(on_time_temperature).cast(READING_TYPE).alias("max_temperature"),
            when(
                bit_count(bitset_agg(hour)) >= MIN_USABLE_HOURS,
                rounded_mean(temperature),
            ).alias("final_avg"),
        )
    )
    lagged = days.withColumns(
        {
            **{
                name: value_at_day_offset("avg_temperature", -lag)
                for name, lag in LAGS.items()
            },
            "target_avg": value_at_day_offset("final_avg", 1),
        }
    )
    features = materialize(
        with_region(lagged.filter(col("avg_temperature").isNotNull()), stations)
    )
    regional = features.groupBy("region_id", "data_date").agg(
        rounded_mean(col("avg_temperature")).alias("region_avg")
    )
    return features.join(regional, ["region_id", "data_date"], "left").select(
        *DAY_KEY,
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        *LAGS,
        "region_avg",
        dayofyear("data_date").alias("day_of_year"),
        "target_avg",
    )
