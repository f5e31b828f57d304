"""Temperature statistics by observation time rather than collection date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hour,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from skyledger.functions.bits import bitset_agg
from skyledger.functions.clock import (
    DAY,
    from_micros,
    hour_start,
    to_local_time,
    to_micros,
    month_start,
)
from skyledger.functions.exact import (
    READING_TYPE,
    STATISTIC_TYPE,
    floor_divide,
    from_hundredths,
    to_hundredths,
    mean_from_sum,
    round_divide,
    rounded_mean,
    sum_hundredths,
)
from skyledger.functions.labels import is_freezing
from skyledger.operators.hours import (
    HOURS_PER_DAY,
    explode_hours,
    hours_by_day,
    value_at_hour_offset,
)
from skyledger.operators.joins import skew_safe_left_join
from skyledger.operators.partitions import spread
from skyledger.settings import DEFAULT_LIMITS, PlausibilityLimits

# The first and last local hour of daytime.
DAYTIME_HOURS = (6, 17)

# Number of consecutive days per station that are partitioned together for the rolling 24-hour statistics.
CHUNK_DAYS = 8


def with_local_time(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``local_time`` and ``local_hour``. Stations without a known offset default to UTC."""
    return (
        skew_safe_left_join(
            readings, stations.select("station_id", "utc_offset_minutes"), "station_id"
        )
        .withColumn(
            "local_time",
            to_local_time(col("observation_date"), col("utc_offset_minutes")),
        )
        .withColumn("local_hour", hour("local_time"))
    )


def summarize_local_days(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate readings per station and local date, with separate daytime and nighttime means."""
    temperature = col("temperature")
    is_daytime = col("local_hour").between(*DAYTIME_HOURS)
    return (
        with_local_time(readings, stations)
        .groupBy("station_id", col("local_time").cast("date").alias("local_date"))
        .agg(
            count("*").alias("total_observations"),
            bit_count(bitset_agg(col("local_hour")))
            .cast("long")
            .alias("unique_hours_observed"),
            F.min(temperature).cast(READING_TYPE).alias("min_temperature"),
            F.max(temperature).cast(READING_TYPE).alias("max_temperature"),
            rounded_mean(temperature).alias("avg_temperature"),
            rounded_mean(when(is_daytime, temperature)).alias("daytime_avg"),
            rounded_mean(when(~is_daytime, temperature)).alias("night_avg"),
        )
    )


def interpolate_hourly_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute hourly means per station, interpolating linearly between observed hours up to ``max_gap_hours`` apart.

    ``max_gap_hours`` cannot exceed one day.
    """
    if not 1 <= max_gap_hours <= HOURS_PER_DAY:
        raise ValueError(
            f"max_gap_hours must be from 1 to {HOURS_PER_DAY}, not {max_gap_hours}"
        )

    def mean_at_offset(offset: Column | int) -> Column:
        return round_divide(
            value_at_hour_offset("totals", offset),
            value_at_hour_offset("counts", offset),
        )

    scaled_readings = readings.withColumn("value", to_hundredths(col("temperature")))
    hourly = explode_hours(
        hours_by_day(scaled_readings, counts="sum(1)", totals="sum(value)"),
        ["counts", "totals"],
    )
    observed_offsets = [
        when(value_at_hour_offset("counts", offset) > 0, offset)
        for offset in range(1, max_gap_hours + 1)
    ]
    span = col("span")
    step = col("step")
    mean = col("mean")
    return (
        hourly.filter(value_at_hour_offset("counts") > 0)
        .withColumns(
            {"span": coalesce(*observed_offsets, lit(1)), "mean": mean_at_offset(0)}
        )
        .withColumn("rise", coalesce(mean_at_offset(span) - mean, lit(0)))
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            "station_id",
            hour_start(col("hour") + step).alias("hour_start"),
            mean_from_sum(mean * span + col("rise") * step, span).alias("temperature"),
            when(step == 0, value_at_hour_offset("counts"))
            .otherwise(0)
            .alias("reading_count"),
            when(step == 0, "observed").otherwise("interpolated").alias("origin"),
        )
    )


def compute_rolling_24h_stats(
    readings: DataFrame, limits: PlausibilityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the trailing 24-hour count, minimum, maximum and mean for each station and observation timestamp.

    A sliding window frame would be quadratic in a station's readings per day. Instead, each 24-hour window is split
    into the current day up to that time and the previous day after it. These are two running aggregates, one forward
    and one backward, partitioned by station and day. Days are shuffled in chunks and only then duplicated as current
    and previous day, so only the last day of each chunk is shuffled twice. The readings are counted first to size the
    partitions.
    """
    value = to_hundredths(col("temperature"))
    micros = col("at")
    point_totals = readings.groupBy(
        "station_id", to_micros(col("observation_date")).alias("at")
    ).agg(
        count("*").alias("readings"),
        F.sum(value).alias("total"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    day = floor_divide(micros, DAY)
    chunk = col("stretch")
    chunks = explode(
        sequence(floor_divide(day, CHUNK_DAYS), floor_divide(day + 1, CHUNK_DAYS))
    )
    duplicated = (
        spread(
            point_totals.withColumn("stretch", chunks),
            readings.count(),
            "station_id",
            "stretch",
        )
        .withColumn("age", explode(lit([0, 1])))
        .withColumns({"day": day + col("age"), "clock": pmod(micros, lit(DAY))})
        .filter(col("day").between(chunk * CHUNK_DAYS, (chunk + 1) * CHUNK_DAYS - 1))
    )
    running_window = Window.partitionBy("station_id", "stretch", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # The backward window sorts the current day first on time-of-day ties, which excludes rows exactly 24 hours old.
    forward = running_window.orderBy("clock")
    backward = running_window.orderBy(desc("clock"), "age")
    merge_funcs = {"readings": F.sum, "total": F.sum, "lowest": F.min, "highest": F.max}
    is_current_day = col("age") == 0
    running_totals = (
        duplicated.withColumns(
            {
                f"earlier_{name}": merge(when(~is_current_day, col(name))).over(
                    backward
                )
                for name, merge in merge_funcs.items()
            }
        )
        .filter(is_current_day)
        .withColumns(
            {name: merge(name).over(forward) for name, merge in merge_funcs.items()}
        )
    )

    def rolling_sum(name: str) -> Column:
        return col(name) + coalesce(f"earlier_{name}", lit(0))

    rolling_min = least("lowest", "earlier_lowest")
    rolling_max = greatest("highest", "earlier_highest")
    return running_totals.select(
        "station_id",
        from_micros(col("day") * DAY + col("clock")).alias("observation_date"),
        rolling_sum("readings").alias("reading_count"),
        from_hundredths(rolling_min, READING_TYPE).alias("min_temperature"),
        from_hundredths(rolling_max, READING_TYPE).alias("max_temperature"),
        mean_from_sum(rolling_sum("total"), rolling_sum("readings")).alias(
            "avg_temperature"
        ),
        (rolling_max - rolling_min > round(limits.max_daily_range * 100)).alias(
            "range_exceeded"
        ),
    )


def compute_diurnal_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean per station, month and hour of day, and its departure from the station's monthly mean."""
    timestamp = col("observation_date")
    temperature = col("temperature")
    hourly = readings.groupBy(
        "station_id",
        month_start(timestamp.cast("date")).alias("month_start"),
        hour(timestamp).cast("long").alias("observation_hour"),
    ).agg(
        count("*").alias("reading_count"),
        rounded_mean(temperature).alias("avg_temperature"),
        count_if(is_freezing(temperature)).alias("freezing_count"),
        sum_hundredths(temperature).alias("total"),
    )
    rank_window = Window.partitionBy("station_id", "month_start").orderBy(
        desc("avg_temperature"), "observation_hour"
    )
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    departure = col("avg_temperature") - mean_from_sum(
        col("month_total"), col("month_count")
    )
    return hourly.withColumns(
        {
            "month_total": F.sum("total").over(month_window),
            "month_count": F.sum("reading_count").over(month_window),
            "is_warmest": row_number().over(rank_window) == 1,
        }
    ).select(
        *hourly.drop("total").columns,
        departure.cast(STATISTIC_TYPE).alias("departure"),
        "is_warmest",
    )
