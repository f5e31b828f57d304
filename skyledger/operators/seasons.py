"""Seasonal planning statistics from the archive: frost-free seasons and return levels of extreme temperatures."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from skyledger.functions.exact import STATISTIC_TYPE
from skyledger.functions.labels import is_freezing

# Base temperature for growing degree days, which accumulate the daily mean's excess over this value.
GROWING_BASE = 5

EULER_GAMMA = 0.5772156649015329


def find_frost_free_seasons(
    history_df: DataFrame, min_days: int = 60, min_coverage_percent: int = 80
) -> DataFrame:
    """Find each station's frost-free seasons: periods of at least ``min_days`` between consecutive frosts.

    No season dates are assumed, so this works in both hemispheres. Periods with low data coverage are excluded because
    they could contain an unrecorded frost, as are periods not bounded by a recorded frost at both ends.
    """
    station_window = Window.partitionBy("station_id").orderBy("data_date")
    frost_df = history_df.withColumns(
        {
            "days": count("*").over(station_window),
            "warmth": F.sum(
                when(
                    ~is_freezing(col("low_temp")),
                    greatest(col("midpoint") - GROWING_BASE, lit(0)),
                )
            ).over(station_window),
        }
    ).filter(is_freezing(col("low_temp")))
    seasons_df = frost_df.select(
        "station_id",
        lag("data_date").over(station_window).alias("last_frost"),
        col("data_date").alias("first_frost"),
        (datediff("data_date", lag("data_date").over(station_window)) - 1).alias(
            "season_days"
        ),
        (col("days") - lag("days").over(station_window) - 1).alias("days_on_record"),
        (col("warmth") - zeroifnull(lag("warmth").over(station_window)))
        .cast(STATISTIC_TYPE)
        .alias("growing_degree_days"),
    )
    season_days = col("season_days")
    return seasons_df.filter(
        (season_days >= min_days)
        & (100 * col("days_on_record") >= min_coverage_percent * season_days)
    )


def estimate_return_levels(
    history_df: DataFrame,
    periods: Sequence[int] = (10, 50),
    min_years: int = 5,
    min_days_per_year: int = 300,
) -> DataFrame:
    """Estimate each station's ``heat`` and ``cold`` return levels for the given return ``periods``, in years.

    Fits a Gumbel distribution to the annual extremes of years with sufficient coverage using L-moments (Hosking, 1990),
    which are more robust than ordinary moments for small samples. Cold is modelled as the maximum of the negated lows.
    """
    sign = when(col("extreme_kind") == "heat", 1).otherwise(-1)
    extreme = col("extreme")
    annual_extremes_df = (
        history_df.groupBy("station_id", year("data_date"))
        .agg(
            count("*").alias("days"),
            F.max("high_temp").alias("heat"),
            F.max(-col("low_temp")).alias("cold"),
        )
        .filter(col("days") >= min_days_per_year)
        .unpivot("station_id", ["heat", "cold"], "extreme_kind", "extreme")
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("station_id", "extreme_kind").orderBy(extreme)
            ),
        )
    )
    year_count = col("year_count")
    mean = col("mean")
    scale = col("scale")
    second_l_moment = 2 * col("weighted") / (year_count * (year_count - 1)) - mean
    variates = {
        period: -math.log(-math.log(1 - 1 / period)) - EULER_GAMMA for period in periods
    }
    return (
        annual_extremes_df.groupBy("station_id", "extreme_kind")
        .agg(
            count("*").alias("year_count"),
            F.max(extreme).alias("record"),
            avg(extreme.cast("double")).alias("mean"),
            F.sum(extreme * (col("rank") - 1)).cast("double").alias("weighted"),
        )
        .filter(year_count >= max(min_years, 2))
        .withColumn("scale", second_l_moment / math.log(2))
        .select(
            "station_id",
            "extreme_kind",
            year_count,
            (sign * col("record")).cast("decimal(4,1)").alias("record"),
            *[
                (sign * (mean + scale * variate)).alias(f"level_{period}y")
                for period, variate in variates.items()
            ],
        )
    )
