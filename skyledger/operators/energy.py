"""Degree days and weather-dependent consumption metrics for energy planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, year

from skyledger.functions.clock import day_type, month_start
from skyledger.functions.exact import STATISTIC_TYPE, from_hundredths, round_divide
from skyledger.functions.labels import day_assessment
from skyledger.operators.days import DAY_KEY
from skyledger.operators.joins import skew_safe_left_join
from skyledger.operators.regression import least_squares
from skyledger.settings import COOLING_BASE, HEATING_BASE


def _degree_day_columns() -> dict[str, Column]:
    """Return expressions for how far the daily mean is below the heating base and above the cooling base."""
    mean = col("avg_temperature")
    return {
        "heating": greatest(HEATING_BASE - mean, lit(0)),
        "cooling": greatest(mean - COOLING_BASE, lit(0)),
    }


def monthly_degree_days(days: DataFrame) -> DataFrame:
    """Heating and cooling degree days per station and month, with running totals that restart each January."""
    degree_days = _degree_day_columns()
    monthly = days.groupBy(
        "station_id", month_start(col("data_date")).alias("month_start")
    ).agg(
        count("*").alias("usable_days"),
        *[
            F.sum(value).cast(STATISTIC_TYPE).alias(f"{kind}_degree_days")
            for kind, value in degree_days.items()
        ],
    )
    ytd_window = Window.partitionBy("station_id", year("month_start")).orderBy(
        "month_start"
    )
    return monthly.withColumns(
        {
            f"{kind}_year_to_date": F.sum(f"{kind}_degree_days")
            .over(ytd_window)
            .cast(STATISTIC_TYPE)
            for kind in degree_days
        }
    )


def deduplicate_meter_days(usage: DataFrame) -> DataFrame:
    """Deduplicate usage by meter, station and date, keeping the highest non-negative reading."""
    return (
        usage.filter(col("kwh") >= 0)
        .groupBy("meter_id", "station_id", col("usage_date").alias("data_date"))
        .agg(F.max("kwh").alias("kwh"))
    )


def usage_by_assessment(
    usage: DataFrame, days: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate usage by region, day assessment and day type. Meter-days without weather data count as ``unknown``."""
    assessments = days.select(
        *DAY_KEY, day_assessment(col("avg_temperature")).alias("assessment")
    )
    with_weather = (
        deduplicate_meter_days(usage)
        .join(assessments, DAY_KEY, "left")
        .fillna({"assessment": "unknown"})
    )
    with_region = skew_safe_left_join(
        with_weather, stations.select("station_id", "region_id"), "station_id"
    )
    return with_region.groupBy(
        "region_id", "assessment", day_type(col("data_date")).alias("day_type")
    ).agg(
        count("*").alias("meter_days"),
        count_distinct("meter_id").alias("meter_count"),
        F.sum("kwh").cast("decimal(24,3)").alias("total_kwh"),
        from_hundredths(
            round_divide(F.sum("kwh") * 100, count("*")), "decimal(14,2)"
        ).alias("avg_kwh"),
    )


def fit_demand_curves(
    usage: DataFrame, days: DataFrame, min_days: int = 14
) -> DataFrame:
    """Fit each meter's base load and its consumption per heating and cooling degree day.

    A small ridge penalty on the two slopes keeps the solution unique for meters with no heating or no cooling days.
    """
    features = {f"{kind}_slope": value for kind, value in _degree_day_columns().items()}
    with_weather = deduplicate_meter_days(usage).join(
        days.select(*DAY_KEY, "avg_temperature"), DAY_KEY
    )
    return (
        least_squares(with_weather, ["meter_id"], features, col("kwh"), ridge=1.0)
        .filter(col("row_count") >= min_days)
        .select(
            "meter_id",
            col("row_count").alias("day_count"),
            col("intercept").alias("base_kwh"),
            *features,
        )
    )
