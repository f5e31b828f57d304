"""Weather by region: the region hierarchy, inherited limits, and regional rollups and extremes."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    when,
)

from skyledger.functions.clock import day_type, month_start
from skyledger.functions.exact import (
    READING_TYPE,
    STATISTIC_TYPE,
    decimal_literal,
    mean_from_sum,
    sum_hundredths,
)
from skyledger.functions.labels import is_freezing, is_hot
from skyledger.operators.days import DAY_KEY
from skyledger.operators.joins import skew_safe_left_join
from skyledger.settings import DEFAULT_LIMITS, PlausibilityLimits
from skyledger.sources.scratch import materialize


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's ``region_id``, or null if the station has no region or isn't registered."""
    return df.join(stations.select("station_id", "region_id"), "station_id", "left")


def _extend_ancestor_chains(chains: DataFrame) -> DataFrame:
    next_chains = chains.toDF("next", "onward_chain", "onward_next")
    extended_chain = coalesce(concat("chain", "onward_chain"), col("chain"))
    distinct_chain = array_distinct(extended_chain)
    return chains.join(next_chains, "next", "left").select(
        "region_id",
        distinct_chain.alias("chain"),
        when(size(distinct_chain) == size(extended_chain), col("onward_next")).alias(
            "next"
        ),
    )


def build_ancestor_chains(regions: DataFrame) -> DataFrame:
    """Build each region's ``chain`` of itself and its ancestors, stopping at a null or unknown parent or a cycle.

    Uses pointer jumping: each step appends the next ancestor's chain, so depth d takes log2(d) steps.
    """
    chains = regions.select(
        "region_id", array("region_id").alias("chain"), col("parent_id").alias("next")
    )
    while True:
        chains = materialize(_extend_ancestor_chains(_extend_ancestor_chains(chains)))
        if chains.filter(col("next").isNotNull()).isEmpty():
            return chains.drop("next")


def resolve_inherited_limits(regions: DataFrame) -> DataFrame:
    """Resolve each plausibility limit from the region itself or its nearest ancestor that sets it, otherwise null."""
    limit_names = list(asdict(DEFAULT_LIMITS))
    ancestors = build_ancestor_chains(regions).select(
        "region_id", posexplode("chain").alias("step", "ancestor_id")
    )
    return (
        ancestors.join(
            regions.select(col("region_id").alias("ancestor_id"), *limit_names),
            "ancestor_id",
        )
        .groupBy("region_id")
        .agg(
            *[
                min_by(name, when(col(name).isNotNull(), col("step"))).alias(name)
                for name in limit_names
            ]
        )
    )


def find_regional_limit_violations(
    days: DataFrame,
    stations: DataFrame,
    regions: DataFrame,
    defaults: PlausibilityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the station-days that violate their region's limits, falling back to ``defaults`` for unset limits."""
    limits = skew_safe_left_join(
        stations.select("station_id", "region_id"),
        materialize(resolve_inherited_limits(regions)),
        "region_id",
    )
    effective_limits = [
        coalesce(name, decimal_literal(v)).cast(READING_TYPE).alias(name)
        for name, v in asdict(defaults).items()
    ]
    daily_range = (col("max_temperature") - col("min_temperature")).cast(STATISTIC_TYPE)
    violation = (
        when(col("avg_temperature") < col("min_daily_avg"), "too_cold")
        .when(col("avg_temperature") > col("max_daily_avg"), "too_hot")
        .when(col("temperature_range") > col("max_daily_range"), "too_wide")
    )
    return (
        days.join(limits, "station_id", "left")
        .select(
            *DAY_KEY,
            "avg_temperature",
            daily_range.alias("temperature_range"),
            *effective_limits
        )
        .withColumn("violation", violation)
        .filter(col("violation").isNotNull())
    )


def roll_up_regions(
    days: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate daily weather over all stations in each region and its descendants, weighting stations equally.

    Rows are pre-aggregated by each station's own region, so only those totals are replicated to its ancestors.
    """
    region_totals = (
        with_region(days, stations)
        .groupBy("region_id", "data_date")
        .agg(
            count("*").alias("stations"),
            sum_hundredths(col("avg_temperature")).alias("total"),
            F.min("min_temperature").alias("lowest"),
            F.max("max_temperature").alias("highest"),
        )
    )
    chains = build_ancestor_chains(regions)
    depths = chains.select(
        col("region_id").alias("ancestor_id"), size("chain").alias("region_depth")
    )
    ancestors = chains.select("region_id", explode("chain").alias("ancestor_id")).join(
        depths, "ancestor_id"
    )
    return (
        region_totals.join(ancestors, "region_id")
        .groupBy(col("ancestor_id").alias("region_id"), "data_date", "region_depth")
        .agg(
            F.sum("stations").alias("station_count"),
            mean_from_sum(F.sum("total"), F.sum("stations")).alias("avg_temperature"),
            F.min("lowest").alias("min_temperature"),
            F.max("highest").alias("max_temperature"),
        )
    )


def find_extreme_days(
    days: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Find the warmest and coldest station-days per region and month, breaking ties by date and then station ID.

    Spark limits each group to its top rows before the shuffle, so large regions don't cause skew.
    """
    station_regions = stations.filter(col("region_id").isNotNull()).select(
        "station_id", "region_id", "station_name"
    )
    mean = col("avg_temperature")
    rank_window = Window.partitionBy(
        "region_id", "month_start", "extreme_kind"
    ).orderBy(
        when(col("extreme_kind") == "warmest", -mean).otherwise(mean),
        "data_date",
        "station_id",
    )
    return (
        days.join(station_regions, "station_id")
        .withColumn("month_start", month_start(col("data_date")))
        .withColumn("extreme_kind", explode(lit(["warmest", "coldest"])))
        .withColumn("place_no", row_number().over(rank_window))
        .filter(col("place_no") <= top_n)
        .select(
            "region_id",
            "month_start",
            "extreme_kind",
            "place_no",
            "station_id",
            "station_name",
            "data_date",
            mean,
        )
    )


def build_reading_cube(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a cube over region, month and day type; ``rollup_level`` identifies the rolled-up dimensions.

    Readings are pre-aggregated to two rows per station and month before the register join and the cube expansion.
    """
    temperature = col("temperature")
    fetch_date = col("fetch_date")
    station_totals = readings.groupBy(
        "station_id",
        month_start(fetch_date).alias("month_start"),
        day_type(fetch_date).alias("day_type"),
    ).agg(
        count("*").alias("readings"),
        count_if(is_freezing(temperature)).alias("freezing"),
        count_if(is_hot(temperature)).alias("hot"),
        F.min(temperature).alias("lowest"),
        F.max(temperature).alias("highest"),
        sum_hundredths(temperature).alias("total"),
    )
    cube = (
        with_region(station_totals, stations)
        .cube("region_id", "month_start", "day_type")
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("readings").alias("reading_count"),
            count_distinct("station_id").alias("station_count"),
            F.sum("freezing").alias("freezing_count"),
            F.sum("hot").alias("hot_count"),
            F.min("lowest").cast(READING_TYPE).alias("min_temperature"),
            F.max("highest").cast(READING_TYPE).alias("max_temperature"),
            mean_from_sum(F.sum("total"), F.sum("readings")).alias("avg_temperature"),
        )
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)
