"""Spatial operators on daily station data: gap filling, frost outbreak detection and grid interpolation."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    unix_date,
    when,
)

from skyledger.functions import geo
from skyledger.functions.bits import BITSET_WIDTH, bitset_agg
from skyledger.functions.exact import STATISTIC_TYPE, to_hundredths, mean_from_sum
from skyledger.functions.labels import is_freezing
from skyledger.operators.components import connected_components
from skyledger.operators.days import DAY_KEY
from skyledger.operators.joins import skew_safe_left_join
from skyledger.operators.neighbourhoods import (
    LOCAL_DAY,
    NEIGHBOUR_RADIUS_KM,
    PART,
    Neighbourhoods,
)
from skyledger.sources.scratch import materialize


def _date_slot() -> Column:
    """Return a date's offset within its :func:`_date_block`, used as its bit position in a date bitset."""
    return pmod(unix_date("data_date"), lit(BITSET_WIDTH))


def _date_block() -> Column:
    return (unix_date("data_date") - _date_slot()).alias("block")


def _densify_dates(days_df: DataFrame) -> DataFrame:
    """Generate every date from a station's first day to its last. Observed dates keep their mean (fill round 0)."""
    next_date = lead("data_date").over(
        Window.partitionBy("station_id").orderBy("data_date")
    )
    is_observed = col("offset") == 0
    return (
        days_df.withColumn("span", coalesce(datediff(next_date, "data_date"), lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "station_id",
            date_add("data_date", "offset").alias("data_date"),
            when(is_observed, col("avg_temperature")).alias("filled_temperature"),
        )
    )


def _fill_once(current_df: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Return the gaps in ``current_df``, imputed with the mean of their neighbours' values or null if none exist."""
    is_filled = col("filled_temperature").isNotNull()
    gaps_df = current_df.filter(~is_filled).select(*DAY_KEY, "neighbourhood")
    donors_df = current_df.filter(is_filled).select(
        *DAY_KEY,
        to_hundredths(col("filled_temperature")).alias("total"),
        lit(1).alias("donors"),
    )
    donor_totals_df = (
        neighbourhoods.offers(
            donors_df, ["data_date"], {"total": F.sum, "donors": F.sum}
        )
        .groupBy(*PART, _date_block())
        .agg(collect_list(struct("data_date", "total", "donors")).alias("offers"))
    )
    gap_bitsets_df = gaps_df.groupBy("neighbourhood", _date_block()).agg(
        bitset_agg(_date_slot()).alias("open_dates")
    )
    estimates_df = (
        neighbourhoods.gather(gap_bitsets_df, donor_totals_df, "block")
        .select("neighbourhood", "open_dates", inline("offers"))
        .filter(bit_get("open_dates", _date_slot()) == 1)
        .groupBy(*LOCAL_DAY)
        .agg(
            mean_from_sum(F.sum("total"), F.sum("donors")).alias("filled_temperature"),
            F.sum("donors").alias("donor_count"),
        )
    )
    return gaps_df.join(estimates_df, LOCAL_DAY, "left")


def fill_from_neighbours(
    days_df: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Iteratively impute missing days from neighbouring stations, for stations that have coordinates.

    A remaining gap had no donor in any earlier round, so each round only propagates the previous round's values.
    """
    is_filled = col("filled_temperature").isNotNull()
    current_df = materialize(
        _densify_dates(days_df).join(neighbourhoods.of_station, "station_id")
    )
    round_dfs, made_progress = [], True
    while made_progress:
        current_df = materialize(_fill_once(current_df, neighbourhoods))
        made_progress = not current_df.filter(is_filled).isEmpty()
        round_df = current_df.filter(is_filled) if made_progress else current_df
        round_dfs.append(
            round_df.withColumn("fill_round", when(is_filled, len(round_dfs) + 1))
        )
    return reduce(DataFrame.unionByName, round_dfs).select(
        *DAY_KEY,
        col("filled_temperature").cast(STATISTIC_TYPE),
        "fill_round",
        coalesce("donor_count", lit(0)).alias("donor_count"),
    )


def find_adjacent_frost_cells(
    frost_df: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return each distinct ``(cell, other, data_date)`` where both cells have frost at two stations within the radius.

    Frost dates are packed into bitsets, so each pair of neighbours is joined once per date block.
    """
    blocks_df = frost_df.groupBy(
        "station_id", "neighbourhood", "cell", _date_block()
    ).agg(bitset_agg(_date_slot()).alias("dates"))
    cell_bitsets_df = blocks_df.groupBy(
        "neighbourhood", "block", col("cell").alias("other")
    ).agg(bit_or("dates").alias("own"))
    return (
        neighbourhoods.gather(
            cell_bitsets_df,
            neighbourhoods.offers(blocks_df, ["block", "cell"], {"dates": bit_or}),
            "block",
        )
        .filter(col("cell") < col("other"))
        .groupBy("cell", "other", "block")
        .agg(bit_or(col("dates").bitwiseAND(col("own"))).alias("dates"))
        .withColumn("slot", explode(lit(list(range(BITSET_WIDTH)))))
        .filter(bit_get("dates", "slot") == 1)
        .select(
            "cell",
            "other",
            date_from_unix_date(col("block") + col("slot")).alias("data_date"),
        )
    )


def find_frost_outbreaks(
    days_df: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Find frost outbreaks: connected components of frost days linked by nearby stations or consecutive dates.

    All frost days in the same cell and date are connected, as are a cell's consecutive dates if one station has frost
    on both. Each such run is contracted to one node before edges are built, so the graph scales with the affected area
    rather than the number of stations.
    """
    station_window, cell_window = (
        Window.partitionBy(key).orderBy("data_date") for key in ("station_id", "cell")
    )
    continues_run = datediff(
        "data_date", lag("data_date").over(station_window)
    ).eqNullSafe(1)
    frost_df = materialize(
        days_df.filter(is_freezing(col("lowest_reading")))
        .join(neighbourhoods.of_station, "station_id")
        .select(
            *DAY_KEY,
            "neighbourhood",
            "cell",
            "lowest_reading",
            continues_run.alias("continues"),
        )
    )
    nodes_df = materialize(
        frost_df.groupBy("cell", "data_date")
        .agg(when(~bool_or("continues"), col("data_date")).alias("since"))
        .select(
            "cell",
            "data_date",
            struct("cell", F.max("since").over(cell_window).alias("since")).alias(
                "node"
            ),
        )
    )
    edges_df = (
        find_adjacent_frost_cells(frost_df, neighbourhoods)
        .join(nodes_df, ["cell", "data_date"])
        .join(nodes_df.toDF("other", "data_date", "other_node"), ["other", "data_date"])
    )
    components_df = nodes_df.join(
        connected_components(edges_df.select("node", "other_node").distinct()),
        "node",
        "left",
    )
    outbreaks_df = materialize(
        components_df.select(
            "cell", "data_date", coalesce("component", "node").alias("outbreak")
        )
    )
    station_stats_df = (
        skew_safe_left_join(frost_df, outbreaks_df, "cell", "data_date")
        .groupBy("outbreak", "station_id")
        .agg(
            F.min("data_date").alias("start_date"),
            F.max("data_date").alias("end_date"),
            count("*").alias("days"),
            F.min("lowest_reading").alias("lowest"),
        )
    )
    return (
        station_stats_df.groupBy("outbreak")
        .agg(
            F.min("start_date").alias("start_date"),
            F.min(struct("start_date", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("end_date").alias("end_date"),
            F.sum("days").alias("station_days"),
            count("*").alias("station_count"),
            F.min("lowest").alias("lowest_temperature"),
        )
        .drop("outbreak")
    )


def _grid_weights(
    stations_df: DataFrame, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Compute each geolocated station's weight at the grid nodes (integer ``row``, ``column``) within the radius."""
    radius_rad = radius_km / geo.EARTH_RADIUS_KM * (1 + 1e-9)
    max_row = 90 * nodes_per_degree
    max_column = 180 * nodes_per_degree
    latitude = col("latitude")
    longitude = col("longitude")
    reaches_pole = F.abs(latitude) + math.degrees(radius_rad) >= 90
    lon_delta = when(reaches_pole, 180.0).otherwise(
        degrees(asin(math.sin(radius_rad) / cos(radians(latitude))))
    )

    def explode_grid_indices(centre: Column, delta: Column | float) -> Column:
        first = floor((centre - delta) * nodes_per_degree)
        return explode(
            sequence(
                first,
                least(
                    floor((centre + delta) * nodes_per_degree),
                    first + 2 * max_column - 1,
                ),
            )
        )

    distance = geo.distance_km(
        latitude,
        longitude,
        col("row") / nodes_per_degree,
        col("column") / nodes_per_degree,
    )
    return (
        stations_df.filter(geo.is_located())
        .withColumn("row", explode_grid_indices(latitude, math.degrees(radius_rad)))
        .filter(F.abs("row") < max_row)
        .withColumn("column", explode_grid_indices(longitude, lon_delta))
        .withColumn(
            "column", pmod(col("column") + max_column, lit(2 * max_column)) - max_column
        )
        .withColumn("distance", distance)
        .filter(col("distance") <= radius_km)
        .select(
            "station_id",
            "row",
            "column",
            (1 / greatest("distance", lit(1.0)) ** 2).alias("weight"),
        )
    )


def interpolate_to_grid(
    days_df: DataFrame,
    stations_df: DataFrame,
    nodes_per_degree: int = 4,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Interpolate daily means onto a grid using inverse distance weighting (power 2).

    Only nodes with a reporting station within the radius are returned. Nodes are generated per station, so the full
    global grid is never built.
    """
    mean = col("avg_temperature").cast("double")
    weighted_mean = F.sum(mean * col("weight")) / F.sum("weight")
    return (
        days_df.join(
            _grid_weights(stations_df, nodes_per_degree, radius_km), "station_id"
        )
        .groupBy("row", "column", "data_date")
        .agg(
            count("*").alias("station_count"),
            # Clamp the weighted mean so that floating-point error cannot push it outside the range of its inputs.
            least(greatest(weighted_mean, F.min(mean)), F.max(mean)).alias(
                "temperature"
            ),
        )
        .select(
            (col("row") / nodes_per_degree).cast("decimal(5,2)").alias("grid_lat"),
            (col("column") / nodes_per_degree).cast("decimal(5,2)").alias("grid_lon"),
            "data_date",
            "station_count",
            "temperature",
        )
    )
