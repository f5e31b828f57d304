"""Compare each station's daily mean with the exact median of its neighbours.

Excluding one value shifts a median by at most one position, so three middle values computed once per neighbourhood
give the leave-one-out median for every station that shares it.

In sparse areas, Spark sorts each neighbourhood's values. In dense areas, that would shuffle every value once for each
of its thousands of neighbours, and unlike sums, medians can't be merged from partial aggregates. Values are instead
shuffled once to each district, where a single sort is reused for all of the district's neighbourhoods.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, dense_rank, lit, unix_date, when

from skyledger.functions.exact import (
    decimal_literal,
    floor_divide,
    to_hundredths,
    trunc_divide,
)
from skyledger.operators.days import DAY_KEY
from skyledger.operators.neighbourhoods import LOCAL_DAY, PART, Neighbourhoods
from skyledger.sources.scratch import materialize

# The values at 1-based position n div 2 and the next two positions of a neighbourhood's n sorted values, in hundredths.
MIDDLE_VALUE_COLUMNS = ("middle_0", "middle_1", "middle_2")

# Number of a district's neighbourhoods processed per batch. Bounds task memory.
_BATCH_SIZE = 64

# Number of a district's dates per task. Lower values give smaller tasks, but each needs the district's list of parts.
DAYS_PER_TASK = 4


def _middle_values_by_sorting(
    targets: DataFrame, value_counts: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    running_window = Window.partitionBy(*LOCAL_DAY).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mid_offset = col("reached") - trunc_divide(col("stations"), 2)
    return (
        neighbourhoods.gather(targets.distinct(), value_counts)
        .withColumns(
            {
                "reached": F.sum("weight").over(running_window),
                "stations": F.sum("weight").over(full_window),
            }
        )
        .groupBy(*LOCAL_DAY, "stations")
        .agg(
            *[
                F.min(when(mid_offset >= i, col("value"))).alias(name)
                for i, name in enumerate(MIDDLE_VALUE_COLUMNS)
            ]
        )
    )


def _middle_values_by_district(
    targets: DataFrame, value_counts: DataFrame, parts: DataFrame
) -> DataFrame:
    """Compute middle values per district and block of days. ``slots`` lists each neighbourhood's part indices."""

    def find_middle_values(
        targets_pdf: pd.DataFrame, values_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        results = []
        date_groups = list(values_pdf.sort_values("value").groupby("data_date"))
        for start in range(0, len(targets_pdf), _BATCH_SIZE):
            batch = targets_pdf.iloc[start : start + _BATCH_SIZE]
            all_slots = np.arange(values_pdf["slot"].max() + 1)
            slot_mask = np.stack(
                [np.isin(all_slots, slots) for slots in batch["slots"]]
            )
            for day, sorted_pdf in date_groups:
                cum_weights = np.cumsum(
                    slot_mask[:, sorted_pdf["slot"]] * sorted_pdf["weight"].to_numpy(),
                    axis=1,
                )
                station_counts, values = (
                    cum_weights[:, -1],
                    sorted_pdf["value"].to_numpy(),
                )
                mid_offset = cum_weights - station_counts[:, None] // 2
                middle_values = {
                    name: values[np.argmax(mid_offset >= i, axis=1)]
                    for i, name in enumerate(MIDDLE_VALUE_COLUMNS)
                }
                base_columns = {
                    "neighbourhood": batch["neighbourhood"].to_numpy(),
                    "data_date": day,
                    "stations": station_counts,
                }
                results.append(pd.DataFrame(base_columns | middle_values))
        return pd.concat(results) if results else pd.DataFrame()

    group_keys = [
        "district",
        floor_divide(unix_date("data_date"), DAYS_PER_TASK).alias("block"),
    ]
    slot = dense_rank().over(Window.partitionBy("district").orderBy(*PART)) - 1
    indexed_parts = materialize(parts.withColumn("slot", slot))
    slot_lists = indexed_parts.groupBy("neighbourhood").agg(
        collect_list("slot").alias("slots")
    )
    target_slots = (
        targets.select(*group_keys, "neighbourhood")
        .distinct()
        .join(slot_lists, "neighbourhood")
    )
    slot_values = value_counts.join(
        indexed_parts.drop("neighbourhood").distinct(), PART
    )
    schema = "neighbourhood long, data_date date, stations long, " + ", ".join(
        f"{name} long" for name in MIDDLE_VALUE_COLUMNS
    )
    return (
        target_slots.groupBy("district", "block")
        .cogroup(
            slot_values.select(
                *group_keys, "data_date", "slot", "value", "weight"
            ).groupBy("district", "block")
        )
        .applyInPandas(find_middle_values, schema)
    )


def _compute_middle_values(
    days: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute ``stations`` and ``MIDDLE_VALUE_COLUMNS`` per neighbourhood and date with data from its own stations."""
    targets = days.select(*LOCAL_DAY)
    value_counts = neighbourhoods.offers(
        days.withColumn("weight", lit(1)), ["data_date", "value"], {"weight": F.sum}
    )
    if neighbourhoods.crowds is None:
        return _middle_values_by_sorting(targets, value_counts, neighbourhoods)
    districts = materialize(neighbourhoods.districts())
    sparse = _middle_values_by_sorting(
        targets.join(districts, "neighbourhood", "left_anti"),
        value_counts,
        neighbourhoods,
    )
    dense_targets, dense_parts = (
        df.join(districts, "neighbourhood") for df in (targets, neighbourhoods.parts)
    )
    return sparse.unionByName(
        _middle_values_by_district(dense_targets, value_counts, dense_parts)
    )


def _middle_value_excluding_self(index: int) -> Column:
    """Return the middle value at ``index`` (0 or 1) after excluding the station's own value."""
    current_value, next_value = (
        col(name) for name in MIDDLE_VALUE_COLUMNS[index : index + 2]
    )
    return when(current_value < col("value"), current_value).otherwise(next_value)


def compare_with_neighbours(
    days: DataFrame,
    neighbourhoods: Neighbourhoods,
    min_neighbours: int = 3,
    tolerance: float = 5,
) -> DataFrame:
    """Compare each station's daily mean with the median of the other stations in its neighbourhood on that date.

    Days with fewer than ``min_neighbours`` are dropped. ``is_suspect`` flags deviations above ``tolerance`` degrees.
    """
    mean = col("avg_temperature")
    neighbour_count = col("stations") - 1
    days = materialize(
        days.select(*DAY_KEY, mean, to_hundredths(mean).alias("value")).join(
            neighbourhoods.of_station, "station_id"
        )
    )
    upper = when(neighbour_count % 2 == 0, _middle_value_excluding_self(1)).otherwise(
        _middle_value_excluding_self(0)
    )
    median = ((_middle_value_excluding_self(0) + upper) * decimal_literal(0.005)).cast(
        "decimal(9,3)"
    )
    return (
        days.join(
            _compute_middle_values(days, neighbourhoods).filter(
                neighbour_count >= min_neighbours
            ),
            LOCAL_DAY,
        )
        .select(
            *DAY_KEY,
            mean,
            neighbour_count.alias("neighbour_count"),
            median.alias("neighbour_median"),
        )
        .withColumn("deviation", (mean - col("neighbour_median")).cast("decimal(9,3)"))
        .withColumn("is_suspect", F.abs("deviation") > decimal_literal(tolerance))
    )
