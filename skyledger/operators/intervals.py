"""Aggregate a station's readings over many time intervals without a range join.

A range join yields a row for every matching interval and reading, which is quadratic when a station has many of both.
Instead, intervals are split at time block boundaries so that each segment is a block prefix, a block suffix or a whole
block. Running aggregates from both ends of a block evaluate all its segments at once, and the results are then merged
per interval. The cost is linear in the number of readings plus intervals.

Readings in hours that no interval overlaps are filtered out map-side. A few of them (or all, if broadcasts are
disabled) still go through one shuffle, without being sorted. Each window partition holds only the segments and distinct
timestamps of a single block.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from skyledger.functions.bits import single_bit_mask
from skyledger.functions.clock import DAY, HOUR, MINUTE, SECOND
from skyledger.functions.exact import floor_divide, trunc_divide
from skyledger.operators.joins import fits_broadcast
from skyledger.operators.sieve import bloom_filter_rows
from skyledger.sources.scratch import materialize

# Block widths in microseconds, each a divisor of the previous one. An interval is split using the largest width that
# has a block boundary inside the interval or at either end.
BLOCK_WIDTHS = (HOUR, 5 * MINUTE, 20 * SECOND, SECOND, 50_000, 2_000, 100, 10, 1)

_ALL_HOURS_MASK = 2 ** (DAY // HOUR) - 1

MergeFunctions = Mapping[str, Callable[[str], Column]]
DerivedColumns = Mapping[str, Column]


def _split_spans(spans: DataFrame) -> DataFrame:
    """Split each half-open span ``[start, stop)`` at multiples of its ``width``."""
    start = col("start")
    stop = col("stop")
    width = col("width")
    return spans.withColumn(
        "block", explode(sequence(start - pmod(start, width), stop - 1, width))
    ).withColumns(
        {"start": greatest(start, "block"), "stop": least(stop, col("block") + width)}
    )


def _decompose_intervals(intervals: DataFrame) -> DataFrame:
    """Split intervals into segments, each with a ``block``, a ``lane`` and a sort ``position`` within the block.

    ``lane`` is the block width, negated for suffix segments, which are aggregated from the end of the block.
    """
    start = col("start")
    stop = col("stop")
    width = col("width")
    days = _split_spans(
        intervals.withColumns(
            {"start": col("first"), "stop": col("last") + 1, "width": lit(DAY)}
        )
    )
    block_width = when(stop - start == DAY, DAY)
    for candidate in BLOCK_WIDTHS:
        block_width = block_width.when(
            start + pmod(-start, lit(candidate)) <= stop, candidate
        )
    is_prefix = start == col("block")
    return _split_spans(days.withColumn("width", block_width)).withColumns(
        {
            "lane": when(is_prefix, width).otherwise(-width),
            "position": when(is_prefix, stop - 1).otherwise(-start),
        }
    )


def _hour_of_day(micros: Column) -> Column:
    return trunc_divide(pmod(micros, lit(DAY)), HOUR).cast("int")


def _assign_points_to_lanes(
    points: DataFrame, segments: DataFrame, derived: DerivedColumns, aggs: list[Column]
) -> DataFrame:
    """Aggregate points by station and timestamp, once for each lane that has a segment overlapping their hour."""
    micros = col("at")
    lane = col("lane")
    block = col("block")
    hour_mask = bit_or(
        when(lane == DAY, _ALL_HOURS_MASK).otherwise(
            single_bit_mask(_hour_of_day(block))
        )
    ).alias("hours")
    coverage = materialize(
        segments.groupBy(
            "station_id", floor_divide(block, DAY).alias("day"), "lane"
        ).agg(hour_mask)
    )
    points = points.withColumn("day", floor_divide(micros, DAY))
    join_keys = ["station_id", "day"]
    if fits_broadcast(coverage):
        coverage = broadcast(coverage)
    else:
        points = bloom_filter_rows(
            points, _hour_of_day(micros), coverage, "hours", *join_keys
        )
        # A shuffle hash join streams the points, whereas a sort-merge join would sort them all and spill.
        coverage = coverage.hint("shuffle_hash")
    point_totals = (
        points.join(coverage, join_keys)
        .filter(getbit("hours", _hour_of_day(micros)) == 1)
        .withColumns(dict(derived))
        .groupBy("station_id", "at", "lane")
        .agg(*aggs)
    )
    position = when(lane > 0, micros).otherwise(-micros)
    return point_totals.withColumns(
        {"block": micros - pmod(micros, F.abs(lane)), "position": position}
    )


def aggregate_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    merge_funcs: MergeFunctions,
    derived: DerivedColumns | None = None,
) -> DataFrame:
    """For each interval, aggregate the measures of its station's points from ``first`` to ``last``, inclusive.

    ``intervals`` has ``station_id``, ``first`` and ``last`` (all non-null, with ``first <= last`` in microseconds),
    plus any other columns that identify an interval. ``points`` has ``station_id``, ``at`` in microseconds and a
    column for each key of ``merge_funcs``, which maps each measure to ``F.sum``, ``F.min`` or ``F.max``. A measure may
    instead be ``derived`` from other columns of ``points``. It is then computed after the join, which keeps the join
    input narrow.

    The result has one row per interval, with null measures if the interval contains no points.
    """
    id_columns = intervals.drop("first", "last").columns
    segment_columns = ["lane", "block", "position"]
    aggs = [merge(name).alias(name) for name, merge in merge_funcs.items()]
    segments = materialize(
        _decompose_intervals(intervals).select(*id_columns, *segment_columns)
    )
    events = (
        _assign_points_to_lanes(points, segments, derived or {}, aggs)
        .select(
            "station_id", *segment_columns, *merge_funcs, lit(False).alias("is_piece")
        )
        .unionByName(
            segments.withColumn("is_piece", lit(True)), allowMissingColumns=True
        )
    )
    block_window = Window.partitionBy("station_id", "lane", "block").orderBy(
        "position", "is_piece"
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = events.withColumns(
        {name: merge(name).over(running_window) for name, merge in merge_funcs.items()}
    )
    return running_totals.filter("is_piece").groupBy(id_columns).agg(*aggs)
