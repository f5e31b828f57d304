"""Imputation of an hour's weather family from the surrounding hours and its temperature.

The model is a lookup table of the most frequent family per context, aggregated in Spark. A context with insufficient
support backs off to a simpler one, as in an n-gram model.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    min_by,
    struct,
    xxhash64,
)

from skyledger.functions.clock import epoch_day, epoch_hour, hour_start, timestamp_lit
from skyledger.functions.exact import to_hundredths
from skyledger.operators.conditions import Vocabulary, family_at_offset
from skyledger.operators.hours import explode_hours
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.scratch import materialize

# Temperature band edges. Bands are narrow around freezing, where precipitation turns from snow to ice to rain.
BAND_EDGES = (-2, -1, 0, 1, 2, 12, 22)

# Backoff order, from the most informative context to the least.
CONTEXTS = (
    ("before", "after", "band"),
    ("before", "after"),
    ("before", "band"),
    ("after", "band"),
    ("band",),
    (),
)
CONTEXT_HOURS = 3
MIN_SUPPORT = 3

_NO_FAMILY = -1


def _build_hourly_context(days: DataFrame) -> DataFrame:
    """Return each observed hour's family, temperature band, and nearest known families before and after it."""
    min_temperature = get("lowest", col("slot"))

    def nearest_family(direction: int) -> Column:
        return coalesce(
            *[
                family_at_offset(direction * step)
                for step in range(1, CONTEXT_HOURS + 1)
            ],
            lit(_NO_FAMILY)
        )

    return (
        explode_hours(days, ["weather"])
        .filter(min_temperature.isNotNull())
        .select(
            "station_id",
            "hour",
            family_at_offset(0).alias("family"),
            sum(
                (min_temperature > 100 * edge).cast("int") for edge in BAND_EDGES
            ).alias("band"),
            nearest_family(-1).alias("before"),
            nearest_family(1).alias("after"),
        )
    )


def _context_key(context: tuple[str, ...]) -> Column:
    """Hash the context's index in ``CONTEXTS`` and the values of its columns into a join key."""
    return xxhash64(lit(CONTEXTS.index(context)), *context)


def _most_frequent_by_context(hours: DataFrame) -> DataFrame:
    """Return the most frequent family per ``context`` as ``guess``, if it occurs at least ``MIN_SUPPORT`` times."""
    return (
        hours.dropna(subset="family")
        .groupBy(*CONTEXTS[0], "family")
        .count()
        .withColumn("context", explode(array(*map(_context_key, CONTEXTS))))
        .groupBy("context", "family")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= MIN_SUPPORT)
        .groupBy("context")
        .agg(min_by("family", struct(-col("count"), "family")).alias("guess"))
    )


def impute_families(readings: DataFrame, terms: DataFrame, cutoff: date) -> DataFrame:
    """Train on station-hours before ``cutoff`` and predict each remaining hour without using its own conditions.

    Without training data, every prediction defaults to the first family.
    """
    vocabulary = Vocabulary.of(terms)
    cutoff_ts = timestamp_lit(datetime.combine(cutoff, time.min))
    scaled_readings = readings.withColumn("value", to_hundredths(col("temperature")))
    days = materialize(vocabulary.hours_by_day(scaled_readings, lowest="min(value)"))
    # Apply the cutoff first, or later days would leak into the model as context for the last training hours.
    train_df = _build_hourly_context(days.filter(col("day") < epoch_day(cutoff_ts)))
    family_lookup = broadcast_if_small(materialize(_most_frequent_by_context(train_df)))

    test_df = _build_hourly_context(days.filter(col("day") >= epoch_day(cutoff_ts) - 1))
    predictions = test_df.filter(col("hour") >= epoch_hour(cutoff_ts)).withColumn(
        "best", lit(0)
    )
    for context in reversed(CONTEXTS):
        predictions = (
            predictions.withColumn("context", _context_key(context))
            .join(family_lookup, "context", "left")
            .withColumn("best", coalesce("guess", "best"))
            .drop("guess")
        )
    return predictions.select(
        "station_id",
        hour_start(col("hour")).alias("hour_start"),
        vocabulary.name_of(col("family")).alias("known_family"),
        vocabulary.name_of(col("best")).alias("predicted_family"),
    )
