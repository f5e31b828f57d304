"""Matching free-text weather conditions to known terms, and counting transitions between weather families."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    count,
    get,
    length,
    lit,
    lower,
    octet_length,
    shiftleft,
    translate,
    when,
)

from skyledger.operators.hours import explode_hours, hours_by_day, value_at_hour_offset
from skyledger.operators.joins import skew_safe_left_join

# Characters that providers pad conditions with: space, tab and no-break space.
WHITESPACE_CHARS = " \t\u00a0"

_FAMILY_BITS = 31


def normalize_condition(condition: Column) -> Column:
    """Trim a condition and lower-case A-Z, leaving non-ASCII letters unchanged."""
    trimmed = btrim(condition, lit(WHITESPACE_CHARS))
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII text.
    is_ascii = length(condition) == octet_length(condition)
    return when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The known condition ``terms`` and the short list of weather ``families`` they belong to, sorted by name.

    Families are encoded as indices into that list, because Spark can compute a numeric minimum without sorting rows.
    """

    terms: DataFrame
    families: list[str]

    @classmethod
    def of(cls, terms: DataFrame) -> "Vocabulary":
        """Build a vocabulary by collecting the distinct families in ``terms``."""
        return cls(
            terms,
            sorted(
                family
                for (family,) in terms.select("condition_family").distinct().collect()
            ),
        )

    def _names(self) -> Column:
        return lit(self.families).cast("array<string>")

    def name_of(self, family_index: Column) -> Column:
        """Look up a family's name by its index."""
        return get(self._names(), family_index)

    def hours_by_day(self, readings: DataFrame, **aggregates: str) -> DataFrame:
        """Compute each station-day's hourly ``weather`` (read by :func:`family_at_offset`) and extra ``aggregates``.

        Each hour takes the family of its most severe term. Ties go to the family name that sorts first.
        """
        family_index = array_position(self._names(), col("condition_family")) - 1
        precedence = (
            shiftleft(-col("severity").cast("long"), _FAMILY_BITS) + family_index
        )
        term_lookup = self.terms.select("term", precedence.alias("precedence"))
        joined = skew_safe_left_join(
            readings.withColumn("term", normalize_condition(col("condition"))),
            term_lookup,
            "term",
        )
        return hours_by_day(joined, weather="min(precedence)", **aggregates)


def family_at_offset(offset_hours: int) -> Column:
    """Return a station's weather family index at the given hour offset, or null if no condition matched a term."""
    return (
        value_at_hour_offset("weather", offset_hours)
        .bitwiseAND(2**_FAMILY_BITS - 1)
        .cast("int")
    )


def count_family_transitions(readings: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute hour-to-hour transition counts and probabilities between weather families for each station."""
    vocabulary = Vocabulary.of(terms)
    family_columns = {
        "from_family": family_at_offset(0),
        "to_family": family_at_offset(1),
    }
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("station_id", "from_family")
    )
    return (
        explode_hours(vocabulary.hours_by_day(readings), ["weather"])
        .withColumns(family_columns)
        .dropna(subset=list(family_columns))
        .groupBy("station_id", *family_columns)
        .agg(count("*").alias("transition_count"))
        .withColumn("probability", col("transition_count") / outgoing_total)
        .withColumns({name: vocabulary.name_of(col(name)) for name in family_columns})
    )
