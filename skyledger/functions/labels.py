"""Column expressions that map numeric ranges to the category labels used in marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from skyledger import settings
from skyledger.settings import Bands


def bucketize(value: Column, bands: Bands) -> Column:
    """Return the label of the band that contains ``value``."""
    case_expr = when(value < bands.edges[0], bands.labels[0])
    for label, edge in zip(bands.labels[1:], bands.edges[1:]):
        case_expr = case_expr.when(value <= edge, label)
    return case_expr.otherwise(bands.labels[-1])


def temperature_category(raw_temperature: Column) -> Column:
    """Categorize a single unrounded temperature reading."""
    return bucketize(raw_temperature, settings.READING_CATEGORIES)


def day_assessment(mean_temperature: Column) -> Column:
    """Categorize a day by its rounded mean temperature."""
    return bucketize(mean_temperature, settings.DAY_ASSESSMENTS)


def is_freezing(temperature: Column) -> Column:
    """Return whether a temperature is below the freezing threshold."""
    return temperature < settings.FREEZING_BELOW


def is_hot(temperature: Column) -> Column:
    """Return whether a temperature is above the hot threshold."""
    return temperature > settings.HOT_ABOVE


def quality_flag(distinct_hours: Column) -> Column:
    """Label a day's completeness by its number of distinct observed hours."""
    return (
        when(distinct_hours < settings.MIN_USABLE_HOURS, "incomplete")
        .when(distinct_hours < settings.MIN_COMPLETE_HOURS, "good")
        .otherwise("complete")
    )


def _label_by_tolerance(
    difference: Column, tolerance: int, above: str, below: str, within: str
) -> Column:
    return when(
        F.abs(difference) > tolerance, when(difference > 0, above).otherwise(below)
    ).otherwise(within)


def trend_label(change: Column) -> Column:
    """Label the direction of a day-over-day change. Null maps to ``stable``."""
    return _label_by_tolerance(
        change, settings.TREND_CHANGE_THRESHOLD, "warming", "cooling", "stable"
    )


def anomaly_label(deviation: Column) -> Column:
    """Label a day's deviation from a baseline. Null maps to ``normal``."""
    return _label_by_tolerance(
        deviation,
        settings.DEVIATION_THRESHOLD,
        "above_average",
        "below_average",
        "normal",
    )


def freshness_status(record_count: Column) -> Column:
    """Map a fetch date's raw row count to ``fail`` if zero, ``warn`` if lower than expected, otherwise ``pass``."""
    return (
        when(record_count >= settings.EXPECTED_RECORDS, "pass")
        .when(record_count > 0, "warn")
        .otherwise("fail")
    )
