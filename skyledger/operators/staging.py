"""Staging layer: validate, clean and cast raw observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, hour, trim, when

from skyledger.functions.clock import day_of_week
from skyledger.functions.exact import READING_TYPE, decimal_literal
from skyledger.functions.labels import temperature_category
from skyledger.settings import DEFAULT_BOUNDS, READING_CATEGORIES, TemperatureBounds

REQUIRED_COLUMNS = ("temperature", "observation_date", "fetch_date")


def is_valid(bounds: TemperatureBounds = DEFAULT_BOUNDS) -> Column:
    """Check that a raw row has both dates and an unrounded temperature within bounds. Never evaluates to null."""
    predicate = col("temperature").between(
        decimal_literal(bounds.min_temp), decimal_literal(bounds.max_temp)
    )
    for column in REQUIRED_COLUMNS:
        predicate = col(column).isNotNull() & predicate
    return predicate


def filter_valid_readings(
    observations_df: DataFrame, bounds: TemperatureBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return the valid raw rows unchanged, without deduplicating them."""
    return observations_df.filter(is_valid(bounds))


def stage_observations(
    observations_df: DataFrame,
    bounds: TemperatureBounds = DEFAULT_BOUNDS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return valid rows with business column names, date parts and a temperature category. Supports streaming.

    The category is based on the unrounded temperature, so 10.004 is mild although it is output as 10.00. ``data_date``
    is the collection date, which may differ from the measurement date. ``station_id`` is optional for single-location
    sources; ``keys`` lists additional columns to pass through.
    """
    id_columns = [
        column for column in ("id", "station_id") if column in observations_df.columns
    ]
    measured_at = col("observation_date").cast("timestamp_ntz")
    collected_on = col("fetch_date").cast("date")
    return filter_valid_readings(observations_df, bounds).select(
        *dict.fromkeys([*id_columns, *keys]),
        measured_at.alias("observation_timestamp"),
        col("temperature").cast(READING_TYPE).alias("temperature_celsius"),
        trim("condition").alias("weather_condition"),
        collected_on.alias("data_date"),
        col("created_at").cast("timestamp_ntz").alias("record_created_at"),
        hour(measured_at).cast("long").alias("observation_hour"),
        day_of_week(collected_on).alias("day_of_week"),
        temperature_category(col("temperature")).alias("temperature_category"),
    )


def build_staging_sql(
    source: str, bounds: TemperatureBounds = DEFAULT_BOUNDS, keys: Sequence[str] = ()
) -> str:
    """Build the Spark SQL equivalent of :func:`stage_observations` over ``source``, for use in a catalog view."""
    lowest_label, *middle_labels, highest_label = READING_CATEGORIES.labels
    first_edge, *edges = READING_CATEGORIES.edges
    when_clauses = " ".join(
        f"WHEN temperature <= {edge} THEN '{label}'"
        for edge, label in zip(edges, middle_labels, strict=True)
    )
    return f"""
        SELECT {", ".join(["id", *keys])}, observation_date AS observation_timestamp,
               CAST(temperature AS {READING_TYPE}) AS temperature_celsius, trim(condition) AS weather_condition,
               fetch_date AS data_date, created_at AS record_created_at,
               CAST(hour(observation_date) AS BIGINT) AS observation_hour,
               CAST(dayofweek(fetch_date) - 1 AS BIGINT) AS day_of_week,
               CASE WHEN temperature < {first_edge} THEN '{lowest_label}' {when_clauses} ELSE '{highest_label}' END AS temperature_category
        FROM {source}
        WHERE temperature BETWEEN {bounds.min_temp} AND {bounds.max_temp}
          AND {" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)}"""


def get_rejected_observations(
    observations_df: DataFrame, bounds: TemperatureBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return exactly the raw rows that staging rejects, with all failed checks in a comma-separated ``reasons``."""
    rejection_rules = {
        **{f"null_{column}": col(column).isNull() for column in REQUIRED_COLUMNS},
        "below_min": col("temperature") < decimal_literal(bounds.min_temp),
        "above_max": col("temperature") > decimal_literal(bounds.max_temp),
    }
    reasons = concat_ws(
        ",", *[when(predicate, reason) for reason, predicate in rejection_rules.items()]
    )
    return observations_df.filter(~is_valid(bounds)).withColumn("reasons", reasons)
