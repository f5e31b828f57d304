"""Prediction of late-delivery probability from features available at departure."""

import math
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    hour,
    lit,
    log1p,
    sin,
    try_divide,
    when,
)

from skyledger.functions.clock import HOUR, to_micros, timestamp_lit
from skyledger.functions.labels import is_freezing, is_hot
from skyledger.models.fitting import clamp, fit_predict_probability
from skyledger.operators.conditions import normalize_condition
from skyledger.operators.joins import skew_safe_left_join
from skyledger.operators.logistics import weather_at_departure
from skyledger.sources.scratch import materialize

# Cap on the average speed needed to arrive by the promised time.
TOP_SPEED_KMH = 150


def _build_features() -> dict[str, Column]:
    temperature = col("temperature")
    distance = col("distance_km").cast("double")
    allowed_hours = (
        to_micros(col("promised_at")) - to_micros(col("departed_at"))
    ) / HOUR
    hour_angle = hour("departed_at") * (math.tau / 24)
    numeric_features = {
        "severity": col("severity"),
        "freezing": is_freezing(temperature),
        "hot": is_hot(temperature),
        "log_distance": log1p(greatest(distance, lit(0.0))),
        "unknown_distance": distance.isNull(),
        "needed_speed": clamp(try_divide(distance, allowed_hours), 0, TOP_SPEED_KMH),
        "already_overdue": allowed_hours < 0,
        "time_cos": cos(hour_angle),
        "time_sin": sin(hour_angle),
    }
    return {
        **{
            name: coalesce(value.cast("double"), lit(0.0))
            for name, value in numeric_features.items()
        },
        **{
            name: coalesce(name, lit("unknown"))
            for name in ("term", "condition_family")
        },
    }


def forecast_delays(
    deliveries: DataFrame, readings: DataFrame, terms: DataFrame, cutoff: date
) -> DataFrame:
    """Train on trips that arrived before ``cutoff`` and score completed trips that departed on or after it.

    A trip is scored even if its station, distance or weather is unknown.
    """
    trips = deliveries.filter(
        col("promised_at").isNotNull() & (col("arrived_at") >= col("departed_at"))
    )
    features = _build_features()
    weather = weather_at_departure(trips, readings).withColumn(
        "term", normalize_condition(col("weather_condition"))
    )
    examples = materialize(
        trips.join(skew_safe_left_join(weather, terms, "term"), "delivery_id")
        .withColumn("term", when(col("severity").isNotNull(), col("term")))
        .withColumns(features)
        .select("delivery_id", "departed_at", "arrived_at", "is_late", *features)
    )
    cutoff_ts = timestamp_lit(datetime.combine(cutoff, time.min))
    train_df = examples.filter(col("arrived_at") < cutoff_ts)
    test_df = examples.filter(col("departed_at") >= cutoff_ts)
    return fit_predict_probability(train_df, test_df, list(features), "is_late").select(
        "delivery_id", "is_late", col("chance").alias("late_probability")
    )
