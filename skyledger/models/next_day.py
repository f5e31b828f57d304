"""Next-day forecasts of mean temperature and frost probability from a station's daily history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    lit,
    sqrt,
    try_divide,
)

from skyledger.functions.clock import month_start
from skyledger.functions.labels import is_freezing
from skyledger.models.fitting import clamp, fit_predict_probability
from skyledger.models.ridge import predict_ridge, fit_ridge, compute_gram_matrices
from skyledger.operators.days import (
    calendar_window,
    calendar_median,
    value_at_day_offset,
)
from skyledger.settings import DEFAULT_BOUNDS
from skyledger.sources.scratch import materialize

# Weather rarely moves a daily mean further than this from its recent level; a faulty sensor or wrong unit often does.
WEATHER_SWING = 8

# Daily lows are clamped to this distance from zero; more extreme values add no information about next-day frost.
FROST_RELEVANCE = 12


def _build_examples(
    days: DataFrame, columns: dict[str, Column], label: str
) -> DataFrame:
    """Build one example per station-day that has a non-null label for the next day, the ``target_date``."""
    examples = days.select(
        "station_id",
        date_add("data_date", 1).alias("target_date"),
        *[value.alias(name) for name, value in columns.items()],
    )
    return materialize(examples.filter(col(label).isNotNull()))


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return examples.filter(col("target_date") < cutoff), examples.filter(
        col("target_date") >= cutoff
    )


def build_mean_examples(days: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return examples labelled with the next-day ``change`` in a station's mean, along with the feature names.

    Today's deviation from the trailing 7-day median is split at ``WEATHER_SWING``, so a model can learn that
    weather changes persist while faults are transient.
    """
    daily_mean = col("avg_temperature").cast("double")
    deviation = daily_mean - calendar_median(daily_mean, -6, 0)

    def clamp_swing(difference: Column) -> Column:
        return clamp(difference, -WEATHER_SWING, WEATHER_SWING)

    features = {
        "since_yesterday": clamp_swing(
            coalesce(daily_mean - value_at_day_offset(daily_mean, -1), lit(0.0))
        ),
        "from_week": clamp_swing(deviation),
        "beyond_weather": deviation - clamp_swing(deviation),
        "from_month": clamp_swing(
            daily_mean - avg(daily_mean).over(calendar_window(-27, 0))
        ),
    }
    outcomes = {
        "previous_avg": col("avg_temperature"),
        "actual_avg": value_at_day_offset("avg_temperature", 1),
        "change": value_at_day_offset(daily_mean, 1) - daily_mean,
    }
    return _build_examples(days, {**outcomes, **features}, "actual_avg"), list(features)


def _predicted_mean(coefs: Column, features: list[str]) -> Column:
    return clamp(
        col("previous_avg") + predict_ridge(coefs, features),
        DEFAULT_BOUNDS.min_temp,
        DEFAULT_BOUNDS.max_temp,
    )


def forecast_means(days: DataFrame, cutoff: date) -> DataFrame:
    """Fit a ridge regression on day-over-day changes before ``cutoff`` and predict daily means from then on."""
    examples, features = build_mean_examples(days)
    train_df, test_df = _train_test_split(examples, cutoff)
    monthly_grams = compute_gram_matrices(
        train_df, month_start(col("target_date")), features, "change"
    )
    prediction = _predicted_mean(
        lit(fit_ridge([*monthly_grams.values()], len(features))), features
    )
    return test_df.select(
        "station_id",
        "target_date",
        "previous_avg",
        "actual_avg",
        prediction.alias("predicted_avg"),
    )


def backtest_means(days: DataFrame) -> DataFrame:
    """Backtest :func:`forecast_means` on each month, using that month's first day as the cutoff.

    ``skill`` is the relative reduction in squared error over a persistence baseline (tomorrow equals today). All
    models are fitted from one aggregation. There is only one per month, so they are small enough to broadcast.
    """
    examples, features = build_mean_examples(days)
    month = month_start(col("target_date"))
    change = col("change")
    error = col("error")
    models, prior_grams = [], []
    for first_day, gram in compute_gram_matrices(
        examples, month, features, "change"
    ).items():
        models.append(
            (
                first_day,
                round(sum(g[0, 0] for g in prior_grams)),
                fit_ridge(prior_grams, len(features)),
            )
        )
        prior_grams = [sum(prior_grams, gram)]
    models_df = days.sparkSession.createDataFrame(
        models, "month_start date, training_days bigint, fit array<double>"
    )
    return (
        examples.withColumn("month_start", month)
        .join(broadcast(models_df), "month_start")
        .withColumn("error", _predicted_mean(col("fit"), features) - col("actual_avg"))
        .groupBy("month_start", "training_days")
        .agg(
            count("*").alias("forecast_days"),
            avg(error).alias("bias"),
            sqrt(avg(error**2)).alias("rmse"),
            sqrt(avg(change**2)).alias("persistence_rmse"),
            (1 - try_divide(F.sum(error**2), F.sum(change**2))).alias("skill"),
        )
    )


def forecast_frost(days: DataFrame, cutoff: date) -> DataFrame:
    """Train a next-day frost classifier on days before ``cutoff`` and predict frost probabilities from then on."""
    has_frost = is_freezing(col("lowest_reading"))
    daily_low = clamp(
        col("lowest_reading").cast("double"), -FROST_RELEVANCE, FROST_RELEVANCE
    )
    features = {
        "low": daily_low,
        "mean": clamp(
            col("avg_temperature").cast("double"), -FROST_RELEVANCE, 2 * FROST_RELEVANCE
        ),
        "week_low": calendar_median(daily_low, -6, 0),
        "month_low": avg(daily_low).over(calendar_window(-27, 0)),
    }
    outcomes = {
        "previous_frost": has_frost,
        "actual_frost": value_at_day_offset(has_frost, 1),
    }
    train_df, test_df = _train_test_split(
        _build_examples(days, {**outcomes, **features}, "actual_frost"), cutoff
    )
    return fit_predict_probability(
        train_df, test_df, [*features, "previous_frost"], "actual_frost"
    ).select(
        "station_id", "target_date", *outcomes, col("chance").alias("frost_probability")
    )
