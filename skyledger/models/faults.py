"""Unsupervised anomaly scoring of station-days, to detect faults that pass the fixed limits.

Several symptom metrics are computed for each day, and their baselines are estimated from the same data: the station
median gives the expected value, and network-wide quantiles give the normal spread above it. Both are robust to the
faults being detected. A day's score is the Euclidean norm of its positive residuals, each scaled by that spread.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    percentile,
    percentile_approx,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions.bits import bitset_agg
from skyledger.functions.clock import epoch_hour
from skyledger.functions.exact import to_hundredths, mean_from_sum
from skyledger.functions.slots import by_slot
from skyledger.operators.days import DAY_KEY, calendar_median
from skyledger.operators.hours import HOURS_PER_DAY
from skyledger.operators.neighbour_medians import compare_with_neighbours
from skyledger.operators.neighbourhoods import Neighbourhoods
from skyledger.operators.staging import is_valid
from skyledger.settings import MIN_USABLE_HOURS
from skyledger.sources.scratch import materialize

# Minimum spread per symptom, so that a symptom that is almost always zero doesn't flag negligible deviations.
SYMPTOMS = {
    "off_own_level": 1.0,
    "off_neighbours": 0.5,
    "sudden_jump": 1.0,
    "wide_range": 1.0,
    "flat_line": 0.04,
    "rejected_rows": 0.04,
    "missing_hours": 2.0,
}

# Shrinkage strength: with this many days of data, a station's median has the same weight as the network median.
TRUST_DAYS = 5

# The quantile of a normal distribution that lies one standard deviation above its median.
_ONE_SIGMA_QUANTILE = 0.8413


def _hourly_step(slot: Column) -> Column:
    """Return the absolute change in hourly mean from one hour earlier, falling back to two hours earlier, then null.

    A collection spans two calendar days, so slots wrap around and ``times`` is used to verify the actual lag.
    """

    def abs_diff_at_lag(lag: int) -> Column:
        lagged_slot = pmod(slot - lag, lit(HOURS_PER_DAY))
        has_expected_lag = get("times", slot) - get("times", lagged_slot) == lag
        return when(
            has_expected_lag, F.abs(get("means", slot) - get("means", lagged_slot))
        )

    return coalesce(abs_diff_at_lag(1), abs_diff_at_lag(2))


def _measure_station_symptoms(observations: DataFrame) -> DataFrame:
    """Compute the symptoms that need only a station-day's own rows, using a single aggregation into hourly arrays."""
    reading_columns = {
        "value": to_hundredths(col("temperature")),
        "hour": epoch_hour(col("observation_date")),
    }
    days = (
        observations.filter(col("fetch_date").isNotNull())
        .withColumns(
            {name: when(is_valid(), value) for name, value in reading_columns.items()}
        )
        .withColumn("slot", pmod("hour", lit(HOURS_PER_DAY)))
        .groupBy("station_id", col("fetch_date").alias("data_date"))
        .agg(
            mean_from_sum(F.sum("value"), count("value")).alias("avg_temperature"),
            (1 - count("value") / count("*")).alias("rejected_rows"),
            coalesce(bit_count(bitset_agg(col("slot"))), lit(0)).alias("hours"),
            by_slot("avg(value)", "slot", HOURS_PER_DAY).alias("means"),
            by_slot("max(hour)", "slot", HOURS_PER_DAY).alias("times"),
        )
    )
    return days.withColumn(
        "steps", transform("means", lambda _, slot: _hourly_step(slot))
    ).select(
        *DAY_KEY,
        "avg_temperature",
        "hours",
        (array_max("steps") / 100).alias("sudden_jump"),
        ((array_max("means") - array_min("means")) / 100).alias("wide_range"),
        (1 - size(array_remove("steps", 0.0)) / HOURS_PER_DAY).alias("flat_line"),
        "rejected_rows",
        (float(HOURS_PER_DAY) - col("hours")).alias("missing_hours"),
    )


def measure_symptoms(
    observations: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute each of ``SYMPTOMS`` per station and collection date, with null where there is insufficient data."""
    days = materialize(_measure_station_symptoms(observations))
    usable_df = days.filter(col("hours") >= MIN_USABLE_HOURS)
    deviations = compare_with_neighbours(usable_df, neighbourhoods).select(
        *DAY_KEY, col("deviation").cast("double")
    )
    daily_mean = col("avg_temperature").cast("double")
    median_deviation = percentile("deviation", 0.5).over(
        Window.partitionBy("station_id")
    )
    return (
        days.join(deviations, DAY_KEY, "left")
        .withColumns(
            {
                "off_own_level": F.abs(daily_mean - calendar_median(daily_mean, -3, 3)),
                "off_neighbours": F.abs(col("deviation") - median_deviation),
            }
        )
        .select(*DAY_KEY, "avg_temperature", *SYMPTOMS)
    )


def _network_quantile(days: DataFrame, probability: float) -> dict[str, float]:
    quantiles = [
        coalesce(percentile_approx(name, probability, 1000), lit(0.0)).alias(name)
        for name in SYMPTOMS
    ]
    return days.agg(*quantiles).first().asDict()


def score_days(symptoms: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return each day's scaled excess per symptom, along with ``fault_score``, ``main_symptom`` and ``is_suspect``."""
    symptoms = materialize(symptoms)
    network_medians = _network_quantile(symptoms, 0.5)
    window = Window.partitionBy("station_id")

    def subtract_baseline(name: str) -> Column:
        n = count(name).over(window)
        baseline = (
            n * percentile(name, 0.5).over(window) + TRUST_DAYS * network_medians[name]
        ) / (n + TRUST_DAYS)
        return col(name) - baseline

    residuals = materialize(
        symptoms.withColumns({name: subtract_baseline(name) for name in SYMPTOMS})
    )
    spread = _network_quantile(residuals, _ONE_SIGMA_QUANTILE)
    excess = {
        name: greatest(col(name) / max(spread[name], floor), lit(0.0))
        for name, floor in SYMPTOMS.items()
    }
    max_excess = greatest(
        *[
            struct(col(name).alias("excess"), lit(name).alias("name"))
            for name in SYMPTOMS
        ]
    )
    return (
        residuals.withColumns(excess)
        .withColumn("fault_score", sqrt(sum(col(name) ** 2 for name in SYMPTOMS)))
        .select(
            *DAY_KEY,
            "avg_temperature",
            "fault_score",
            (col("fault_score") > threshold).alias("is_suspect"),
            when(col("fault_score") > 0, max_excess["name"]).alias("main_symptom"),
            *SYMPTOMS,
        )
    )
