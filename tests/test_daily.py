import random
import statistics
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import lit

from skyledger.functions.exact import stddev_from_moments
from skyledger.operators.daily import CATEGORY_COUNTS, summarize_daily
from skyledger.operators.days import aggregate_station_days
from skyledger.operators.staging import stage_observations, filter_valid_readings
from skyledger.settings import BY_STATION
from skyledger.sources.declared import read_source
from tests.tables import (
    assert_same_rows,
    create_dataframe,
    make_reading,
    make_constant_day,
    values,
)


def summarize(spark, rows):
    return summarize_daily(stage_observations(create_dataframe(spark, rows)))


def iso_date_at_offset(offset: int) -> str:
    return (date(2024, 1, 1) + timedelta(offset)).isoformat()


def test_statistics_for_one_and_two_readings(spark):
    rows = [
        make_reading(iso_date_at_offset(0), "7"),
        make_reading(iso_date_at_offset(1), "1.10"),
        make_reading(iso_date_at_offset(1), "2.25"),
    ]
    assert values(
        summarize(spark, rows),
        "avg_temperature",
        "temperature_range",
        "temperature_std_dev",
    ) == [
        ("7.00", "0.00", None),
        ("1.68", "1.15", "0.81"),
    ]


def test_mean_is_rounded_only_once(spark):
    rows = [make_reading(iso_date_at_offset(0), "0.01")] * 5000 + [
        make_reading(iso_date_at_offset(0), "0")
    ] * 5001
    assert values(summarize(spark, rows), "avg_temperature") == ["0.00"]


def test_mean_and_stddev_match_exact_decimal_arithmetic(spark):
    rng = random.Random(3)
    days = [
        [0, 0, 0, 1],
        [0, 0, 0, -3],
        *[rng.choices(range(-9, 9), k=rng.randrange(2, 6)) for _ in range(300)],
    ]
    days = [[Decimal(hundredths) / 100 for hundredths in day] for day in days]
    rows = [
        make_reading(iso_date_at_offset(offset), str(value))
        for offset, day in enumerate(days)
        for value in day
    ]

    def format_rounded(value: Decimal) -> str:
        return str(value.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)

    assert values(summarize(spark, rows), "avg_temperature", "temperature_std_dev") == [
        (format_rounded(statistics.mean(day)), format_rounded(statistics.stdev(day)))
        for day in days
    ]


def test_stddev_does_not_overflow_with_hundreds_of_billions_of_readings(spark):
    half_count = 150_000_000_000
    moments = (
        half_count * (5000 + 4000),
        half_count * (5000**2 + 4000**2),
        2 * half_count,
    )
    assert spark.range(1).select(stddev_from_moments(*map(lit, moments))).first()[
        0
    ] == Decimal("5.00")


def test_predominant_condition_ignores_nulls_and_breaks_ties_alphabetically(spark):
    rows = [
        make_reading(iso_date_at_offset(0), 1, condition=text)
        for text in ("b", "a", "b", " a", None, None, None)
    ]
    rows += [
        make_reading(iso_date_at_offset(1), 1, condition=None),
        make_reading(iso_date_at_offset(2), 1, condition=" "),
    ]
    daily = summarize(spark, rows)
    assert values(daily, "predominant_condition", "condition_changes") == [
        ("a", 2),
        (None, 0),
        ("", 1),
    ]


def test_quality_flag_counts_distinct_hours(spark):
    rows = [
        row
        for offset, hours in enumerate((11, 12, 19, 20))
        for row in make_constant_day(iso_date_at_offset(offset), 1, hours) * 2
    ]
    assert values(summarize(spark, rows), "data_quality_flag") == [
        "incomplete",
        "good",
        "good",
        "complete",
    ]


def test_temperature_assessment_boundaries(spark):
    expected = {
        "4.99": "very_cold",
        "4.995": "cold",
        "15": "cold",
        "15.01": "comfortable",
        "25": "comfortable",
    }
    expected |= {"25.01": "warm", "30": "warm", "30.01": "hot"}
    rows = [
        make_reading(iso_date_at_offset(offset), mean)
        for offset, mean in enumerate(expected)
    ]
    assert values(summarize(spark, rows), "daily_temperature_assessment") == list(
        expected.values()
    )


def test_day_type_identifies_weekends(spark):
    rows = [make_reading(f"2024-01-0{day}", 1) for day in (5, 6, 7, 8)]
    assert values(summarize(spark, rows), "day_type") == [
        "weekday",
        "weekend",
        "weekend",
        "weekday",
    ]


def test_invariants_hold_for_any_partitioning(spark, awkward_dir):
    observations = read_source(spark, awkward_dir, "observations")
    daily = summarize_daily(stage_observations(observations), BY_STATION)
    assert_same_rows(
        summarize_daily(stage_observations(observations.repartition(13)), BY_STATION),
        daily,
    )
    for day in daily.collect():
        assert sum(day[column] for column in CATEGORY_COUNTS) == day.total_observations
        assert day.min_temperature <= day.avg_temperature <= day.max_temperature
        assert 1 <= day.unique_hours_observed <= min(24, day.total_observations)


def test_per_station_pooled_and_lightweight_aggregates_match_for_single_station(
    spark, awkward_dir
):
    station_df = read_source(spark, awkward_dir, "observations").filter(
        "station_id = 1"
    )
    pooled_df = summarize_daily(stage_observations(station_df))
    assert_same_rows(
        summarize_daily(stage_observations(station_df), BY_STATION).drop("station_id"),
        pooled_df,
    )
    common_columns = [
        "data_date",
        "min_temperature",
        "avg_temperature",
        "max_temperature",
    ]
    assert_same_rows(
        aggregate_station_days(filter_valid_readings(station_df)).select(
            common_columns
        ),
        pooled_df.select(common_columns),
    )
