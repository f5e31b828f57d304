"""Verify that readings matching no delivery are shuffled at most once, even when broadcast joins are unavailable."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.models import delays
from skyledger.operators import logistics
from skyledger.sources.scratch import materialize
from tests.shuffles import measure_shuffle_rows
from tests.tables import create_dataframe, make_reading, values

READING_COUNT = 2000


@pytest.fixture
def readings(spark, limit_broadcasts):
    limit_broadcasts("-1")
    return create_dataframe(
        spark,
        [
            make_reading(datetime(2024, 1, 1) + timedelta(hours=hour), hour % 24)
            for hour in range(READING_COUNT)
        ],
    )


@pytest.fixture
def deliveries(spark):
    timestamps = {
        "departed_at": "2024-01-05 22:30",
        "promised_at": "2024-01-06 01:00",
        "arrived_at": "2024-01-06 02:00",
    }
    return create_dataframe(
        spark, [{"delivery_id": 1, "station_id": 1, **timestamps}], "deliveries"
    )


def test_delay_model_shuffles_readings_once(spark, deliveries, readings, monkeypatch):
    shuffle_row_counts = []

    def measure_and_materialize(df):
        shuffle_row_counts.extend(measure_shuffle_rows(df))
        return materialize(df)

    monkeypatch.setattr(delays, "materialize", measure_and_materialize)
    predictions = delays.forecast_delays(
        deliveries,
        readings,
        create_dataframe(spark, [], "condition_terms"),
        date(2024, 1, 1),
    )
    assert values(predictions, "is_late", "late_probability") == [(True, 0.5)]
    assert 0 < sum(shuffle_row_counts) < 1.1 * READING_COUNT


def test_weather_at_departure_shuffles_readings_once(deliveries, readings):
    weather = logistics.weather_at_departure(deliveries, readings)
    assert values(weather, "observed_at", "temperature") == [
        ("2024-01-05 22:00:00", "22.000")
    ]
    assert 0 < sum(measure_shuffle_rows(weather)) < 1.1 * READING_COUNT


def test_trip_exposure_across_midnight_shuffles_readings_once(deliveries, readings):
    exposure = logistics.trip_exposure(deliveries, readings)
    assert values(exposure, "reading_count", "max_temperature", "avg_temperature") == [
        (4, "23.00", "6.50")
    ]
    assert 0 < sum(measure_shuffle_rows(exposure)) < 1.1 * READING_COUNT


def test_prunes_readings_before_shuffle_when_departures_exceed_broadcast_threshold(
    deliveries, readings, limit_broadcasts
):
    limit_broadcasts("1")
    weather = logistics.weather_at_departure(deliveries, readings)
    assert values(weather, "observed_at", "temperature") == [
        ("2024-01-05 22:00:00", "22.000")
    ]
    assert 0 < sum(measure_shuffle_rows(weather)) < 0.1 * READING_COUNT


def test_prunes_readings_before_shuffle_when_trips_exceed_broadcast_threshold(
    spark, deliveries, readings, limit_broadcasts
):
    limit_broadcasts("1")
    full_day_trip = {
        "delivery_id": 2,
        "station_id": 1,
        "departed_at": "2024-01-09 23:00",
        "arrived_at": "2024-01-11 00:00",
    }
    exposure = logistics.trip_exposure(
        deliveries.union(create_dataframe(spark, [full_day_trip], "deliveries")),
        readings,
    )
    assert values(exposure, "reading_count", "avg_temperature") == [
        (4, "6.50"),
        (26, "11.50"),
    ]
    assert 0 < sum(measure_shuffle_rows(exposure)) < 0.1 * READING_COUNT
