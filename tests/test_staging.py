import pytest

from skyledger.operators.staging import get_rejected_observations, stage_observations
from skyledger.settings import TemperatureBounds
from tests.tables import create_dataframe, make_reading, values


def test_categories_use_unrounded_temperature(spark):
    expected = {
        "-40.000": ("-40.00", "freezing"),
        "-0.005": ("-0.01", "freezing"),
        "-0.004": ("0.00", "freezing"),
        "0": ("0.00", "cold"),
        "10": ("10.00", "cold"),
        "10.004": ("10.00", "mild"),
        "20": ("20.00", "mild"),
        "20.001": ("20.00", "warm"),
        "30": ("30.00", "warm"),
        "30.004": ("30.00", "hot"),
        "50.000": ("50.00", "hot"),
    }
    rows = [make_reading("2024-01-01", raw) for raw in ("-40.001", *expected, "50.001")]
    staged_df = stage_observations(create_dataframe(spark, rows))
    assert values(staged_df, "temperature_celsius", "temperature_category") == list(
        expected.values()
    )


def test_trims_only_leading_and_trailing_spaces(spark):
    rows = [
        make_reading("2024-01-01", 1, condition=text)
        for text in ("  Light  rain ", "\tFog ", "  ", None)
    ]
    assert values(
        stage_observations(create_dataframe(spark, rows)), "weather_condition"
    ) == ["Light  rain", "\tFog", "", None]


def test_hour_uses_observation_time_and_weekday_uses_fetch_date(spark):
    rows = [
        make_reading("2024-03-10 02:30", 1, fetch_date=day)
        for day in ("2024-03-09", "2024-03-10", "2024-03-11")
    ]
    staged_df = stage_observations(create_dataframe(spark, rows))
    assert values(staged_df, "observation_hour", "day_of_week") == [
        (2, 6),
        (2, 0),
        (2, 1),
    ]


def test_every_row_is_staged_or_rejected_with_reasons(spark):
    valid_rows = [
        make_reading("2024-01-01", 1, id=None, condition=None, created_at=None)
    ] * 2
    invalid_rows = [
        make_reading("2024-01-01", None, observation_date=None, fetch_date=None),
        make_reading("2024-01-01", "-9999", fetch_date=None),
        make_reading("2024-01-01", "6553.5"),
    ]
    source_df = create_dataframe(spark, valid_rows + invalid_rows)
    assert stage_observations(source_df).count() == 2
    assert values(get_rejected_observations(source_df), "reasons") == [
        "null_temperature,null_observation_date,null_fetch_date",
        "null_fetch_date,below_min",
        "above_max",
    ]


def test_bounds_can_be_fractional_and_must_be_in_order(spark):
    rows = [
        make_reading("2024-01-01", value)
        for value in ("-0.101", "-0.1", "0.3", "0.301")
    ]
    staged_df = stage_observations(
        create_dataframe(spark, rows), TemperatureBounds(-0.1, 0.3)
    )
    assert values(staged_df, "temperature_celsius") == ["-0.10", "0.30"]
    with pytest.raises(ValueError):
        TemperatureBounds(5, 4)


def test_station_id_is_optional_for_single_location(spark):
    staged_df = stage_observations(
        create_dataframe(spark, [make_reading("2024-01-01", 1)]).drop("station_id")
    )
    assert staged_df.columns[:2] == ["id", "observation_timestamp"]
