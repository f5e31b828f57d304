from datetime import datetime, timedelta

from skyledger.operators import intraday, sensors
from tests.shuffles import measure_shuffle_rows
from tests.tables import create_dataframe, make_reading, values


def make_hourly_readings(spark, start: str, temperatures: list):
    """Create a DataFrame with one reading per hour, skipping hours whose temperature is ``None``."""
    timestamps = (
        datetime.fromisoformat(start) + timedelta(hours=offset)
        for offset in range(len(temperatures))
    )
    return create_dataframe(
        spark,
        [
            make_reading(ts, value)
            for ts, value in zip(timestamps, temperatures)
            if value is not None
        ],
    )


def test_gap_must_exceed_ninety_minutes(spark):
    rows = [
        make_reading(f"2024-01-01 {time}", 1)
        for time in ("07:10", "08:40", "11:05", "12:35:00.000001")
    ]
    assert values(
        sensors.find_gaps(create_dataframe(spark, rows)), "gap_seconds", "missing_hours"
    ) == [(8700, 2), (5400, 0)]


def test_spikes_are_detected_across_day_boundary(spark):
    spikes_df = sensors.find_spikes(
        make_hourly_readings(
            spark,
            "2024-01-01 21:00",
            [0, None, 9, -9, None, 0, 8, 0, 30, None, None, 0],
        )
    )
    assert values(spikes_df, "observation_date", "direction") == [
        ("2024-01-01 23:00:00", "up"),
        ("2024-01-02 00:00:00", "down"),
    ]


def test_stuck_runs_are_merged_across_multiple_days(spark):
    runs_df = sensors.find_stuck_runs(
        make_hourly_readings(spark, "2024-01-01 21:00", [1, *[4] * 52, 1])
    )
    assert values(runs_df, "run_start", "run_end", "point_count") == [
        ("2024-01-01 22:00:00", "2024-01-04 01:00:00", 52)
    ]


def test_stuck_runs_are_not_merged_across_short_interruptions(spark):
    runs_df = sensors.find_stuck_runs(
        make_hourly_readings(
            spark, "2024-01-01 00:00", [*[4] * 6, 5, *[4] * 7, *[None] * 3, *[4] * 5]
        )
    )
    assert values(runs_df, "point_count") == [6, 7]


def test_rolling_window_excludes_reading_exactly_24_hours_old(spark):
    rows = [
        make_reading("2024-01-01 12:00", -30),
        make_reading("2024-01-02 11:59:59.999999", 11),
    ]
    rows += [make_reading("2024-01-02 12:00", 12)]
    rolling_df = intraday.compute_rolling_24h_stats(
        create_dataframe(spark, [*rows, rows[-1]])
    )
    assert values(rolling_df, "reading_count", "min_temperature", "range_exceeded") == [
        (1, "-30.00", False),
        (2, "-30.00", True),
        (3, "11.00", False),
    ]


def test_rolling_window_is_complete_across_dates_with_low_shuffle_overhead(spark):
    temperatures = [hour * 7 % 41 for hour in range(32 * 24)]
    rolling_df = intraday.compute_rolling_24h_stats(
        make_hourly_readings(spark, "1969-12-15 00:00", temperatures)
    )
    expected_windows = [
        temperatures[max(0, hour - 23) : hour + 1] for hour in range(len(temperatures))
    ]
    assert values(
        rolling_df, "reading_count", "min_temperature", "max_temperature"
    ) == [
        (len(window), f"{min(window)}.00", f"{max(window)}.00")
        for window in expected_windows
    ]
    assert max(measure_shuffle_rows(rolling_df)) < 1.2 * len(temperatures)


def test_interpolation_fills_only_short_gaps_and_rounds_half_away_from_zero(spark):
    filled_df = intraday.interpolate_hourly_gaps(
        make_hourly_readings(
            spark, "2024-03-10 01:00", ["-0.01", None, "0", *[None] * 6, "7"]
        )
    )
    assert values(filled_df, "hour_start", "temperature", "origin") == [
        ("2024-03-10 01:00:00", "-0.01", "observed"),
        ("2024-03-10 02:00:00", "-0.01", "interpolated"),
        ("2024-03-10 03:00:00", "0.00", "observed"),
        ("2024-03-10 10:00:00", "7.00", "observed"),
    ]


def test_gaps_are_interpolated_across_midnight_but_not_across_missing_day(spark):
    df = create_dataframe(
        spark,
        [
            make_reading("1969-12-31 22:30", 0),
            make_reading("1970-01-01 01:00", 3),
            make_reading("1970-01-03", 9),
        ],
    )
    assert values(intraday.interpolate_hourly_gaps(df), "temperature") == [
        "0.00",
        "1.00",
        "2.00",
        "3.00",
        "9.00",
    ]
    assert values(sensors.find_gaps(df), "missing_hours") == [2, 46]
