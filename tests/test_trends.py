from datetime import date

import pytest

from skyledger.operators.daily import summarize_daily
from skyledger.operators.days import get_usable_days
from skyledger.operators.staging import stage_observations
from skyledger.operators.trends import (
    compute_calendar_changes,
    compute_trends,
    compute_trend_history,
)
from tests.tables import create_dataframe, make_constant_day, values

TREND_COLUMNS = (
    "rolling_avg_7day",
    "temp_change_daily",
    "temp_change_weekly",
    "daily_trend",
    "trend_vs_recent_average",
)


@pytest.fixture(scope="module")
def observations(spark):
    daily_means = {
        1: "10",
        2: "13",
        3: "16.01",
        5: "13.01",
        6: "10",
        7: "10",
        8: "10",
        9: "20",
        10: "5",
    }
    rows = [
        row
        for day, mean in daily_means.items()
        for row in make_constant_day(date(2024, 1, day), mean, 12)
    ]
    return create_dataframe(spark, rows + make_constant_day("2024-01-04", 40, 11))


def test_windows_count_only_usable_days_and_thresholds_are_exclusive(observations):
    assert values(
        compute_trend_history(summarize_daily(stage_observations(observations))),
        *TREND_COLUMNS
    ) == [
        (None, None, None, "stable", "normal"),
        (None, "3.00", None, "stable", "normal"),
        (None, "3.01", None, "warming", "normal"),
        (None, "-3.00", None, "stable", "normal"),
        (None, "-3.01", None, "cooling", "normal"),
        (None, "0.00", None, "stable", "normal"),
        ("11.72", "0.00", None, "stable", "normal"),
        ("13.15", "10.00", "10.00", "warming", "above_average"),
        ("12.00", "-15.00", "-8.00", "cooling", "below_average"),
    ]


def test_retention_cutoff_is_inclusive_and_applied_after_windowing(observations):
    trends = compute_trends(
        summarize_daily(stage_observations(observations)), date(2024, 4, 9)
    )
    assert values(trends, "data_date", *TREND_COLUMNS) == [
        ("2024-01-10", "12.00", "-15.00", "-8.00", "cooling", "below_average")
    ]


def test_calendar_changes_are_null_when_comparison_date_is_missing(observations):
    changes = values(
        compute_calendar_changes(get_usable_days(observations)),
        "data_date",
        "change_day",
        "change_week",
    )
    assert changes[3] == ("2024-01-05", None, None)
    assert changes[7] == ("2024-01-09", "10.00", "7.00")


def test_year_over_year_change_is_null_for_leap_day(spark):
    daily_means = {
        "2023-02-28": 1,
        "2023-03-01": 2,
        "2024-02-28": 4,
        "2024-02-29": 8,
        "2024-03-01": 16,
    }
    rows = [
        row for day, mean in daily_means.items() for row in make_constant_day(day, mean)
    ]
    changes = compute_calendar_changes(get_usable_days(create_dataframe(spark, rows)))
    assert values(changes, "change_year") == [None, None, "3.00", None, "14.00"]
