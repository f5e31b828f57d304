from datetime import date

from skyledger.operators import reports
from skyledger.operators.checks import freshness
from skyledger.operators.daily import summarize_daily
from skyledger.operators.notices import build_success_notice
from skyledger.operators.staging import stage_observations
from skyledger.operators.trends import compute_trends
from tests.tables import create_dataframe, make_reading, make_constant_day, values

RUN_DATE = date(2024, 4, 9)


def build_marts(spark, rows):
    daily_df = summarize_daily(stage_observations(create_dataframe(spark, rows)))
    return daily_df, compute_trends(daily_df, RUN_DATE)


def test_summary_uses_earlier_trend_when_latest_day_is_incomplete(spark):
    rows = make_constant_day("2024-04-06", 1) + make_constant_day("2024-04-07", 5)
    rows += [
        make_reading("2024-04-08 01:00", "-3.5"),
        make_reading("2024-04-08 02:00", 10),
    ]
    summary_df = reports.summarize_business(*build_marts(spark, rows))
    columns = (
        "summary_date",
        "temperature_range",
        "data_quality",
        "trend_date",
        "trend",
        "temp_change",
    )
    assert values(summary_df, *columns) == [
        (
            "2024-04-08",
            "-3.50°C to 10.00°C",
            "incomplete",
            "2024-04-07",
            "warming",
            "4.00",
        )
    ]


def test_trend_defaults_to_unknown_without_trend_row(spark):
    summary_df = reports.summarize_business(
        *build_marts(spark, [make_reading("2024-04-08", "-0.004")])
    )
    assert values(
        summary_df, "temperature_range", "trend", "temp_change", "rolling_avg"
    ) == [("0.00°C to 0.00°C", "unknown", "0.00", None)]


def test_zero_rolling_average_is_null_in_summary(spark):
    daily_df, trends_df = build_marts(
        spark,
        [
            row
            for day in range(1, 9)
            for row in make_constant_day(date(2024, 4, day), 0)
        ],
    )
    assert values(reports.get_latest_trend(trends_df), "rolling_avg_7day") == ["0.00"]
    assert values(
        reports.summarize_business(daily_df, trends_df), "trend", "rolling_avg"
    ) == [("stable", None)]


def test_run_without_daily_rows_still_produces_report_and_notice(spark):
    rows = [make_reading("2024-04-08", None)]
    summary_df = reports.summarize_business(*build_marts(spark, rows))
    report_df = reports.build_run_report(
        summary_df, freshness(create_dataframe(spark, rows), RUN_DATE)
    )
    assert [tuple(row) for row in report_df.collect()] == [("unknown", *[None] * 8, 1)]
    assert "Mean: N/A" in build_success_notice(report_df, RUN_DATE).first().body


def test_dashboards_include_start_date_and_sort_by_date(spark):
    days = ("2024-04-01", "2023-04-08", "2023-04-09", "2024-03-09", "2024-03-10")
    daily_df, trends_df = build_marts(
        spark,
        [
            row
            for i, day in enumerate(days)
            for row in make_constant_day(day, f"0.0{i}")
        ],
    )
    assert [
        str(row.data_date)
        for row in reports.recent_trends(trends_df, RUN_DATE).collect()
    ] == ["2024-03-10", days[0]]
    assert values(
        reports.assessment_distribution(daily_df, RUN_DATE), "day_count", "avg_temp"
    ) == [(4, 0.0225)]
