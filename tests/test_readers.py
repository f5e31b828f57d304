"""Checks and dashboards read the stored marts without rebuilding them, and check failures propagate to the caller."""

from datetime import date
from pathlib import Path

import pytest

from skyledger.operators.checks import DataCheckFailed, DataCheckWarning
from skyledger.plans.marts import Marts
from skyledger.queries import reports
from skyledger.queries.catalog import discover_queries
from skyledger.queries.checks import check_freshness, check_report
from skyledger.settings import BY_STATION, POOLED, TemperatureBounds
from tests.tables import create_dataframe, make_constant_day, values, write_tables

RUN_DATE = date(2024, 4, 9)
READERS = [
    "check_report",
    *(name for name, query in discover_queries().items() if query.area == "reports"),
]


def test_readers_do_not_rebuild_marts_built_with_different_bounds(
    spark, tmp_path, output_dir
):
    rows = make_constant_day("2024-04-07", 4) + make_constant_day("2024-04-08", 46)
    input_dir = write_tables(tmp_path, observations=rows)
    all_marts = [Marts(spark, output_dir, keys) for keys in (POOLED, BY_STATION)]
    for marts in all_marts:
        marts.rebuild(
            create_dataframe(spark, rows), date(2024, 5, 1), TemperatureBounds(-10, 35)
        )
    results = {
        name: discover_queries()[name].run(spark, input_dir, output_dir=output_dir)
        for name in READERS
    }
    assert len(results) == 7
    assert values(results.pop("check_report"), "status") == ["pass"] * 6
    assert not any("46" in str(result_df.collect()) for result_df in results.values())
    for table in (
        table for marts in all_marts for table in (marts.daily, marts.trends)
    ):
        assert (table.version, values(table.read(), "avg_temperature")) == (1, ["4.00"])


def test_checks_fail_on_invalid_day_present_only_in_stored_mart(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(tmp_path, observations=make_constant_day("2024-04-08", 4))
    Marts(spark, output_dir).build_daily(
        create_dataframe(spark, make_constant_day("2024-04-08", 46)), RUN_DATE
    )
    with pytest.warns(DataCheckWarning, match="temperature_range"):
        non_strict_report_df = check_report(spark, input_dir, output_dir=output_dir)
    with pytest.raises(DataCheckFailed) as exc_info:
        check_report(spark, input_dir, output_dir=output_dir, strict=True)
    for report_df in (non_strict_report_df, exc_info.value.report):
        assert sorted(values(report_df, "failures")) == [0, 0, 0, 0, 0, 1]


def test_missing_data_raises_by_default_with_report_attached(spark, tmp_path):
    with pytest.raises(DataCheckFailed) as exc_info:
        check_freshness(spark, write_tables(tmp_path))
    assert values(exc_info.value.report, "record_count", "status") == [(0, "fail")]


def test_dashboards_prune_month_partitions_and_do_not_read_source(spark, output_dir):
    days = ("2023-03-31", "2023-04-09", "2024-01-15", "2024-03-10", "2024-04-08")
    Marts(spark, output_dir, BY_STATION).rebuild(
        create_dataframe(spark, sum((make_constant_day(day, 1) for day in days), [])),
        RUN_DATE,
    )
    for dashboard, expected_days in (
        (reports.bi_weekly_trend, days[3:]),
        (reports.bi_assessment_distribution, days[1:]),
    ):
        files = dashboard(spark, "nowhere", output_dir=output_dir).inputFiles()
        assert {Path(file).parent.name for file in files} == {
            f"part={day[:7]}-01" for day in expected_days
        }
