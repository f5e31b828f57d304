from datetime import date

import pytest

from skyledger.operators import checks
from skyledger.operators.daily import summarize_daily
from skyledger.operators.staging import stage_observations
from tests.tables import create_dataframe, make_reading, values

RUN_DATE = date(2024, 4, 9)


def run_checks_on_rows(spark, rows):
    source_df = create_dataframe(spark, rows)
    return checks.run_checks(source_df, summarize_daily(stage_observations(source_df)))


@pytest.mark.parametrize(
    ("rows", "status"), [(0, "fail"), (1, "warn"), (11, "warn"), (12, "pass")]
)
def test_freshness_counts_raw_rows_from_previous_day(spark, rows, status):
    source_df = create_dataframe(
        spark,
        [make_reading("2024-04-08 05:00", None)] * rows
        + [make_reading("2024-04-09", 1)],
    )
    first_observation = "2024-04-08 05:00:00" if rows else None
    report = checks.freshness(source_df, RUN_DATE)
    assert values(report, "record_count", "first_observation", "status") == [
        (rows, first_observation, status)
    ]


def test_enforce_checks_logs_warnings_and_raises_on_failure(spark, caplog):
    assert checks.enforce_checks(
        checks.freshness(
            create_dataframe(spark, [make_reading("2024-04-08", 1)]), RUN_DATE
        )
    )
    assert "record_count=1" in caplog.text
    failed_report = checks.freshness(create_dataframe(spark, []), RUN_DATE)
    with pytest.warns(checks.DataCheckWarning):
        assert not checks.enforce_checks(failed_report, strict=False)
    with pytest.raises(checks.DataCheckFailed, match="2024-04-08"):
        checks.enforce_checks(failed_report)


def test_empty_source_passes_all_six_checks(spark):
    assert (
        values(run_checks_on_rows(spark, []), "failures", "status") == [(0, "pass")] * 6
    )


def test_counts_failures_per_check(spark):
    rows = [make_reading("2024-01-01", 1, id=7)] * 3 + [
        make_reading("2024-01-01", None, id=None)
    ] * 2
    rows += [make_reading("2024-01-02", 46)]
    assert dict(values(run_checks_on_rows(spark, rows), "check_name", "failures")) == {
        "unique_id": 1,
        "not_null_id": 2,
        "not_null_observation_date": 0,
        "not_null_temperature": 2,
        "not_null_fetch_date": 0,
        "temperature_range": 1,
    }


def test_plausibility_bounds_are_inclusive(spark):
    daily = spark.sql(
        """SELECT * FROM VALUES (1, -30, -30, -30), (2, 45, 45, 45), (3, 0, -20, 20), (4, NULL, NULL, NULL),
               (5, -30.01, -31, -30), (6, 45.01, 45, 46), (7, 0, -20, 20.01), (8, 0, 0.01, 0), (9, NULL, 1, 0)
           AS daily(data_date, avg_temperature, min_temperature, max_temperature)"""
    )
    assert values(checks.find_implausible_days(daily), "data_date") == [5, 6, 7, 8, 9]


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    row = make_reading("2024-01-01", 1, id=1, condition=None)
    rows = [
        row,
        row,
        {**row, "id": 2},
        {**row, "id": 2, "condition": ""},
        {**row, "id": 2, "station_id": 2},
    ]
    duplicates_df = checks.describe_duplicate_ids(create_dataframe(spark, rows))
    assert values(duplicates_df, *duplicates_df.columns) == [(1, 2, 1, 1), (2, 3, 3, 2)]
