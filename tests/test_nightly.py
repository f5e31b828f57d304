from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.clocks import SimulatedClock
from skyledger.operators.checks import DataCheckFailed
from skyledger.plans.night import TaskCrashed
from skyledger.plans.nightly import NightlyRun
from skyledger.plans.nightly_stations import StationRun
from skyledger.settings import TemperatureBounds
from skyledger.sources.published import PublishedTable
from tests.faults import crash_before_publishing
from tests.tables import (
    create_arrow_table,
    append_source_file,
    make_reading,
    make_constant_day,
    values,
    write_tables,
)

START = datetime(2024, 4, 9, 3)
RUN_DATE = date(2024, 4, 9)
SKIPPED = ("skipped", None)


def load(station_id: int = 1, **overrides) -> dict:
    on_time_defaults = {
        "fetch_date": "2024-04-08",
        "load_state": "success",
        "finished_at": "2024-04-09 03:05:00",
    }
    return {"station_id": station_id, **on_time_defaults, **overrides}


def run(spark, tmp_path, observations, load_runs=(load(),), **options):
    input_dir = write_tables(
        tmp_path / "input", observations=observations, load_runs=load_runs
    )
    nightly_run = NightlyRun(
        spark,
        input_dir,
        str(tmp_path / "output"),
        RUN_DATE,
        retry_delay=timedelta(0),
        **options,
    )
    return values(nightly_run.run(), "status", "records")


def read_published_table(spark, output_dir, table_name):
    return PublishedTable(spark, f"{output_dir}/{table_name}").read()


def list_written_tables(output_dir) -> set[str]:
    return {table_dir.name for table_dir in Path(output_dir).iterdir()} - {
        "run_log",
        "failure_notices",
    }


def test_successful_run_publishes_summary_and_success_notice(
    spark, tmp_path, output_dir
):
    task_results = run(
        spark,
        tmp_path,
        make_constant_day("2024-04-07", 1) + make_constant_day("2024-04-08", 5),
    )
    assert task_results == [
        ("pass", 1),
        ("pass", 24),
        ("pass", 4),
        ("pass", 0),
        ("pass", 1),
        ("pass", 1),
    ]
    assert values(
        read_published_table(spark, output_dir, "business_summary"),
        "summary_date",
        "trend",
    ) == [("2024-04-08", "warming")]
    notice = read_published_table(spark, output_dir, "success_notices").first()
    assert "5.00°C" in notice.subject
    assert "Records processed: 24" in notice.body
    assert read_published_table(spark, output_dir, "failure_notices").count() == 0


def test_late_load_fails_run_before_build(spark, tmp_path, output_dir):
    loads = [
        load(finished_at="2024-04-09 03:05:00.000001"),
        load(load_state="failed"),
        load(fetch_date="2024-04-07"),
    ]
    assert run(spark, tmp_path, make_constant_day("2024-04-08", 5), loads) == [
        ("fail", 0),
        *[SKIPPED] * 5,
    ]
    assert list_written_tables(output_dir) == set()


def test_missing_data_fails_run_and_rerun_clears_failure_notice(
    spark, tmp_path, output_dir
):
    assert run(spark, tmp_path, make_constant_day("2024-04-07", 5)) == [
        ("pass", 1),
        ("fail", 0),
        *[SKIPPED] * 4,
    ]
    assert list_written_tables(output_dir) == set()
    assert values(
        read_published_table(spark, output_dir, "failure_notices"), "task", "run_date"
    ) == [("freshness", "2024-04-09")]

    task_results = run(spark, tmp_path, make_constant_day("2024-04-08", 5, hours=11))
    assert [status for status, _ in task_results] == [
        "pass",
        "warn",
        "pass",
        "pass",
        "pass",
        "pass",
    ]
    assert read_published_table(spark, output_dir, "failure_notices").count() == 0
    assert read_published_table(spark, output_dir, "run_log").count() == 6


def test_failed_checks_keep_marts_published_but_skip_success_notice(
    spark, tmp_path, output_dir
):
    task_results = run(
        spark,
        tmp_path,
        [
            *make_constant_day("2024-04-08", 5),
            make_reading("2024-04-08", None, id=None),
        ],
    )
    assert task_results[2:] == [("pass", 2), ("fail", 2), SKIPPED, SKIPPED]
    assert list_written_tables(output_dir) == {
        "daily_weather_summary",
        "weather_trends",
    }
    assert (
        "not_null_temperature: 1"
        in read_published_table(spark, output_dir, "failure_notices").first().body
    )


def test_summary_fails_when_bounds_reject_all_rows(spark, tmp_path):
    task_results = run(
        spark,
        tmp_path,
        make_constant_day("2024-04-08", 5),
        bounds=TemperatureBounds(10, 20),
    )
    assert task_results[2:] == [("pass", 0), ("pass", 0), ("fail", 0), SKIPPED]


def test_failed_task_is_retried_once(spark, tmp_path, output_dir):
    with crash_before_publishing("weather_trends", times=1):
        assert run(spark, tmp_path, make_constant_day("2024-04-08", 5))[-1] == (
            "pass",
            1,
        )
    with crash_before_publishing("weather_trends", times=2):
        assert run(spark, tmp_path, make_constant_day("2024-04-08", 5))[2:] == [
            ("fail", None),
            *[SKIPPED] * 3,
        ]
    assert values(
        read_published_table(spark, output_dir, "failure_notices"), "task", "error"
    ) == [("build", "Crash: weather_trends")]


def make_clock_with_load_events(
    input_dir: Path, loads_by_minute: dict[int, dict]
) -> SimulatedClock:
    """Return a simulated clock that begins at START and appends a load_runs file at each given minute offset."""

    def append_load_events(now: datetime) -> None:
        append_source_file(
            input_dir,
            [loads_by_minute[now.minute]] if now.minute in loads_by_minute else [],
            "load_runs",
        )

    append_load_events(START)
    return SimulatedClock(START, append_load_events)


@pytest.mark.parametrize(
    ("arrival", "status", "waited"), [(2, "pass", 2), (5, "pass", 5), (6, "fail", 5)]
)
def test_wait_for_load_polls_for_up_to_five_minutes(
    spark, tmp_path, output_dir, arrival, status, waited
):
    clock = make_clock_with_load_events(
        tmp_path, {arrival: load(finished_at=START + timedelta(minutes=arrival))}
    )
    nightly_run = NightlyRun(spark, str(tmp_path), output_dir, RUN_DATE, clock=clock)
    assert (nightly_run.wait_for_load().status, clock.now()) == (
        status,
        START + timedelta(minutes=waited),
    )


def test_nightly_run_supports_source_without_station_id(spark, tmp_path, output_dir):
    for table_name, rows in {
        "observations": make_constant_day("2024-04-08", 5),
        "load_runs": [load()],
    }.items():
        pq.write_table(
            create_arrow_table(table_name, rows).drop_columns("station_id"),
            tmp_path / f"{table_name}.parquet",
        )
    path_args = ["--input", str(tmp_path), "--output", output_dir]
    date_args = ["--run-date", "2024-04-09"]
    assert (
        main(["nightly", *path_args, *date_args, "--schema", "one_location"])
        == main(["check", *path_args])
        == 0
    )
    assert "station_id" not in spark.table("one_location.stg_observations").columns
    report_df = NightlyRun(spark, str(tmp_path), output_dir, RUN_DATE).report()
    assert values(report_df, "outcome", "daily_rows", "trend_rows", "trend") == [
        ("published", 1, 1, "stable")
    ]

    next_run = NightlyRun(spark, str(tmp_path), output_dir, date(2024, 4, 10))
    next_run.run()
    with pytest.raises(DataCheckFailed) as exc_info:
        next_run.report()
    assert exc_info.value.report.dtypes == report_df.dtypes
    assert tuple(exc_info.value.report.first()) == ("wait_for_load", *[None] * 12)


def test_station_run_detects_late_loads_retries_once_and_reports_second_failure(
    spark, tmp_path, output_dir
):
    input_dir = append_source_file(
        tmp_path,
        [
            row
            for station_id in (1, 2, 3, 4)
            for row in make_constant_day("2024-04-08", 5, station_id=station_id)
        ],
    )
    clock = make_clock_with_load_events(
        tmp_path, {0: load(1), 2: load(2), 5: load(3), 10: load(4)}
    )
    with crash_before_publishing("weather_trends_by_station", times=1):
        outcomes_df = StationRun(
            spark, input_dir, output_dir, RUN_DATE, clock=clock
        ).run()
    expected_published = [
        (f"2024-04-09 03:0{minute}:00", "published") for minute in (0, 2, 5)
    ]
    assert values(outcomes_df, "load_seen_at", "outcome") == [
        *expected_published,
        (None, "no_load"),
    ]
    assert clock.now() == START + timedelta(minutes=10)
    assert values(
        read_published_table(spark, output_dir, "retry_notices_by_station"), "task"
    ) == ["build"]
    assert values(
        read_published_table(spark, output_dir, "business_summary_by_station"),
        "station_id",
    ) == [1, 2, 3]

    with crash_before_publishing("weather_trends_by_station"), pytest.raises(
        TaskCrashed, match="build"
    ):
        StationRun(spark, input_dir, output_dir, RUN_DATE, clock=clock).run()
    notices = values(
        read_published_table(spark, output_dir, "failure_notices_by_station"),
        "station_id",
        "task",
        "run_date",
        "error",
    )
    assert notices == [
        (None, "build", "2024-04-09", "Crash: weather_trends_by_station")
    ]


def test_quality_gates_are_evaluated_per_station(spark, tmp_path, output_dir):
    observations = [
        *[
            {**row, "id": hour}
            for hour, row in enumerate(make_constant_day("2024-04-08", 5, station_id=1))
        ],
        make_reading("2024-04-08", 20, station_id=2, id=0),
        make_reading("2024-04-08", 5, station_id=3),
        *[make_reading("2024-04-08", 5, station_id=5)] * 2,
        make_reading("2024-04-08", 85, station_id=6),
    ]
    loads = [load(station_id) for station_id in (1, 2, 4, 5, 6)]
    input_dir = write_tables(
        tmp_path / "input", observations=observations, load_runs=loads
    )
    outcomes_df = StationRun(spark, input_dir, output_dir, RUN_DATE).run()
    assert values(outcomes_df, "outcome", "limited_data", "trend") == [
        ("published", False, "stable"),
        ("published", True, "unknown"),
        ("no_load", True, None),
        ("no_data", False, None),
        ("checks_failed", True, None),
        ("no_summary", True, None),
    ]
    assert values(
        read_published_table(spark, output_dir, "business_summary_by_station"),
        "station_id",
    ) == [1, 2]
    notices_df = read_published_table(spark, output_dir, "failure_notices_by_station")
    failed_task_by_station = dict(values(notices_df, "station_id", "task"))
    assert failed_task_by_station == {
        3: "wait_for_load",
        4: "freshness",
        5: "checks",
        6: "summary",
    }
