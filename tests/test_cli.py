from skyledger.cli import main
from skyledger.sources.declared import OBSERVATION_COLUMNS
from skyledger.sources.published import PublishedTable
from tests.tables import append_source_file, make_constant_day, values, write_tables


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Heating and cooling degree days" in capsys.readouterr().out


def test_build_check_backfill_and_refresh(spark, tmp_path, output_dir):
    source = write_tables(
        tmp_path / "input",
        observations=make_constant_day("2024-04-07", 4)
        + make_constant_day("2024-04-08", 46),
    )
    path_args = ["--input", source, "--output", output_dir]
    run_date_args = ["--run-date", "2024-04-09"]
    assert main(["build", *path_args, *run_date_args]) == 0
    assert main(["check", *path_args]) == 1
    date_range_args = ["--first", "2024-04-08", "--last", "2024-04-08"]
    assert (
        main(
            [
                "backfill",
                *path_args,
                *run_date_args,
                *date_range_args,
                "--max-temp",
                "45",
            ]
        )
        == 0
    )
    assert main(["check", *path_args]) == 0
    assert values(
        PublishedTable(spark, f"{output_dir}/weather_trends").read(), "data_date"
    ) == ["2024-04-07"]
    assert main(["refresh", *path_args]) == 0
    assert (
        PublishedTable(spark, f"{output_dir}/current_daily_summary").read().count() == 2
    )


def test_failed_nightly_run_exits_with_one(spark, tmp_path, output_dir):
    source = write_tables(
        tmp_path / "input", observations=make_constant_day("2024-04-08", 4)
    )
    command = [
        "nightly",
        "--input",
        source,
        "--output",
        output_dir,
        "--run-date",
        "2024-04-09",
    ]
    assert main(command) == main([*command, "--by-station"]) == 1


def test_failed_freshness_and_quality_checks_exit_with_one_and_still_output_report(
    spark, tmp_path, output_dir
):
    input_args = [
        "--input",
        write_tables(
            tmp_path / "input", observations=make_constant_day("2024-04-07", 4, id=None)
        ),
    ]
    assert main(["freshness", *input_args, "--run-date", "2024-04-08"]) == 0
    assert (
        main(["freshness", *input_args, "--run-date", "2024-04-09"])
        == main(["query", "check_freshness", *input_args])
        == 1
    )
    assert main(["query", "check_report", *input_args, "--save", output_dir]) == 1
    assert spark.read.parquet(output_dir).count() == 6


def test_station_failure_fails_nightly_run_unless_within_max_failed_share(
    spark, tmp_path, output_dir
):
    loads = [
        {
            "station_id": 1,
            "fetch_date": "2024-04-08",
            "load_state": "success",
            "finished_at": "2024-04-09",
        }
    ]
    source = write_tables(
        tmp_path,
        observations=make_constant_day("2024-04-08", 4),
        load_runs=[*loads, {"station_id": 2}],
    )
    command = [
        "nightly",
        "--input",
        source,
        "--output",
        output_dir,
        "--run-date",
        "2024-04-09",
        "--by-station",
    ]
    assert (main(command), main([*command, "--max-failed-share", "0.5"])) == (1, 0)


def test_expired_lists_folders_without_deleting_them(spark, output_dir, capsys):
    table = PublishedTable(spark, f"{output_dir}/rows")
    table.replace(spark.range(1))
    first_version_folders = table.folders()
    table.replace(spark.range(2))
    for grace_hours, expected in (("24", []), ("0", first_version_folders)):
        assert (
            main(["expired", "--output", output_dir, "--grace-hours", grace_hours]) == 0
        )
        assert capsys.readouterr().out.split() == expected
    assert table.is_readable(1)


def test_named_query_accepts_run_date_and_saves_result(spark, tmp_path, output_dir):
    source = write_tables(
        tmp_path / "input", observations=make_constant_day("2024-01-01", 4)
    )
    assert (
        main(
            [
                "query",
                "check_freshness",
                "--input",
                source,
                "--run-date",
                "2024-01-02",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir), "record_count") == [24]


def test_dashboard_session_sees_each_new_build_in_catalog(spark, tmp_path, output_dir):
    dashboard_session = spark.newSession()
    recent_trends_sql = """
        SELECT data_date, daily_trend FROM reporting.weather_trends
        WHERE data_date >= DATE '2024-04-09' - INTERVAL '30 days'"""
    builds = [
        ([], []),
        (
            make_constant_day("2023-12-31", 1) + make_constant_day("2024-04-07", 9),
            ["warming"],
        ),
        (
            make_constant_day("2024-04-07", 9) + make_constant_day("2024-04-08", 2),
            ["stable", "cooling"],
        ),
    ]
    for i, (rows, expected_trends) in enumerate(builds):
        source = write_tables(tmp_path / f"night-{i}", observations=rows)
        main(
            [
                "build",
                "--input",
                source,
                "--output",
                output_dir,
                "--run-date",
                "2024-04-09",
                "--schema",
                "reporting",
            ]
        )
        assert (
            values(dashboard_session.sql(recent_trends_sql), "daily_trend")
            == expected_trends
        )
        assert (
            dashboard_session.table("reporting.daily_weather_summary").count()
            == len(rows) // 24
        )


def test_audit_fails_until_late_rows_are_backfilled(spark, tmp_path, output_dir):
    source = append_source_file(
        tmp_path / "input",
        make_constant_day("2024-03-07", 4) + make_constant_day("2024-04-08", 40),
    )
    path_args = ["--input", source, "--output", output_dir]
    bounds_args = ["--max-temp", "35"]
    assert main(["build", *path_args, *bounds_args]) == main(["audit", *path_args]) == 0
    append_source_file(tmp_path / "input", make_constant_day("2024-03-07", 5, 1))
    assert main(["audit", *path_args]) == 1
    main(
        [
            "backfill",
            *path_args,
            *bounds_args,
            "--first",
            "2024-03-01",
            "--last",
            "2024-03-31",
        ]
    )
    assert main(["audit", *path_args]) == 0


def test_loads_extract_with_crlf_line_endings(spark, tmp_path, output_dir, capsys):
    # The invalid temperature is synthetic test data.
    records = [
        f"1,1,2024-01-01 05:00:00,{value},Fog,2024-01-01,2024-01-01 06:00:00"
        for value in ("4.5", "n/a")
    ]
    (tmp_path / "extract.csv").write_bytes(
        "\r\n".join([",".join(OBSERVATION_COLUMNS), *records]).encode()
    )
    assert (
        main(
            [
                "load",
                "--input",
                str(tmp_path / "extract.csv"),
                "--output",
                output_dir,
                "--crlf",
            ]
        )
        == 0
    )
    assert "1 rows loaded, 1 records set aside" in capsys.readouterr().out
