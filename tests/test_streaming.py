"""Streaming results match batch results regardless of how the input is split or where a stream is interrupted."""

import inspect
import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.queries import streams
from skyledger.queries.catalog import discover_queries
from skyledger.sources.declared import stream_source
from skyledger.sources.published import PublishedTable
from skyledger.streaming.readings import StagingStream
from tests.awkward import awkward_tables
from tests.comparison import assert_matches_sql
from tests.faults import crash_before_publishing
from tests.tables import (
    append_source_file,
    create_dataframe,
    make_reading,
    make_constant_day,
    values,
)

STREAMS = {
    name: query
    for name, query in discover_queries().items()
    if inspect.getmodule(query.run) is streams
}


def append_source_chunk(source_dir, chunk_index: int, num_chunks: int) -> str:
    """Append one chunk of the edge-case data. Half of the observations arrive in date order and half out of order."""
    tables = awkward_tables()
    sorted_rows = sorted(
        tables["observations"][::2], key=lambda row: str(row["fetch_date"])
    )
    chunk = sorted_rows[
        len(sorted_rows)
        * chunk_index
        // num_chunks : len(sorted_rows)
        * (chunk_index + 1)
        // num_chunks
    ]
    if chunk_index == 0:
        append_source_file(source_dir, tables["stations"], "stations")
    for table in ("deliveries", "feed_messages"):
        append_source_file(source_dir, tables[table][chunk_index::num_chunks], table)
    return append_source_file(
        source_dir, chunk + tables["observations"][1::2][chunk_index::num_chunks]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_output_matches_batch_sql_after_each_restart(spark, tmp_path, output_dir, name):
    for chunk_index in range(3):
        source = append_source_chunk(tmp_path / "input", chunk_index, 3)
        assert_matches_sql(
            STREAMS[name].run(spark, source, output_dir=output_dir),
            STREAMS[name].sql,
            source,
        )
    append_source_file(tmp_path / "input", [make_reading("2024-04-01", None)])
    assert_matches_sql(
        STREAMS[name].run(spark, source, output_dir=output_dir),
        STREAMS[name].sql,
        source,
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_feed_messages", "feed_quarantine"),
        ("stream_daily_summary", "current_daily_summary"),
        ("stream_trend_alerts", "trend_alerts"),
        ("stream_sliding_temperature", "regional_periods"),
        ("stream_current_conditions", "current_conditions"),
        ("stream_frost_sessions", "frost_episodes"),
        ("stream_delivery_frost_alerts", "frost"),
    ],
)
def test_failed_micro_batch_is_replayed_without_duplicates(
    spark, tmp_path, output_dir, name, table
):
    for chunk_index in range(2):
        source = append_source_chunk(tmp_path / "input", chunk_index, 2)
        with crash_before_publishing(table), pytest.raises(StreamingQueryException):
            STREAMS[name].run(spark, source, output_dir=output_dir)
        result = STREAMS[name].run(spark, source, output_dir=output_dir)
    assert_matches_sql(result, STREAMS[name].sql, source)


def test_processes_multiple_micro_batches_in_one_run(spark, tmp_path, output_dir):
    for chunk_index in range(3):
        source = append_source_chunk(tmp_path / "input", chunk_index, 3)
    result = streams.stream_daily_summary(spark, source, output_dir, files_per_batch=1)
    assert os.path.exists(f"{output_dir}/checkpoint/commits/2")
    assert_matches_sql(result, streams.STREAM_DAILY_SUMMARY_SQL, source)


def test_late_arriving_day_retracts_alert(spark, tmp_path, output_dir):
    source = append_source_file(
        tmp_path,
        make_constant_day("2024-01-30", 0) + make_constant_day("2024-02-01", 6),
    )
    assert values(
        streams.stream_trend_alerts(spark, source, output_dir), "daily_trend"
    ) == ["warming"]
    append_source_file(tmp_path, make_constant_day("2024-01-31", 3))
    assert streams.stream_trend_alerts(spark, source, output_dir).count() == 0


def test_late_reading_merges_frost_sessions_across_month_boundary(
    spark, tmp_path, output_dir
):
    source = append_source_file(
        tmp_path,
        [make_reading("2024-01-31 22:00", -1), make_reading("2024-02-01 04:00", -2)],
    )
    assert streams.stream_frost_sessions(spark, source, output_dir).count() == 2
    append_source_file(tmp_path, [make_reading("2024-02-01 01:00", "-0.001")])
    sessions = streams.stream_frost_sessions(spark, source, output_dir)
    assert values(sessions, *sessions.columns) == [
        (1, "2024-01-31 22:00:00", "2024-02-01 04:00:00", 3, "-2.000")
    ]


@pytest.mark.parametrize(
    ("name", "table", "rewritten"),
    [
        ("stream_trend_alerts", "trend_alerts", ["2023-03-01", "2023-08-01"]),
        ("stream_frost_sessions", "frost_episodes", ["2023-03-01"]),
        ("stream_deduplicate", "distinct_readings", ["2023-03-26"]),
    ],
)
def test_late_row_rewrites_only_affected_partitions(
    spark, tmp_path, name, table, rewritten
):
    sundays = [date(2023, 1, 1) + timedelta(weeks=week) for week in range(53)]
    # The station has no data from April through July, so the next observed day after March 26 is in August.
    batches = [
        make_constant_day(day, -1 - 9 * (week % 2), 12)
        for week, day in enumerate(sundays)
        if not 4 <= day.month <= 7
    ]
    source = append_source_file(tmp_path / "input", sum(batches, []))
    output_dir = str(tmp_path / "output")
    STREAMS[name].run(spark, source, output_dir=output_dir)
    append_source_file(tmp_path / "input", [make_reading("2023-03-26 13:00", -30)])
    assert_matches_sql(
        STREAMS[name].run(spark, source, output_dir=output_dir),
        STREAMS[name].sql,
        source,
    )
    assert (
        sorted(
            PublishedTable(spark, f"{output_dir}/{table}").partitions_changed_after(1)
        )
        == rewritten
    )


def test_running_stream_ingests_file_with_old_modification_time(
    spark, tmp_path, output_dir
):
    source = append_source_file(tmp_path / "input", [make_reading("2024-01-01", 1)])
    append_source_file(tmp_path / "delayed", [make_reading("2023-01-01", 2)])
    (delayed_file,) = (tmp_path / "delayed/observations.parquet").iterdir()
    os.utime(delayed_file, (1e9, 1e9))
    job = StagingStream(stream_source(spark, source, "observations"), output_dir)
    query = job.start()
    try:
        query.processAllAvailable()
        os.link(delayed_file, f"{source}/observations.parquet/{delayed_file.name}")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 2


def test_reads_source_partitioned_by_fetch_date(spark, tmp_path, output_dir):
    observations = create_dataframe(
        spark, [make_reading("2024-01-01", 1), make_reading("2024-01-02", 2)]
    )
    observations.write.partitionBy("fetch_date").parquet(
        str(tmp_path / "observations.parquet")
    )
    staged = streams.stream_staging(spark, str(tmp_path), output_dir)
    assert values(staged, "data_date", "temperature_celsius") == [
        ("2024-01-01", "1.00"),
        ("2024-01-02", "2.00"),
    ]
