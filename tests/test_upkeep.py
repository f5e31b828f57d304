import os
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from skyledger.operators.checks import DataCheckFailed
from skyledger.operators.corrections import find_restated_trends
from skyledger.operators.daily import summarize_daily
from skyledger.operators.staging import stage_observations
from skyledger.plans.incremental import IncrementalDailyMart
from skyledger.plans.upkeep import ObservationStore
from skyledger.queries.upkeep import archive_old_observations
from skyledger.settings import BY_STATION
from skyledger.sources.declared import read_source
from tests.awkward import awkward_tables
from tests.faults import Crash, crash_before_publishing
from tests.tables import (
    assert_same_rows,
    append_source_file,
    create_dataframe,
    make_reading,
    make_constant_day,
    values,
    write_tables,
)

RUN_DATE = date(2024, 4, 9)


def change(
    change_id: int,
    row_id: int,
    change_kind: str,
    day: str = "2024-02-01",
    at: str = "2024-04-10",
) -> dict:
    return make_reading(
        day,
        change_id,
        id=row_id,
        change_id=change_id,
        change_kind=change_kind,
        changed_at=at,
    )


@pytest.fixture
def store(spark, output_dir):
    id_dates = [
        (1, "2023-12-01"),
        (2, "2024-01-09"),
        (2, "2024-01-10"),
        (3, "2024-02-01"),
        (None, "2024-02-01"),
        (4, None),
    ]
    store = ObservationStore(spark, output_dir)
    store.live.replace(
        create_dataframe(
            spark,
            [
                make_reading("2024-01-01", 0, id=row_id, fetch_date=day)
                for row_id, day in id_dates
            ],
        )
    )
    return store


def test_merge_applies_latest_changes_idempotently_after_crash(spark, store):
    change_log = [
        *[
            change(11, 2, "upsert", "2023-12-05"),
            change(10, 2, "delete"),
            change(12, 2, "upsert", at="2024-04-09"),
        ],
        *[
            change(13, 3, "delete"),
            change(14, 1, "review"),
            change(15, 9, "upsert"),
            change(16, 8, "delete"),
        ],
    ]
    changes = create_dataframe(spark, change_log * 2, "observation_changes")
    before_merge = store.live.read()
    december_dirs = store.live.folders(["2023-12-01"])
    with crash_before_publishing("live_observations"), pytest.raises(Crash):
        store.merge(changes)
    assert_same_rows(store.live.read(), before_merge)

    for _ in range(2):
        store.merge(changes)
        merged = values(store.live.read(), "id", "temperature")
        assert merged == [
            (None, "0.000"),
            (1, "0.000"),
            (2, "11.000"),
            (4, "0.000"),
            (9, "15.000"),
        ]
        assert values(store.set_aside.read(), "change_id") == [14]
        assert store.live.version > 2 or set(december_dirs) < set(store.live.folders())


def test_archiving_moves_old_rows_and_is_idempotent(store):
    for _ in range(2):
        store.retire(RUN_DATE)
        assert (store.live.version, store.archive.version) == (2, 1)
    assert values(store.describe_tiers(), "tier", "fetch_month", "row_count") == [
        ("archive", "2023-12", 1),
        ("archive", "2024-01", 1),
        ("live", "2024-01", 1),
        ("live", "2024-02", 2),
        ("live", "none", 1),
    ]
    store.retire(date(2024, 4, 10))
    assert values(store.archive.read(), "id") == [1, 2, 2]


def test_archiving_retry_creates_no_duplicates_after_live_tier_changes(spark, store):
    with crash_before_publishing("live_observations"), pytest.raises(Crash):
        store.retire(RUN_DATE)
    store.merge(
        create_dataframe(
            spark, [change(7, 1, "upsert", "2023-12-01")], "observation_changes"
        )
    )
    store.retire(RUN_DATE)
    assert values(store.archive.read(), "id", "temperature") == [
        (1, "7.000"),
        (2, "0.000"),
    ]
    assert store.live.read().count() == 4


def test_merge_applies_changes_to_archived_rows(spark, store):
    store.retire(RUN_DATE)
    changes = create_dataframe(
        spark,
        [change(7, 1, "upsert", "2023-12-01"), change(8, 2, "delete")],
        "observation_changes",
    )
    with crash_before_publishing("archived_observations"), pytest.raises(Crash):
        store.merge(changes)
    store.merge(changes)
    store.retire(RUN_DATE)
    assert values(store.archive.read(), "id", "temperature") == [(1, "7.000")]
    assert values(store.live.read(), "id") == [None, 3, 4]


def test_incomplete_archive_write_preserves_live_rows(store):
    original_append = store.archive.append
    with mock.patch.object(
        store.archive,
        "append",
        lambda df, **kwargs: original_append(df.limit(1), **kwargs),
    ):
        with pytest.raises(DataCheckFailed):
            store.retire(RUN_DATE)
    assert store.live.read().count() == 6
    store.retire(RUN_DATE)
    assert (store.live.read().count(), store.archive.read().count()) == (4, 2)


def test_archiving_leaves_no_stale_data_files(spark, awkward_dir, output_dir):
    tiers = archive_old_observations(spark, awkward_dir, output_dir=output_dir)
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("*.parquet")
    )
    assert (
        stored_row_count
        == sum(values(tiers, "row_count"))
        == len(awkward_tables()["observations"])
    )


@pytest.mark.parametrize(
    "table", ["ingested_files", "daily_totals", "current_daily_summary"]
)
def test_incremental_refresh_matches_full_build_after_crashes_and_retries(
    spark, tmp_path, output_dir, table
):
    for chunk_index in range(2):
        source = append_source_file(
            tmp_path / "input", awkward_tables()["observations"][chunk_index::2]
        )
        with crash_before_publishing(table), pytest.raises(Crash):
            IncrementalDailyMart(spark, output_dir).refresh(source)
        mart = IncrementalDailyMart(spark, output_dir)
        mart.refresh(source)
        mart.refresh(source)
    assert mart.daily.version == 2
    expected = summarize_daily(
        stage_observations(read_source(spark, source, "observations")), BY_STATION
    )
    assert_same_rows(mart.daily.read().drop("last_increment"), expected)


def test_refresh_ingests_only_new_files_regardless_of_created_at(
    spark, tmp_path, output_dir
):
    mart = IncrementalDailyMart(spark, output_dir)
    source_dir = tmp_path / "the input"
    mart.refresh(
        append_source_file(
            source_dir,
            [
                make_reading("2024-01-05", 1),
                make_reading("2024-01-06", 2, created_at=datetime.max),
            ],
        )
    )
    # Corrupt the first file, preserving its size and modification time, so that reading it again would fail.
    (first_file,) = source_dir.glob("*/*")
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    mart.refresh(
        append_source_file(source_dir, [make_reading("2024-01-05", 3, created_at=None)])
    )
    mart.refresh(
        append_source_file(
            source_dir, [make_reading("2024-01-07", 4, created_at="2020-01-01")]
        )
    )
    assert values(mart.daily.read(), "avg_temperature", "last_increment") == [
        ("2.00", 1),
        ("2.00", 0),
        ("4.00", 2),
    ]


def test_overwritten_source_file_triggers_full_rebuild(spark, tmp_path, output_dir):
    mart = IncrementalDailyMart(spark, output_dir)
    mart.refresh(
        write_tables(
            tmp_path,
            observations=[make_reading("2024-01-05", 1), make_reading("2024-02-05", 1)],
        )
    )
    mart.refresh(write_tables(tmp_path, observations=[make_reading("2024-01-05", 2)]))
    assert values(mart.daily.read(), "avg_temperature", "total_observations") == [
        ("2.00", 1)
    ]


def test_incremental_load_rewrites_only_affected_month_partitions(spark, output_dir):
    mart = IncrementalDailyMart(spark, output_dir)
    mart.absorb(
        create_dataframe(
            spark,
            [
                make_reading(day, 1)
                for day in ("2024-01-05", "2024-02-05", "2024-02-06")
            ],
        ),
        0,
    )
    january_dirs = mart.daily.folders(["2024-01-01"])
    for _ in range(2):
        mart.absorb(
            create_dataframe(
                spark, [make_reading("2024-02-05", 2), make_reading("2024-01-05", 85)]
            ),
            1,
        )
    mart.absorb(create_dataframe(spark, []), 2)
    assert values(mart.daily.read(), "avg_temperature", "last_increment") == [
        ("1.00", 0),
        ("1.50", 1),
        ("1.00", 0),
    ]
    assert mart.daily.folders(["2024-01-01"]) == january_dirs


def test_deleted_reading_restates_trends_for_same_and_next_day(spark):
    rows = [
        row
        for day, mean in ((1, 1), (2, 9), (3, 2), (4, 2))
        for row in make_constant_day(date(2024, 4, day), mean, 12)
    ]
    observations = create_dataframe(spark, rows)
    deletes = create_dataframe(
        spark, [change(1, rows[12]["id"], "delete")], "observation_changes"
    )
    restated = find_restated_trends(observations, deletes, RUN_DATE)
    assert values(
        restated, "data_date", "restatement", "old_daily_trend", "new_daily_trend"
    ) == [
        ("2024-04-02", "removed", "warming", None),
        ("2024-04-03", "changed", "cooling", "stable"),
    ]
    assert find_restated_trends(observations, deletes.limit(0), RUN_DATE).count() == 0
