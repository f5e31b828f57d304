from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.sources.database import Database, conform_observations
from skyledger.sources.declared import SOURCE_COLUMNS, SchemaMismatch, read_source
from skyledger.sources.scratch import new_scratch_path
from tests.tables import create_arrow_table, make_reading, values


def test_read_source_raises_on_missing_column_or_type_mismatch(spark, tmp_path):
    table = create_arrow_table(
        "observations", [make_reading("2024-01-01", 1)]
    ).drop_columns(["created_at", "temperature"])
    pq.write_table(
        table.append_column("temperature", pa.array([1.0])),
        tmp_path / "observations.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="temperature should be decimal.* but is double; created_at .* is missing",
    ):
        read_source(spark, str(tmp_path), "observations")


def test_read_source_drops_extra_columns(spark, tmp_path):
    table = create_arrow_table(
        "observations", [make_reading("2024-01-01", 1)]
    ).append_column("humidity", pa.array([40]))
    pq.write_table(table, tmp_path / "observations.parquet")
    assert (
        dict(read_source(spark, str(tmp_path), "observations").dtypes)
        == SOURCE_COLUMNS["observations"]
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)


def test_single_location_database_table_is_conformed_to_declared_schema(spark):
    source_df = spark.sql(
        """SELECT 1 AS id, TIMESTAMP_NTZ '2024-03-10 02:30' AS observation_date, 4.5D AS temperature,
                  'Fog' AS condition,
                  TIMESTAMP_NTZ '2024-03-10 23:00' AS fetch_date, NULL AS created_at"""
    )
    conformed_df = conform_observations(source_df, station_id=7)
    assert values(conformed_df, *conformed_df.columns) == [
        (1, 7, "2024-03-10 02:30:00", "4.500", "Fog", "2024-03-10", None)
    ]
    with pytest.raises(SchemaMismatch, match="station_id"):
        conform_observations(source_df)


def test_jdbc_reads_are_partitioned_by_date_and_repr_hides_credentials():
    # The URL and password are dummy values; no connection is opened.
    database = Database(
        "jdbc:example://db.invalid/weather", {"password": "made-up"}, connections=4
    )
    options = database.read_options("raw.readings", date(2024, 1, 1), date(2024, 1, 31))
    partition_options = [
        options[name]
        for name in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    ]
    assert partition_options == ["fetch_date", "2024-01-01", "2024-02-01", "4"]
    assert options["password"] == "made-up"
    assert "made-up" not in repr(database)
