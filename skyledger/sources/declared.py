"""Declared source table schemas and the readers that enforce them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from skyledger.settings import BY_STATION
from skyledger.sources.files import Folder

_DAILY_RECORD_COLUMNS = {
    "station_id": "bigint",
    "record_date": "date",
    "low_temp": "decimal(4,1)",
    "high_temp": "decimal(4,1)",
}

SOURCE_COLUMNS = {
    "observations": {
        "id": "bigint",
        "station_id": "bigint",
        "observation_date": "timestamp_ntz",
        "temperature": "decimal(9,3)",
        "condition": "string",
        "fetch_date": "date",
        "created_at": "timestamp_ntz",
    },
    "observation_changes": {
        "change_id": "bigint",
        "id": "bigint",
        "change_kind": "string",
        "station_id": "bigint",
        "observation_date": "timestamp_ntz",
        "temperature": "decimal(9,3)",
        "condition": "string",
        "fetch_date": "date",
        "changed_at": "timestamp_ntz",
    },
    "feed_messages": {
        "message_id": "bigint",
        "station_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "load_runs": {
        "load_id": "bigint",
        "station_id": "bigint",
        "fetch_date": "date",
        "attempt": "int",
        "load_state": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "rows_sent": "int",
        "error_text": "string",
    },
    "stations": {
        "station_id": "bigint",
        "station_name": "string",
        "region_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "elevation_m": "int",
        "utc_offset_minutes": "int",
        "opened_on": "date",
        "closed_on": "date",
    },
    "climate_regions": {
        "region_id": "bigint",
        "parent_id": "bigint",
        "region_name": "string",
        "min_daily_avg": "decimal(5,2)",
        "max_daily_avg": "decimal(5,2)",
        "max_daily_range": "decimal(5,2)",
    },
    "condition_terms": {
        "term": "string",
        "condition_family": "string",
        "severity": "int",
    },
    "climate_archive": _DAILY_RECORD_COLUMNS,
    "volunteer_archive": _DAILY_RECORD_COLUMNS,
    "energy_usage": {
        "meter_id": "bigint",
        "station_id": "bigint",
        "usage_date": "date",
        "kwh": "decimal(12,3)",
    },
    "deliveries": {
        "delivery_id": "bigint",
        "station_id": "bigint",
        "departed_at": "timestamp_ntz",
        "promised_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        "distance_km": "decimal(6,1)",
    },
}

OBSERVATION_COLUMNS = tuple(SOURCE_COLUMNS["observations"])


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def _declared_columns(table: str, exclude: Sequence[str]) -> dict[str, str]:
    return {
        column: data_type
        for column, data_type in SOURCE_COLUMNS[table].items()
        if column not in exclude
    }


def declared_schema(table: str, exclude: Sequence[str] = ()) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"`{column}` {data_type}"
        for column, data_type in _declared_columns(table, exclude).items()
    )


def enforce_schema(df: DataFrame, table: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Select only the declared columns. Raise :class:`SchemaMismatch` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = _declared_columns(table, exclude)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def read_source(
    spark: SparkSession, data_dir: str, table: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table>.parquet`` with its declared schema, omitting ``exclude`` columns.

    The stored schema is validated first, because Spark would silently fill a missing column with nulls.
    """
    path = f"{data_dir}/{table}.parquet"
    columns = enforce_schema(spark.read.parquet(path), table, exclude).columns
    return (
        spark.read.schema(declared_schema(table, exclude))
        .parquet(path)
        .select(*columns)
    )


def unused_keys(keys: Sequence[str]) -> list[str]:
    """Return the location columns that aren't needed when grouping by ``keys``."""
    return [key for key in BY_STATION if key not in keys]


def read_observations(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BY_STATION
) -> DataFrame:
    """Read raw observations, using the six-column single-location schema unless ``keys`` includes ``station_id``."""
    return read_source(spark, data_dir, "observations", unused_keys(keys))


def list_source_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the ``path``, ``length`` and modification time (``modified``) of a table's files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{data_dir}/{table}.parquet")
    )
    return files_df.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def read_source_files(
    spark: SparkSession, data_dir: str, table: str, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of the files from :func:`list_source_files`, with the same schema validation as a full read."""
    name = f"{table}.parquet"
    options = (
        {"basePath": f"{data_dir}/{name}"}
        if name in Folder(spark, data_dir).subfolders()
        else {}
    )
    columns = enforce_schema(
        spark.read.options(**options).parquet(*paths), table
    ).columns
    return (
        spark.read.schema(declared_schema(table))
        .options(**options)
        .parquet(*paths)
        .select(*columns)
    )


def stream_source(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", 256 * 1024**3)
    # By default the source skips files over a week older than its newest one, which would drop late-arriving data.
    reader = reader.option("maxFileAge", "36500d")
    name = f"{table}.parquet"
    # The file source only accepts folders and globs; braces turn a single file into a glob.
    pattern = name if name in Folder(spark, data_dir).subfolders() else f"{{{name}}}"
    return reader.parquet(f"{data_dir}/{pattern}").select(*SOURCE_COLUMNS[table])
