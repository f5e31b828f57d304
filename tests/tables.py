"""Helpers for building small source tables in tests."""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.declared import SOURCE_COLUMNS, declared_schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1_000_000)


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if dtype.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype))))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype, str
    )
    return pa.array(
        [parse(value) if isinstance(value, str) else value for value in values],
        _ARROW_TYPES[dtype],
    )


def create_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Missing fields are null, and dates may be ISO strings."""
    return pa.table(
        {
            name: _to_arrow_array([r.get(name) for r in rows], dtype)
            for name, dtype in SOURCE_COLUMNS[table].items()
        }
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[dict], table: str = "observations"
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table, rows), declared_schema(table)
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables to ``data_dir``; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_COLUMNS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def append_source_file(
    data_dir: Path, rows: Sequence[dict], table: str = "observations"
) -> str:
    """Add one Parquet file to a table's directory, simulating an upstream loader."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"delivery-{next(_id_counter)}.parquet",
    )
    return str(data_dir)


def make_reading(
    time: str | datetime, temperature: float | str | None, **overrides
) -> dict:
    """Build a valid observation for station 1, fetched on the day it was measured, then apply ``overrides``."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return {
        "id": next(_id_counter),
        "station_id": 1,
        "observation_date": time,
        "temperature": temperature,
        "condition": "Grey sky",
        "fetch_date": time.date(),
        "created_at": time + timedelta(minutes=5),
        **overrides,
    }


def make_constant_day(
    day: str | date,
    temperature: float | str,
    hours: int | Iterable[int] = 24,
    **overrides,
) -> list[dict]:
    """Build one reading for each of the given hours of ``day``, all with the same temperature."""
    hours = range(hours) if isinstance(hours, int) else hours
    return [
        make_reading(f"{day} {hour:02d}:00", temperature, **overrides) for hour in hours
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns``, ordering rows by all columns of ``df``. Decimals and dates are returned as strings."""

    def normalize(value):
        return str(value) if isinstance(value, Decimal | date) else value

    rows = [
        tuple(normalize(row[name]) for name in columns)
        for row in df.orderBy(*df.columns).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
