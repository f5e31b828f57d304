"""Helpers for comparing Spark results with DuckDB results over the same files."""

import re
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from skyledger.sources.declared import SOURCE_COLUMNS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_COLUMNS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _get_column_types(
    connection: duckdb.DuckDBPyConnection, table: str
) -> list[tuple[str, str]]:
    """Return each column's name and type, ignoring integer width and decimal precision, which vary by engine."""
    width_pattern = re.compile(r"^[A-Z]*(?=INT(EGER)?$)|(?<=INT)EGER|(?<=\()\d+,")
    return [
        (name, width_pattern.sub("", data_type))
        for name, data_type, *_ in connection.execute(f"DESCRIBE {table}").fetchall()
    ]


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    connection = connect(data_dir)
    connection.register("actual", result.toArrow())
    connection.execute(f"CREATE TABLE expected AS {query}")
    assert _get_column_types(connection, "actual") == _get_column_types(
        connection, "expected"
    )

    double_cols = [
        f'"{name}"' for name, data_type in result.dtypes if data_type == "double"
    ]
    exact_cols = ", ".join(
        f'"{name}"' for name, data_type in result.dtypes if data_type != "double"
    )
    differences = {
        f"only {left}": connection.execute(
            f"(SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right}) ORDER BY ALL LIMIT 3"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    }
    assert not any(differences.values()), differences

    for name in double_cols:
        actual, expected = (
            np.array(
                connection.execute(
                    f"SELECT {name} FROM {table} ORDER BY {exact_cols}, {name}"
                ).fetchall(),
                dtype=float,
            )
            for table in ("actual", "expected")
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-8, err_msg=name)
