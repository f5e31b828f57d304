"""Read observations from and export marts to a relational database over JDBC.

The JDBC driver jar must be on Spark's classpath. Credentials are passed in ``properties`` and are never persisted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.sources.declared import SOURCE_COLUMNS, enforce_schema


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and maximum number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read_options(
        self, table: str, start_date: date, end_date: date
    ) -> dict[str, str]:
        """Return the options for a parallel read partitioned by ``fetch_date``.

        The dates only set the partition boundaries: rows with earlier, later or null dates are read too.
        """
        return {
            **self.write_options(table),
            "partitionColumn": "fetch_date",
            "lowerBound": start_date.isoformat(),
            "upperBound": (end_date + timedelta(days=1)).isoformat(),
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }

    def write_options(self, table: str) -> dict[str, str]:
        """Return the options for a batched write within the connection limit."""
        limits = {"numPartitions": str(self.connections), "batchsize": "10000"}
        return {**self.properties, "url": self.url, "dbtable": table, **limits}


def conform_observations(df: DataFrame, station_id: int | None = None) -> DataFrame:
    """Cast database columns to the declared types. Pass ``station_id`` for a single-location table."""
    if station_id is not None:
        df = df.withColumn("station_id", lit(station_id))
    types = {
        name: dtype
        for name, dtype in SOURCE_COLUMNS["observations"].items()
        if name in df.columns
    }
    return enforce_schema(
        df.select([col(name).cast(dtype) for name, dtype in types.items()]),
        "observations",
    )


def read_observations(
    spark: SparkSession,
    database: Database,
    table: str,
    start_date: date,
    end_date: date,
    station_id: int | None = None,
) -> DataFrame:
    """Read a full observations table. The date range only partitions the read and should cover most rows."""
    df = (
        spark.read.format("jdbc")
        .options(**database.read_options(table, start_date, end_date))
        .load()
    )
    return conform_observations(df, station_id)


def export_table(df: DataFrame, database: Database, table: str) -> None:
    """Write ``df`` to a new table for dashboards that query the database. Fail if the table already exists."""
    df.write.format("jdbc").options(**database.write_options(table)).save()
