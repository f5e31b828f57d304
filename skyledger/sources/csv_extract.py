"""Read and write CSV extracts of the source table.

The dialect is RFC 4180 with a header, as exported by databases: quotes are doubled, a quoted value may span lines, an
empty field is null and a quoted empty field is an empty string. Multi-line CSV files aren't splittable, so a large
extract should consist of many files. Compression therefore costs no parallelism; uncompressed files are supported too.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.declared import OBSERVATION_COLUMNS, declared_schema

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(
    observations_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write observations to a new folder as CSV that round-trips exactly through :func:`read_extract`.

    ``compression="none"`` writes plain text, which is about ten times the size of the same rows in Parquet.
    """
    observations_df.select(*OBSERVATION_COLUMNS).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        compression=compression,
    ).csv(path)


def read_extract(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read all records with the declared schema. ``raw_record`` holds the text of a malformed record, otherwise null.

    A file whose header doesn't match the schema is rejected.
    """
    return (
        spark.read.schema(f"{declared_schema('observations')}, {RAW_RECORD} string")
        .options(**_CSV_OPTIONS, lineSep=line_sep, multiLine=True, enforceSchema=False)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD)
        # Spark reads any field that equals the null marker as null, quoted or not. With a marker that can't occur,
        # only unquoted empty fields are null.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )
