"""Read corpus tables from a directory on any Spark-supported file system."""

from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``.

    Also caps the Arrow batches sent to Python at 8 MB unless the session already sets a limit. With Spark's default,
    each task holds several off-heap copies of a 64 MB batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8000000")
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
