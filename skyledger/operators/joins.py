"""Joins between a large, skewed table and a lookup table with one row per key.

Spark only broadcasts automatically when it can estimate a side's size in advance, and it won't split a skewed join
whose partitioning is reused by the next aggregation. These helpers measure the data instead, so calling them triggers a
small Spark job.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.sources.scratch import materialize

# Maximum number of hot keys that bypass the shuffle, and the fraction of rows sampled to detect them.
BUSY_KEYS = 10_000
BUSY_KEY_SAMPLE = 0.001

_FIELD_BYTES = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Parse the session's broadcast threshold (e.g. ``10MB``) into bytes. Negative means broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return _get_broadcast_threshold(spark) >= 0


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(2 * _FIELD_BYTES),
        )
    if isinstance(data_type, ArrayType):
        header = lit(2 * _FIELD_BYTES).cast("bigint")
        total = aggregate(
            value,
            header,
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
        return coalesce(total, header)
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES
    return lit(_FIELD_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the current estimated size of ``df`` is within the broadcast threshold. Maps are not supported."""
    row_bytes = _estimate_bytes(struct(*df.columns), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the threshold; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def _find_hot_keys(df: DataFrame, key: list[str]) -> DataFrame:
    counts = (
        df.select(key).dropna().sample(BUSY_KEY_SAMPLE, seed=1).groupBy(key).count()
    )
    return (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"), *key)
        .limit(BUSY_KEYS)
        .select(key)
    )


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, *key_columns: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which must have unique keys, without sending a hot key to a single task.

    A small lookup table is broadcast in full. For a large one, only the hot key entries are broadcast: rows with hot
    or null keys avoid the shuffle, and the rest use a shuffle join. Hot key detection only affects the join strategy
    for a row, never the result. Both DataFrames are scanned more than once.
    """
    key = list(key_columns)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    hot_lookup = broadcast(
        materialize(_find_hot_keys(df, key).join(lookup, key, "left"))
    )
    is_hot_or_null = reduce(
        or_, [col(column).isNull() for column in key], col("is_busy")
    )
    broadcast_joined = (
        df.join(hot_lookup.withColumn("is_busy", lit(True)), key, "left")
        .filter(is_hot_or_null)
        .drop("is_busy")
    )
    shuffle_joined = (
        df.dropna(subset=key)
        .join(hot_lookup.select(key), key, "left_anti")
        .join(lookup, key, "left")
    )
    return broadcast_joined.unionByName(shuffle_joined)


def _filter_by_membership(
    df: DataFrame, keys: DataFrame, keep_matches: bool
) -> DataFrame:
    flagged = skew_safe_left_join(
        df, keys.withColumn("is_listed", lit(True)), *keys.columns
    )
    return flagged.filter(col("is_listed").isNotNull() == keep_matches).select(
        *df.columns
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all its columns. ``keys`` must have no duplicates."""
    return _filter_by_membership(df, keys, True)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that :func:`semi_join` excludes, including those with a null key."""
    return _filter_by_membership(df, keys, False)
