"""Join helpers match the equivalent Spark joins, with and without broadcasting."""

import pytest
from pyspark.sql.functions import col, expr, lit

from skyledger.operators import joins
from tests.tables import assert_same_rows


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def route(request, limit_broadcasts, monkeypatch):
    if request.param != "broadcast":
        limit_broadcasts("-1")
        monkeypatch.setattr(joins, "BUSY_KEY_SAMPLE", 0.05)


@pytest.fixture
def rows(spark):
    """Skewed input: hot key 2 is in the lookup table, hot key 7 is not, and many keys are null."""
    key = expr(
        "CASE id % 6 WHEN 0 THEN 2 WHEN 1 THEN 2 WHEN 2 THEN 7 WHEN 3 THEN NULL ELSE id END"
    )
    return spark.range(1200).select(key.alias("key"), "id")


@pytest.fixture
def table(spark):
    return spark.range(0, 1000, 2).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )


def test_skew_safe_left_join_matches_builtin_left_join(route, rows, table):
    assert_same_rows(
        joins.skew_safe_left_join(rows, table, "key"), rows.join(table, "key", "left")
    )


def test_semi_and_anti_joins_match_builtin_joins(route, rows, table):
    keys_df = table.select("key")
    assert_same_rows(
        joins.semi_join(rows, keys_df), rows.join(keys_df, "key", "left_semi")
    )
    assert_same_rows(
        joins.anti_join(rows, keys_df), rows.join(keys_df, "key", "left_anti")
    )


def test_anti_join_supports_composite_keys(route, rows, table):
    rows = rows.withColumn("odd", col("id") % 2)
    keys_df = table.select("key", lit(1).cast("long").alias("odd"))
    assert_same_rows(
        joins.anti_join(rows, keys_df),
        rows.join(keys_df, keys_df.columns, "left_anti").select(rows.columns),
    )


def test_string_length_counts_toward_broadcast_threshold(spark, limit_broadcasts):
    limit_broadcasts("1KB")
    assert joins.fits_broadcast(spark.range(10).withColumn("text", lit("short")))
    assert not joins.fits_broadcast(
        spark.range(10).withColumn("text", lit("long" * 50))
    )
