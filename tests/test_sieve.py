"""The Bloom filter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql.functions import col

from skyledger.functions.bits import bitset_agg
from skyledger.operators import sieve
from tests.tables import assert_same_rows

ROW_COUNT = 32_000
MATCH_PREDICATE = "pmod(hash(id), 10) = 0"


@pytest.fixture
def rows(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id", "id div 64 - 250 AS key", "CAST(id % 64 AS INT) AS number"
    )


@pytest.fixture
def sets(rows):
    """Bitsets built from the matching rows. Most keys have multiple bitsets."""
    return (
        rows.filter(MATCH_PREDICATE)
        .groupBy("key", col("id") % 3)
        .agg(bitset_agg(col("number")).alias("numbers"))
    )


def sift(rows, bitsets_df):
    return sieve.bloom_filter_rows(rows, col("number"), bitsets_df, "numbers", "key")


@pytest.mark.parametrize("key_type", ["long", "int"])
def test_keeps_matching_rows_and_duplicates_with_few_false_positives(
    rows, sets, key_type
):
    duplicated_df = rows.union(rows)
    filtered_df = sift(duplicated_df, sets.withColumn("key", col("key").cast(key_type)))
    assert_same_rows(
        filtered_df.filter(MATCH_PREDICATE), duplicated_df.filter(MATCH_PREDICATE)
    )
    assert filtered_df.filter(f"NOT {MATCH_PREDICATE}").count() < 0.08 * 2 * ROW_COUNT


def test_saturated_bloom_filter_has_no_false_negatives(rows, sets, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    assert_same_rows(
        sift(rows, sets).filter(MATCH_PREDICATE), rows.filter(MATCH_PREDICATE)
    )


def test_empty_bloom_filter_rejects_all_rows(rows, sets):
    assert sift(rows, sets.limit(0)).isEmpty()
