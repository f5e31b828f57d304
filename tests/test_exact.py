"""Verify that the fixed-point optimizations match decimal arithmetic over the full input range."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.functions.exact import fahrenheit_to_celsius, to_hundredths


def generate_temperature_range(spark):
    return spark.range(-1_000_000, 1_000_001).select(
        expr("CAST(id * 0.001 AS DECIMAL(9, 3))").alias("degrees")
    )


def test_to_hundredths_is_exact_despite_cast_to_double(spark):
    is_mismatch = to_hundredths(col("degrees")) != F.round("degrees", 2) * 100
    assert generate_temperature_range(spark).filter(is_mismatch).count() == 0


def test_fahrenheit_to_celsius_rounds_only_once(spark):
    is_mismatch = fahrenheit_to_celsius(col("degrees")) != F.round(
        (col("degrees").cast("decimal(24,12)") - 32) * 5 / 9, 3
    )
    assert generate_temperature_range(spark).filter(is_mismatch).count() == 0
