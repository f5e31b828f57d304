"""Verify that the SQL comparison helper used by most tests detects small differences."""

import pytest

from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1.26 AS exact, 0.5::DOUBLE AS inexact",
        "SELECT 1.25 AS exact, 0.500001::DOUBLE AS inexact",
        "SELECT 1.25 AS exact, NULL::DOUBLE AS inexact",
        "SELECT 1.25 AS exact, 0.5::DOUBLE AS inexact FROM range(2)",
        "SELECT 1.25 AS exact, 0.5::DOUBLE AS renamed",
    ],
)
def test_detects_mismatch(spark, tmp_path, statement):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.sql("SELECT 1.25 AS exact, 0.5D AS inexact"), statement, str(tmp_path)
        )
