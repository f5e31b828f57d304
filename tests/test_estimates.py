import math

import numpy as np

from skyledger.operators.estimates import QUANTILES
from skyledger.queries import regions
from skyledger.queries import sql_parts as sql
from tests.comparison import connect


def assert_quantiles_are_within_a_percent_of_rank(spark, data_dir):
    cursor = connect(data_dir).execute(
        f"""SELECT region_id, {sql.month("fetch_date")}, list_sort(list(temperature))
            FROM {sql.VALID} LEFT JOIN stations USING (station_id) GROUP BY 1, 2"""
    )
    temperatures_by_group = {
        (region, month): temperatures
        for region, month, temperatures in cursor.fetchall()
    }
    estimates = regions.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(temperatures_by_group)
    for row in estimates:
        sorted_values = temperatures_by_group[row.region_id, row.month_start]
        assert row.reading_count == len(sorted_values)
        assert [row[name] for name in QUANTILES] == sorted(
            row[name] for name in QUANTILES
        )
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(sorted_values)), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * len(sorted_values)) + 1,
                len(sorted_values),
            )
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def assert_coverage_is_within_five_percent(spark, data_dir):
    cursor = connect(data_dir).execute(f"""WITH seen AS (
                SELECT fetch_date, station_id, date_trunc('hour', observation_date) AS hour, count(*) AS n
                FROM {sql.VALID} GROUP BY ALL)
            SELECT day, sum(n) FILTER (fetch_date = day), count(DISTINCT station_id) FILTER (fetch_date = day),
                   count(DISTINCT (station_id, hour)) FILTER (fetch_date = day),
                   count(DISTINCT station_id), count(DISTINCT (station_id, hour))
            FROM (SELECT DISTINCT fetch_date AS day FROM seen) JOIN seen ON fetch_date BETWEEN day - 29 AND day
            GROUP BY 1 ORDER BY 1""")
    expected = cursor.fetchall()
    estimated = sorted(regions.approx_station_coverage(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in estimated], [row[2:] for row in expected], rtol=0.05
    )


def test_quantile_estimates(spark, awkward_dir, medium_dir):
    for data_dir in (awkward_dir, medium_dir):
        assert_quantiles_are_within_a_percent_of_rank(spark, data_dir)


def test_coverage_estimates(spark, awkward_dir, medium_dir):
    for data_dir in (awkward_dir, medium_dir):
        assert_coverage_is_within_five_percent(spark, data_dir)
