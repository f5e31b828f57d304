"""Regressions computed from Spark aggregates match NumPy's least-squares solutions."""

import numpy as np

from skyledger.queries import sql_parts as sql
from skyledger.queries.climate import seasonal_curve_fit
from skyledger.queries.planning import energy_demand_model
from tests.comparison import connect
from tests.tables import make_constant_day, write_tables


def test_seasonal_curve_fit_matches_numpy(spark, data_dir):
    series = connect(data_dir).execute(
        f"""SELECT station_id, list([(record_date - DATE '2020-01-01') / 365.25, mean_cents / 100]::DOUBLE[])
            FROM {sql.ARCHIVE_DAYS} GROUP BY 1 HAVING count(*) >= 730 ORDER BY 1"""
    )
    expected = []
    for station_id, points in series.fetchall():
        years, means = np.array(points).T
        design = np.column_stack(
            [
                np.ones_like(years),
                years,
                np.cos(2 * np.pi * years),
                np.sin(2 * np.pi * years),
            ]
        )
        weights, (residual_sum_squares,), *_ = np.linalg.lstsq(design, means)
        expected.append(
            [
                station_id,
                len(years),
                *weights,
                np.sqrt(residual_sum_squares / len(years)),
            ]
        )
    assert expected
    np.testing.assert_allclose(
        sorted(seasonal_curve_fit(spark, data_dir).collect()),
        expected,
        rtol=1e-9,
        atol=1e-9,
    )


def test_energy_demand_model_matches_numpy(spark, data_dir):
    series = connect(data_dir).execute(
        f"""SELECT meter_id, list([avg_temperature, kwh]::DOUBLE[])
            FROM {sql.METER_DAYS} JOIN {sql.USABLE} USING (station_id, data_date)
            GROUP BY 1 HAVING count(*) >= 14 ORDER BY 1"""
    )
    expected = []
    for meter_id, points in series.fetchall():
        means, kwh = np.array(points).T
        design = np.column_stack(
            [np.ones_like(means), np.maximum(15 - means, 0), np.maximum(means - 25, 0)]
        )
        expected.append(
            [
                meter_id,
                len(kwh),
                *np.linalg.solve(
                    design.T @ design + np.diag([0, 1, 1]), design.T @ kwh
                ),
            ]
        )
    assert expected
    np.testing.assert_allclose(
        sorted(energy_demand_model(spark, data_dir).collect()),
        expected,
        rtol=1e-9,
        atol=1e-9,
    )


def test_constant_temperature_yields_zero_slopes(spark, tmp_path):
    days = [f"2024-01-{day:02d}" for day in range(1, 15)]
    usage = [
        {"meter_id": 1, "station_id": 1, "usage_date": day, "kwh": i}
        for i, day in enumerate(days)
    ]
    observations = [row for day in days for row in make_constant_day(day, "3.33")]
    (fit,) = energy_demand_model(
        spark, write_tables(tmp_path, observations=observations, energy_usage=usage)
    ).collect()
    assert (round(fit.base_kwh, 9), fit.heating_slope, fit.cooling_slope) == (
        6.5,
        0.0,
        0.0,
    )
