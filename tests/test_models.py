"""Trained models outperform their baselines on held-out data, without target leakage."""

import numpy as np
import pytest

from skyledger.models.day_types import QUARTERS
from skyledger.models.delays import forecast_delays
from skyledger.models.fitting import REG_PARAM
from skyledger.models.next_day import (
    backtest_means,
    forecast_means,
    build_mean_examples,
)
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import read_usable_days
from tests.tables import values

NEXT_DAY_JOIN_SQL = f"""FROM {sql.USABLE} a JOIN {sql.USABLE} b ON b.station_id = a.station_id AND b.data_date = a.data_date + 1
    WHERE b.data_date >= DATE '2024-03-26'"""
QUARTER_MEAN_EXPRESSIONS = [
    sql.mean("cents", f"FILTER (hour(clock) // 6 = {i})") + f" AS {name}"
    for i, name in enumerate(QUARTERS)
]


def as_pandas(df):
    return df.toArrow().to_pandas()


def mean_squared_error(predicted, actual) -> float:
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def test_backtest_matches_expanding_window_refit(spark, data_dir):
    daily_df = read_usable_days(spark, data_dir)
    examples_df, feature_cols = build_mean_examples(daily_df)
    pdf = examples_df.toPandas()
    months = np.array([12 * day.year + day.month for day in pdf.target_date])
    design = np.column_stack([np.ones(len(pdf)), pdf[feature_cols]])
    change = pdf.change.to_numpy()
    previous_avg = pdf.previous_avg.to_numpy(float)
    expected = []
    for month in sorted(set(months)):
        train_mask = months < month
        test_mask = months == month
        feature_std = (
            design[train_mask].std(axis=0)
            if train_mask.any()
            else np.zeros(design.shape[1])
        )
        penalty = np.diag(feature_std * np.sqrt(REG_PARAM * train_mask.sum()))
        weights = np.linalg.lstsq(
            np.vstack([design[train_mask], penalty]),
            np.append(change[train_mask], [0] * len(penalty)),
        )[0]
        errors = (
            np.clip(previous_avg + design @ weights, -40, 50) - previous_avg - change
        )[test_mask]
        expected.append(
            (
                train_mask.sum(),
                test_mask.sum(),
                errors.mean(),
                np.sqrt(np.mean(errors**2)),
            )
        )
    actual = values(
        backtest_means(daily_df), "training_days", "forecast_days", "bias", "rmse"
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_backtest_matches_forecast_with_same_cutoff_after_long_gap(spark, medium_dir):
    daily_df = read_usable_days(spark, medium_dir).filter(
        "year(data_date) = 2023 AND month(data_date) IN (1, 6)"
    )
    january, june = sorted(backtest_means(daily_df).collect())
    forecast_pdf = as_pandas(forecast_means(daily_df, june.month_start))
    assert (june.training_days, june.forecast_days) == (
        january.forecast_days,
        len(forecast_pdf),
    )
    assert june.rmse**2 == pytest.approx(
        mean_squared_error(forecast_pdf.predicted_avg, forecast_pdf.actual_avg)
    )
