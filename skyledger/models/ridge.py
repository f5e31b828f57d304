"""Ridge regression from Gram matrices. These are additive across periods, so one pass covers every training window."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from skyledger.models.fitting import REG_PARAM


def _design_columns(columns: Sequence[str]) -> list[Column]:
    return [lit(1.0), *map(col, columns)]


def compute_gram_matrices(
    examples: DataFrame, period: Column, features: Sequence[str], label: str
) -> dict[object, np.ndarray]:
    """Compute the Gram matrix of ``[1, *features, label]`` for each calendar ``period``, in ascending order."""
    columns = _design_columns([*features, label])
    product_sums = array(
        *[
            F.sum(left * right)
            for left, right in combinations_with_replacement(columns, 2)
        ]
    )
    gram_matrices = {}
    for period_key, upper_triangle in sorted(
        examples.groupBy(period).agg(product_sums).collect()
    ):
        gram_matrices[period_key] = matrix = np.zeros((len(columns), len(columns)))
        matrix[np.triu_indices(len(columns))] = matrix.T[
            np.triu_indices(len(columns))
        ] = upper_triangle
    return gram_matrices


def fit_ridge(gram_matrices: Sequence[np.ndarray], num_features: int) -> list[float]:
    """Fit the intercept and weights from per-period Gram matrices, scaling the L2 penalty by each feature's variance.

    Constant features get a weight of 0. All coefficients are 0 if there are no training examples.
    """
    if not gram_matrices:
        return [0.0] * (num_features + 1)
    moments = sum(gram_matrices) / sum(gram_matrices)[0, 0]
    means = moments[0, 1:]
    cov = moments[1:, 1:] - np.outer(means, means)
    nonconstant = np.flatnonzero(cov.diagonal()[:-1] > 1e-12 * moments.diagonal()[1:-1])
    cov_xx = cov[np.ix_(nonconstant, nonconstant)]
    weights = np.zeros(num_features)
    weights[nonconstant] = np.linalg.solve(
        cov_xx + REG_PARAM * np.diag(cov_xx.diagonal()), cov[nonconstant, -1]
    )
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]


def predict_ridge(coefs: Column, features: Sequence[str]) -> Column:
    """Compute each row's prediction from a coefficient array returned by :func:`fit_ridge`."""
    return sum(coefs[i] * column for i, column in enumerate(_design_columns(features)))
