"""Helpers for fitting Spark ML models on named columns, with a fallback for empty training data."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

log = logging.getLogger(__name__)

# A small L2 penalty keeps the solution unique and finite when features are collinear or classes are separable.
REG_PARAM = 1e-3
NUM_HASHED_FEATURES = 2048

# Only a safeguard against non-convergence; a typical fit reaches its tolerance within a few dozen iterations.
MAX_ITERATIONS = 1000


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def warn_unless_converged(model_name: str, iterations: int) -> None:
    """Log a warning if a fit stopped at :data:`MAX_ITERATIONS` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        log.warning("%s has not converged after %d iterations", model_name, iterations)


def fit_predict_probability(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression on a boolean ``label`` and add the predicted probability to ``test_df`` as ``chance``.

    The probability is 0.5 if ``train_df`` is empty. String features are treated as categorical. Hashing them avoids
    an extra pass to build a vocabulary and handles unseen values.
    """
    if train_df.isEmpty():
        return test_df.withColumn("chance", lit(0.5))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    examples = hasher.transform(train_df).select(
        "features", col(label).cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(examples)
    warn_unless_converged(f"the model of {label}", model.summary.totalIterations)
    return model.transform(hasher.transform(test_df)).select(
        *test_df.columns, vector_to_array(col("probability"))[1].alias("chance")
    )
