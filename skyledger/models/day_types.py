"""Clustering of station-days by their mean-centred temperature profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, lit, when

from skyledger.functions.exact import rounded_mean, trunc_divide
from skyledger.models.fitting import MAX_ITERATIONS, warn_unless_converged
from skyledger.operators.intraday import with_local_time
from skyledger.sources.scratch import materialize

# The four quarters of the local day, starting at midnight.
QUARTERS = ("night_avg", "morning_avg", "afternoon_avg", "evening_avg")


def compute_quarter_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean temperature per quarter of the local day, dropping station-days with an empty quarter."""
    quarter = trunc_divide(col("local_hour"), 6)
    return (
        with_local_time(readings, stations)
        .groupBy("station_id", col("fetch_date").alias("data_date"))
        .agg(
            *[
                rounded_mean(when(quarter == i, col("temperature"))).alias(name)
                for i, name in enumerate(QUARTERS)
            ]
        )
        .dropna(subset=QUARTERS)
    )


def _centered_profile() -> list[Column]:
    """Subtract the four-quarter mean from each quarter. Decimal arithmetic keeps identical profiles exactly equal."""
    total = sum(col(name) for name in QUARTERS)
    return [(4 * col(name) - total).cast("double") / 4 for name in QUARTERS]


def cluster_days(
    quarter_means: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Run k-means on the centred profiles and add ``cluster_no``, numbered by increasing centroid amplitude."""
    quarter_means = materialize(quarter_means)
    if quarter_means.isEmpty():
        return quarter_means.withColumn("cluster_no", lit(0))
    profiles = quarter_means.withColumn(
        "features", array_to_vector(array(*_centered_profile()))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01).fit(
        profiles
    )
    warn_unless_converged("the clustering of days", model.summary.numIter)
    amplitudes = [float(centroid @ centroid) for centroid in model.clusterCenters()]
    ids_by_amplitude = sorted(range(len(amplitudes)), key=amplitudes.__getitem__)
    cluster_no = (array_position(lit(ids_by_amplitude), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(profiles).select(
        *quarter_means.columns, cluster_no.alias("cluster_no")
    )


def describe_clusters(clustered_days: DataFrame) -> DataFrame:
    """Return each cluster's size and mean centred profile."""
    means = [
        avg(value).alias(name.replace("_avg", "_shape"))
        for name, value in zip(QUARTERS, _centered_profile())
    ]
    return clustered_days.groupBy("cluster_no").agg(
        count("*").alias("day_count"), *means
    )
