"""Coding-style clustering and outlier detection on five numeric metrics per repository."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    log,
    map_from_arrays,
    sqrt,
    stddev_pop,
    struct,
    zeroifnull,
    zip_with,
)

from codecensus.analytics.distribution import NUMERIC_METRICS, compute_numeric_metrics
from codecensus.models.training import SEED, repartition_deterministically
from codecensus.storage.scratch import materialize

NUM_STYLE_CLUSTERS = 5
REPO_STYLES_SCHEMA = "repo_key STRING, cluster_no INT, distance DOUBLE"
# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_THRESHOLD = 20.515

_FEATURE_INDICES = range(len(NUMERIC_METRICS))
# Features have unit variance, so eigenvalues below this are floating-point noise.
_VARIANCE_EPSILON = 1e-10


def build_scaled_profiles(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, features)``: the metrics as z-scores, after log-scaling line count."""
    profiles = compute_numeric_metrics(files).withColumn(
        "numberOfLines", log("numberOfLines")
    )
    moments = profiles.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in NUMERIC_METRICS
        )
    ).first()
    scaled = [
        zeroifnull((col(name) - mean) / stddev) if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            NUMERIC_METRICS, moments, strict=True
        )
    ]
    return profiles.select("repo_key", array(*scaled).alias("features"))


def repo_style_clusters(
    files: DataFrame, n_clusters: int = NUM_STYLE_CLUSTERS
) -> DataFrame:
    """Run k-means and return ``(repo_key, cluster_no, distance)``, measured to the centroid."""
    profiles = build_scaled_profiles(files)
    n_repos = profiles.count()
    if not n_repos:
        return files.sparkSession.createDataFrame([], REPO_STYLES_SCHEMA)
    k_means = KMeans(
        k=n_clusters, seed=SEED, maxIter=100, tol=0.01, predictionCol="cluster_no"
    )
    model = k_means.fit(repartition_deterministically(profiles, n_repos))
    assigned = materialize(model.transform(profiles))

    mean = array(*(avg(col("features")[i]) for i in _FEATURE_INDICES))
    centroids = dict(assigned.groupBy("cluster_no").agg(mean).collect())
    centroid_map = map_from_arrays(lit(list(centroids)), lit(list(centroids.values())))
    squared_diffs = zip_with(
        "features", centroid_map[col("cluster_no")], lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.select("repo_key", "cluster_no", distance.alias("distance"))


def repo_metric_outliers(
    files: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return ``(repo_key, score, is_outlier)`` by squared Mahalanobis distance from the mean."""
    profiles = build_scaled_profiles(files)
    features = [col("features")[i] for i in _FEATURE_INDICES]
    products = profiles.agg(
        *(zeroifnull(avg(a * b)) for a in features for b in features)
    )
    covariance = np.reshape(products.first(), (len(features), len(features)))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    has_variance = eigenvalues > _VARIANCE_EPSILON
    whitening = (eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])).T

    def project_onto(direction: np.ndarray) -> Column:
        return sum(features[i] * float(direction[i]) for i in _FEATURE_INDICES)

    score = sum((project_onto(direction) ** 2 for direction in whitening), lit(0.0))
    scored = profiles.select("repo_key", score.alias("score"))
    return scored.withColumn("is_outlier", col("score") > threshold)
