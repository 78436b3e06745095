"""Segment subscribers by clustering their usage shares across categories."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.session import run_concurrently
from cellfolio.traffic.categories import CATEGORIES
from cellfolio.traffic.usage import count_usage_by_category

Centroids = list[list[float]]


def compute_usage_shares(http: DataFrame, min_records: int = 10) -> DataFrame:
    """Return ``total`` and category shares (``mix``) per MSISDN with enough categorised records."""
    shares = F.array(*(F.col(name) / F.col("total") for name in CATEGORIES))
    active_subscribers = count_usage_by_category(http).filter(
        F.col("total") >= min_records
    )
    return active_subscribers.select("msisdn", "total", shares.alias("mix"))


def fit_centroids(usage_shares: DataFrame, k: int = 6, num_runs: int = 3) -> Centroids:
    """Return up to ``k`` centroids from the lowest-cost of ``num_runs`` seeded k-means runs."""
    if usage_shares.isEmpty():
        return []
    features = usage_shares.select(array_to_vector("mix").alias("features"))
    estimators = (KMeans(k=k, seed=seed, tol=1e-3) for seed in range(num_runs))
    models = run_concurrently(
        usage_shares.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_clusters(usage_shares: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the ``cluster_id`` and Euclidean ``distance`` of each MSISDN's nearest centroid."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("mix", centroid, lambda x, y: F.pow(x - y, 2))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), index.alias("cluster_id"))

    nearest = F.array_min(F.transform(_centroids_literal(centroids), compute_distance))
    return usage_shares.withColumn("nearest", nearest).select(
        "msisdn", "total", "nearest.cluster_id", "nearest.distance"
    )


def describe_clusters(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each cluster's subscriber count and its centroid's usage share per category."""
    centroid = F.get(_centroids_literal(centroids), "cluster_id")
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("subscribers"),
        *(F.get(centroid, index).alias(name) for index, name in enumerate(CATEGORIES)),
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return F.lit(centroids).cast("array<array<double>>")
