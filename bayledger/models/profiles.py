"""Similarity search and clustering of car parks across centres by hourly fill profile."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    struct,
)

from bayledger.operators.neighbours import find_nearest_neighbours
from bayledger.operators.readings import PROFILE_HOURS, build_fill_profiles
from bayledger.schemas import CAR_PARK_KEYS
from bayledger.workspace import materialise, run_concurrently


def find_similar_car_parks(
    parking: DataFrame, n_peers: int = 5, approx_factor: float = 1.1
) -> DataFrame:
    """Find each car park's approximate nearest neighbours at other centres, by fill profile.

    Reported distances are exact, and at most ``approx_factor`` times the optimum for their rank.
    """
    points = build_fill_profiles(parking).select(
        struct(*CAR_PARK_KEYS).alias("id"),
        col("centre_id").alias("group"),
        col("profile").alias("vector"),
    )
    return find_nearest_neighbours(points, n_peers, approx_factor).select(
        "id.*",
        col("rank").alias("peer_rank"),
        col("peer.centre_id").alias("peer_centre_id"),
        col("peer.car_park").alias("peer_car_park"),
        "distance",
    )


def cluster_car_parks(
    parking: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Return each car park's k-means cluster and its distance from the cluster centroid.

    k-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is kept.
    Clusters are numbered in ascending order of mean fill.
    """
    assigned = _with_cluster_id(
        materialise(build_fill_profiles(parking), "profiles"), n_clusters, n_init
    )
    fills = [col("profile")[i] for i in range(len(PROFILE_HOURS))]
    centroids = assigned.groupBy("cluster_id").agg(
        array(*map(avg, fills)).alias("mean")
    )
    squared_diffs = [(fill - col("mean")[i]) ** 2 for i, fill in enumerate(fills)]
    # Safe to broadcast: there are only n_clusters centroids, regardless of data size.
    return assigned.join(broadcast(centroids), "cluster_id").select(
        *CAR_PARK_KEYS,
        (sum(fills) / len(fills)).alias("mean_fill"),
        "cluster_id",
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def _with_cluster_id(points: DataFrame, n_clusters: int, n_init: int) -> DataFrame:
    # Spark's k-means fails unless it finds n_clusters distinct initial centroids. With at most that
    # many distinct profiles, each becomes its own cluster; otherwise use one init step per cluster.
    distinct_profiles = [
        row.profile for row in points.select("profile").distinct().take(n_clusters + 1)
    ]
    if len(distinct_profiles) <= n_clusters:
        centroids = lit(sorted(distinct_profiles, key=sum)).cast("array<array<double>>")
        return points.withColumn(
            "cluster_id", (array_position(centroids, col("profile")) - 1).cast("int")
        )

    points = points.withColumn("features", array_to_vector(col("profile")))
    k_means = partial(KMeans, k=n_clusters, initSteps=n_clusters, maxIter=100, tol=1e-3)
    estimators = [k_means(seed=seed) for seed in range(n_init)]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_ranks = (
        np.sum(best_model.clusterCenters(), axis=1).argsort().argsort().tolist()
    )
    return best_model.transform(points).withColumn(
        "cluster_id", lit(cluster_ranks)[col("prediction")]
    )
