"""Test nearest-neighbour search and clustering against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, exp, lit, randn

from bayledger.models.profiles import cluster_car_parks
from bayledger.operators.cell_trees import (
    assign_child_cells,
    build_tree_levels,
    assign_root_cell,
)
from bayledger.operators.neighbours import find_nearest_neighbours
from bayledger.plans import estimates
from bayledger.workspace import ScratchSpace
from tests.builders import local_ts, table
from tests.comparison import run_sql

PROFILES_SQL = """
SELECT centre_id, car_park, list(fill ORDER BY h) AS profile
FROM (SELECT centre_id, car_park, hour(retrieved_at) AS h, avg(fill) AS fill
      FROM {{readings}} WHERE h BETWEEN 8 AND 21 GROUP BY ALL)
GROUP BY ALL HAVING count(*) = 14 ORDER BY ALL
"""


@pytest.fixture(scope="module")
def profiles(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, PROFILES_SQL).to_pandas()


def compute_pairwise_distances(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    return np.where(groups[:, None] == groups, np.inf, distances)


def search(spark, vectors, groups, **options) -> pd.DataFrame:
    rows = [
        (i, int(group), v.tolist()) for i, (group, v) in enumerate(zip(groups, vectors))
    ]
    points = spark.createDataFrame(rows, "id INT, group BIGINT, vector ARRAY<DOUBLE>")
    return (
        find_nearest_neighbours(points, **options)
        .toPandas()
        .sort_values(["id", "rank"])
    )


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_search_meets_approximation_bound_with_duplicate_points(spark, slack):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)) * [5, 3, 1, 1, 0.1, 0]
    vectors[::3] = vectors[0]
    groups = np.arange(900) // 5
    exact_distances = compute_pairwise_distances(vectors, groups)

    neighbours = search(spark, vectors, groups, k=5, slack=slack, cell_size=16)

    assert not neighbours.duplicated(["id", "peer"]).any()
    np.testing.assert_allclose(
        neighbours.distance, exact_distances[neighbours.id, neighbours.peer], atol=1e-12
    )
    distances_by_rank = neighbours.distance.to_numpy().reshape(900, 5)
    assert (distances_by_rank <= slack * np.sort(exact_distances)[:, :5] + 1e-12).all()


def test_search_expands_beyond_cell_with_only_same_group_points(spark):
    vectors = np.arange(42.0)[:, None]
    neighbours = search(spark, vectors, np.array([0] * 40 + [1, 2]), k=3, cell_size=4)
    assert neighbours[neighbours.id == 0].peer.tolist() == [40, 41]
    assert neighbours[neighbours.id == 41].peer.tolist() == [40, 39, 38]
    assert len(neighbours) == 40 * 2 + 2 * 3


def test_cells_are_split_until_within_size_limit(spark):
    points = spark.range(20_000).select(
        array(randn(1), exp(3 * randn(2))).alias("vector")
    )
    with ScratchSpace(spark) as scratch:
        assigned_points = scratch.table(assign_root_cell(points), "points")
        levels = build_tree_levels(assigned_points, 16, scratch)
        for trees in levels:
            assigned_points = scratch.table(
                assign_child_cells(assigned_points, trees, lit(0.0), "vector"), "placed"
            )
        cell_sizes = assigned_points.groupBy("cell").count().toPandas()["count"]
    assert len(levels) > 1
    assert cell_sizes.sum() == 20_000 and cell_sizes.max() <= 16


def test_similar_car_parks_are_approximate_nearest_neighbours(
    spark, data_dir, profiles
):
    exact_distances = compute_pairwise_distances(
        np.stack(profiles.profile), profiles.centre_id.to_numpy()
    )
    index_by_key = {
        key: i for i, key in enumerate(zip(profiles.centre_id, profiles.car_park))
    }

    neighbours = estimates.similar_car_parks(spark, data_dir).toPandas()
    neighbours = neighbours.sort_values(["centre_id", "car_park", "peer_rank"])

    query_indices = [
        index_by_key[key] for key in zip(neighbours.centre_id, neighbours.car_park)
    ]
    peer_indices = [
        index_by_key[key]
        for key in zip(neighbours.peer_centre_id, neighbours.peer_car_park)
    ]
    np.testing.assert_allclose(
        neighbours.distance, exact_distances[query_indices, peer_indices]
    )
    distances_by_rank = neighbours.distance.to_numpy().reshape(len(profiles), 5)
    assert (np.diff(distances_by_rank) >= 0).all()
    assert (distances_by_rank <= 1.1 * np.sort(exact_distances)[:, :5] + 1e-12).all()


def test_clusters_converge_with_lower_inertia_than_mean_fill_quartiles(
    spark, data_dir, profiles
):
    vectors = np.stack(profiles.profile)
    assignments = estimates.car_park_profile_clusters(spark, data_dir).toPandas()
    assignments = assignments.sort_values(["centre_id", "car_park"])
    labels = assignments.cluster_id.to_numpy()

    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack([vectors[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(assignments.mean_fill, vectors.mean(axis=1))
    np.testing.assert_allclose(
        assignments.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    quartiles = np.array_split(vectors[vectors.mean(axis=1).argsort()], 4)
    assert (assignments.distance**2).sum() <= 0.7 * sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in quartiles
    )


@pytest.mark.parametrize(
    ("levels", "n_kinds"), [([10] * 30 + [11, 50, 90], 4), ([10, 10, 90], 2)]
)
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, levels, n_kinds):
    rows = [
        (
            centre,
            local_ts(f"2024-01-01 {hour:02}:00:00"),
            "A",
            occupied,
            100 - occupied,
            None,
            None,
        )
        for centre, occupied in enumerate(levels)
        for hour in range(8, 22)
    ]
    incomplete_profile_rows = [
        (99, local_ts("2024-01-01 09:00:00"), "A", 1, 1, None, None)
    ]
    assignments = cluster_car_parks(
        table(spark, "parking_history", rows + incomplete_profile_rows)
    ).toPandas()
    assert len(assignments) == len(levels)
    assert assignments.cluster_id.nunique() == n_kinds
    np.testing.assert_allclose(assignments.distance, 0, atol=1e-12)
