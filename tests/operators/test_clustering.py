import numpy as np
import pytest

from tests.brute_force import assert_cluster_quality
from tests.helpers import rows, table
from threshery.operators.clustering import kmeans


def cluster(spark, points, k):
    records = [
        (point_id, *point)
        for point_id, point in enumerate(np.asarray(points, float).tolist())
    ]
    clustered = kmeans(
        table(spark, records, "id int, a double, b double"), ["a", "b"], k
    )
    result = np.array(
        sorted(rows(clustered.select("id", "cluster", "distance")))
    ).reshape(-1, 3)
    return result[:, 1].astype(int), result[:, 2]


def test_clusters_are_stable_and_as_compact_as_best_reference_run(spark):
    rng = np.random.default_rng(9)
    points = np.vstack(
        [rng.standard_t(3, size=(6000, 2)), np.zeros((3000, 2)), [[90, -90]]]
    )
    labels, distances = cluster(spark, points, k=8)
    assert_cluster_quality(points, labels, distances, k=8)
    assert len(set(labels[6000:9000])) == 1


def test_single_points_near_many_duplicates_get_separate_clusters(spark):
    labels, distances = cluster(spark, [[0, 0]] * 2000 + [[0, 0.1], [0.1, 0]], k=3)
    assert (len(set(labels)), distances.max()) == (3, pytest.approx(0))


@pytest.mark.parametrize(
    "points", [[], [[1, 1]] * 5, [[0, 0], [0, 1], [0, 1], [5, 5]]], ids=len
)
def test_cluster_count_is_capped_at_distinct_point_count(spark, points):
    labels, distances = cluster(spark, points, k=8)
    assert set(labels) == set(range(len(set(map(tuple, points)))))
    assert distances.tolist() == [0] * len(points)
