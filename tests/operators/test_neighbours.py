import numpy as np
import pytest

from tests.helpers import rows, table
from threshery.operators.neighbours import find_nearest_neighbours

SCHEMA = "id int, kind string, a double, b double, c double"
FEATURES = ["a", "b", "c"]

RANDOM = np.random.default_rng(10)
# Scattered points, a cluster too dense for the coarse grid cells, and many duplicates of one point.
CANDIDATES = np.vstack(
    [
        RANDOM.standard_t(2, (1500, 3)),
        RANDOM.normal(1, 0.02, (900, 3)),
        np.zeros((1200, 3)),
    ]
)
QUERIES = np.vstack(
    [RANDOM.standard_t(2, (80, 3)), CANDIDATES[1500:1510] + 1e-3, [[1e6, 0, -9]]]
)


def make_points_df(spark, points):
    return table(
        spark,
        [(key, "any", *point) for key, point in enumerate(points.tolist())],
        SCHEMA,
    )


@pytest.mark.parametrize(("slack", "factor"), [(0, 1), (0.05, 1.1)])
def test_matches_are_within_approximation_bound(spark, slack, factor):
    queries_df = make_points_df(spark, QUERIES)
    candidates_df = make_points_df(spark, CANDIDATES)
    matches = find_nearest_neighbours(
        queries_df, candidates_df, "id", FEATURES, slack=slack, factor=factor
    ).collect()
    assert sorted(match.id for match in matches) == list(range(len(QUERIES)))
    for match in matches:
        distances = np.linalg.norm(CANDIDATES - QUERIES[match.id], axis=1)
        assert match.distance == pytest.approx(distances[match.neighbour_id])
        assert match.distance <= slack + factor * distances.min() + 1e-9


def test_matches_are_restricted_to_same_group(spark, no_broadcasts):
    queries = [
        (1, "x", 0.0, 0.0, 0.0),
        (2, None, 0.0, 0.0, 0.0),
        (3, "alone", 0.0, 0.0, 0.0),
    ]
    candidates = [
        (7, "x", 3.0, 4.0, 0.0),
        (8, None, 0.0, 0.0, 9.0),
        (9, "X", 0.0, 0.0, 0.0),
    ]
    input_dfs = table(spark, queries, SCHEMA), table(spark, candidates, SCHEMA)
    matches_df = find_nearest_neighbours(
        *input_dfs, "id", FEATURES, within=["kind"], carry=["c"]
    )
    assert sorted(rows(matches_df)) == [(1, 0, 5, 7, 0), (2, 0, 9, 8, 9)]
