import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.kernels.boxes import NO_ID
from reelmine.kernels.metrics import NegativeDot, SquaredDistance
from reelmine.kernels.search import TopKCandidates
from reelmine.operators.clustering import distances
from reelmine.operators.nearest import nearest
from tests.support import PAIRS, assert_same_rows, get_executed_plan, stored

POINTS = "point_id bigint, features array<double>"
METRICS = [SquaredDistance(), SquaredDistance(ignored_up_to=0), NegativeDot()]


def generate_edge_case_vectors(rng, n, dims=3):
    """Generate quantised vectors with many ties, ~1/3 duplicates, a zero vector and an outlier."""
    vectors = rng.integers(-6, 7, (n, dims)) / 4
    vectors[rng.random(n) < 1 / 3] = 0.75
    vectors[0], vectors[-1] = 0, 1000
    return vectors


def brute_force_knn(vectors, k, metric, excluded):
    rows = []
    for query_id, vector in enumerate(vectors):
        costs = metric.costs(vector, vectors)
        order = np.argsort(costs, kind="stable")
        candidates = order[costs[order] > metric.ignored_up_to].tolist()
        candidates = [
            other for other in candidates if (query_id, other) not in excluded
        ]
        rows += [
            (query_id, rank, i, float(costs[i]))
            for rank, i in enumerate(candidates[:k], 1)
        ]
    return rows


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 12),
    st.sampled_from(METRICS),
)
def test_single_tile_search_matches_brute_force(seed, n, k, metric):
    rng = np.random.default_rng(seed)
    vectors = generate_edge_case_vectors(rng, n)
    excluded = rng.integers(0, n, (2, 20 * n))
    top_k = TopKCandidates(vectors, k, metric, (np.full(n, np.inf), np.full(n, NO_ID)))
    top_k.search(np.arange(n), vectors, tuple(excluded))
    indices = np.argwhere(top_k.found())
    actual = [
        (row, col + 1, top_k.ids[row, col], top_k.costs[row, col])
        for row, col in indices
    ]
    assert actual == brute_force_knn(vectors, k, metric, set(zip(*excluded.tolist())))


@pytest.mark.parametrize("metric", METRICS, ids=["distance", "apart", "dot"])
def test_multi_tile_search_matches_brute_force(spark, at_scale, metric):
    rng = np.random.default_rng(1)
    vectors = generate_edge_case_vectors(rng, 300)
    excluded = {
        *zip(*rng.integers(0, 300, (2, 3000)).tolist()),
        *((7, i) for i in range(298)),
    }
    points = stored(spark, enumerate(vectors.tolist()), POINTS)
    result = nearest(
        points, points, 4, metric, stored(spark, excluded, PAIRS), skip_self=True
    )
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)
    assert_same_rows(
        result,
        brute_force_knn(vectors, 4, metric, excluded | {(i, i) for i in range(300)}),
    )


def test_closest_distinct_pair_excludes_distances_that_round_to_zero(spark):
    points = stored(
        spark, [(1, [0]), (2, [1e-6]), (3, [5]), (4, [5]), (5, [5.5])], POINTS
    )
    assert_same_rows(
        distances.closest_pairs(points), [("any", 1, 2, 0.0), ("apart", 3, 5, 0.25)]
    )


def test_outlier_distance_overflow_does_not_affect_other_points(spark):
    points = stored(spark, [(1, [1e200]), (2, [1]), (3, [3])], POINTS)
    expected = [(1, 2, np.inf, False), (2, 3, 4.0, True), (3, 2, 4.0, True)]
    assert_same_rows(distances.nearest_neighbors(points), expected)


def test_single_point_has_no_neighbor_and_duplicates_have_no_distinct_pair(spark):
    assert distances.nearest_neighbors(stored(spark, [(1, [0])], POINTS)).isEmpty()
    duplicates = stored(spark, [(i, [2]) for i in (9, 4, 6)], POINTS)
    assert_same_rows(distances.closest_pairs(duplicates), [("any", 4, 6, 0.0)])


@pytest.mark.parametrize("n_centroids", [3, distances.MAX_INLINED_CENTROIDS + 1])
def test_assigns_nearest_centroid_and_breaks_ties_by_smallest_id(spark, n_centroids):
    points = stored(spark, [(i, [i - 2]) for i in range(2 * n_centroids)], POINTS)
    centroids = [(i, [2 * i - 2]) for i in range(n_centroids)]
    centroids = stored(spark, centroids, "cluster_id bigint, centroid array<double>")
    assignments = distances.assign_to_centroids(points, centroids, dims=1).drop(
        "features"
    )
    assert_same_rows(assignments, [(i, i // 2) for i in range(2 * n_centroids)])
