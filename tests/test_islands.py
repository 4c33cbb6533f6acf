"""Compare island-based cluster merging with sequential merging on synthetic points."""

import numpy as np
import pytest

from reelmine.kernels import islands, linkage
from reelmine.kernels.boxes import BoxTree
from reelmine.operators.clustering import tree, waves
from reelmine.operators.clustering.agglomerate import agglomerate
from reelmine.operators.clustering.clusters import singleton_clusters
from tests import brute_force
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_rows,
    stored,
    watching,
)

POINTS = "point_id bigint, features array<double>"
POINT_GENERATORS = {
    "line": lambda rng: rng.random((1500, 1)) * 300,
    "cloud": lambda rng: rng.normal(size=(2500, 4)),
    "ties": lambda rng: rng.integers(0, 90, (2500, 2)) / 10,
    "copies": lambda rng: np.vstack([rng.normal(size=(1500, 3)), np.zeros((400, 3))]),
    "clump": lambda rng: rng.normal(size=(2000, 2))
    * rng.choice([0.01, 3, 3], (2000, 1)),
    "outlier": lambda rng: np.vstack([rng.normal(size=(600, 2)), [[1e100, 0]]]),
    "many_dimensions": lambda rng: rng.normal(size=(600, 12)) / 4,
}


@pytest.mark.parametrize("max_sq_dist", [0.0, 0.01, 0.5])
@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_island_merges_match_sequential_merges(shape, max_sq_dist):
    rng = np.random.default_rng(0)
    points = rng.permutation(POINT_GENERATORS[shape](rng))
    ids = np.arange(len(points)) * 7 - 99
    counts = rng.integers(1, 4, len(points))
    clusters = ids, counts, points * counts[:, None]
    expected = list(linkage.merge_closest_pairs(*clusters, max_sq_dist))
    actual = islands.merges_within(*clusters, max_sq_dist)
    assert len(actual.a) == len(expected)
    assert all(map(np.array_equal, actual, zip(*expected)))


def test_tile_merger_avoids_neighbor_search_per_merge(spark):
    points = np.random.default_rng(1).random((5000, 3))
    rows = [(i, 1, point, 0) for i, point in enumerate(points.tolist())]
    tile = to_arrow_table(
        rows, "cluster_id bigint, n bigint, sums array<double>, tile bigint"
    )
    with watching(linkage._SortedCentroidIndex, "nearest") as searches:
        merges = waves._make_tile_merger(BoxTree(points, len(points)), 0.005)(tile)
    assert len(searches) < len(merges) / 4


def test_merge_wave_on_large_tiles_merges_most_clusters_in_sequential_order(spark):
    points = np.random.default_rng(2).random((12_000, 2))
    clusters = singleton_clusters(stored(spark, enumerate(points.tolist()), POINTS))
    merges, _ = waves.merge_wave(clusters, len(points), margin=3.0)
    actual = collect_rows(merges.orderBy("order").select("a", "b", "sq_dist", "n"))
    expected = linkage.merge_closest_pairs(
        np.arange(len(points)), np.ones(len(points), int), points
    )
    assert len(actual) > 0.6 * len(points)
    assert actual == [merge[:4] for _, merge in zip(actual, expected)]


def test_assign_levels_resolves_leaf_roots_only_once(spark):
    points = np.random.default_rng(3).random((50, 2))
    levels = {"mid": 4, "fine": 9, "broad": 2}
    merged = agglomerate(
        singleton_clusters(stored(spark, enumerate(points.tolist()), POINTS)), k=2
    )
    with watching(tree, "_roots") as root_mappings:
        assignments = merged.assign_levels(spark.range(50), "id", levels)
    merges = brute_force.merges(range(50), points)
    cuts = [
        brute_force.assign_clusters(range(50), merges[: 50 - k])
        for k in levels.values()
    ]
    assert_same_rows(assignments, [(i, *(cut[i] for cut in cuts)) for i in range(50)])
    assert [mapping.count() for mapping in root_mappings] == [41, 5, 7]
