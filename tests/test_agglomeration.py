import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.kernels.linkage import merge_closest_pairs
from reelmine.operators.clustering import waves
from reelmine.operators.clustering.agglomerate import agglomerate, agglomerate_by_group
from reelmine.operators.clustering.clusters import singleton_clusters
from reelmine.operators.clustering.tree import MergeTree
from reelmine.queries.clustering import agglomerate_embeddings
from reelmine.sinks.versions import Table, VersionedFolder
from tests import brute_force
from tests.awkward import write_dataset
from tests.support import assert_same_rows, collect_rows, stopping_at, stored, watching

POINTS = "point_id bigint, features array<double>"


def create_singleton_clusters(spark, points):
    return singleton_clusters(
        stored(spark, enumerate(np.asarray(points, float).tolist()), POINTS)
    )


def expected_merges(points):
    return brute_force.merges(range(len(points)), points)


def generate_blobs(seed, n, dims=2):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, dims)) + 3 * rng.integers(0, 3, (n, 1))).round(2)


def test_merge_distances_can_be_non_monotonic(spark):
    points = [(0, 0), (2, 0), (1, 1.8), (10, 10), (10, 11), (20, 0)]
    tree = agglomerate(create_singleton_clusters(spark, points), k=1)
    assert_same_rows(
        tree.merges.select("step", "a", "b", "sq_dist"),
        [
            (1, 3, 4, 1.0),
            (2, 0, 1, 4.0),
            (3, 0, 2, 3.24),
            (4, 0, 3, 179.01),
            (5, 0, 5, 257.9536),
        ],
    )
    assert_same_rows(
        tree.cut(3).clusters(), [(0, 3, [3, 1.8]), (3, 2, [20, 21]), (5, 1, [20, 0])]
    )
    assert tree.cut(7).merges.isEmpty()


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 160),
    st.integers(1, 4),
    st.sampled_from([3, 8, 500]),
)
def test_single_task_merges_match_brute_force(seed, n, dims, n_values):
    points = np.random.default_rng(seed).integers(0, n_values, (n, dims)) / 10
    actual = [
        merge[:4]
        for merge in merge_closest_pairs(np.arange(n), np.ones(n, int), points)
    ]
    assert actual == [step[1:] for step in expected_merges(points)]


@pytest.mark.parametrize(
    "points",
    [
        generate_blobs(0, 300),
        generate_blobs(1, 150, dims=4),
        np.array([(x, y) for x in range(12) for y in range(10)]),
        np.random.default_rng(2).permutation(
            np.vstack([generate_blobs(2, 100), np.ones((50, 2))])
        ),
    ],
    ids=["blobs", "four_dimensions", "lattice_of_ties", "a_third_are_copies"],
)
def test_distributed_merges_match_sequential_merges(spark, at_scale, points):
    tree = agglomerate(create_singleton_clusters(spark, points), k=1)
    assert_same_rows(tree.merges.drop("sums"), expected_merges(points))


def test_narrow_margin_accepts_fewer_merges_but_stays_correct(spark, at_scale):
    points = np.random.default_rng(3).random((500, 2))
    merges_df, n_reported = waves.merge_wave(
        create_singleton_clusters(spark, points), len(points), margin=1.0
    )
    accepted_merges = collect_rows(merges_df.orderBy("order").select("a", "b"))
    assert 0 < len(accepted_merges) < n_reported
    assert accepted_merges == [
        step[1:3] for step in expected_merges(points)[: len(accepted_merges)]
    ]


def test_assignments_are_correct_when_merge_round_overshoots_large_k(spark, at_scale):
    points = generate_blobs(4, 120)
    leaves_df = (
        create_singleton_clusters(spark, points).select("cluster_id").toDF("leaf")
    )
    assignments_df = agglomerate(
        create_singleton_clusters(spark, points), k=110
    ).assign(leaves_df, "leaf")
    expected = brute_force.assign_clusters(range(120), expected_merges(points)[:10])
    assert_same_rows(assignments_df, expected.items())


def test_interrupted_run_resumes_from_checkpointed_merges(spark, at_scale, tmp_path):
    points = generate_blobs(5, 130)
    checkpoint_dir = str(tmp_path)
    with stopping_at(waves, "merge_wave", call=2):
        agglomerate(create_singleton_clusters(spark, points), 1, checkpoint_dir)
    resumed_tree = agglomerate(
        create_singleton_clusters(spark, points), 1, checkpoint_dir
    )
    assert_same_rows(resumed_tree.merges.drop("sums"), expected_merges(points))
    assert (
        sum(
            version.notes["rows"]
            for version in VersionedFolder(spark, checkpoint_dir).committed()
        )
        == 129
    )
    subset_tree = agglomerate(
        create_singleton_clusters(spark, points[:9]), 1, checkpoint_dir
    )
    assert_same_rows(subset_tree.merges.drop("sums"), expected_merges(points[:9]))


def test_long_merge_chains_resolve_across_partitions(spark):
    merges_df = (
        spark.range(1, 40).selectExpr("id - 1 AS a", "id AS b").repartition(8, "b")
    )
    assignments_df = MergeTree(None, 40, merges_df).assign(spark.range(40), "id")
    assert_same_rows(assignments_df, [(i, 0) for i in range(40)])


def test_rejects_k_of_zero(spark):
    with pytest.raises(ValueError, match="at least 1"):
        agglomerate(create_singleton_clusters(spark, [(0,)]), k=0)


@pytest.mark.parametrize("dims", [2, 30])
def test_overloaded_tiles_do_not_affect_merges(spark, at_scale, monkeypatch, dims):
    monkeypatch.setattr(waves, "MAX_TILE_LOAD", 100 if dims == 30 else 45)
    points = generate_blobs(6, 200 if dims == 30 else 100, dims)
    tree = agglomerate(create_singleton_clusters(spark, points), k=1)
    assert_same_rows(tree.merges.drop("sums"), expected_merges(points))


def test_zero_distance_ties_merge_smaller_ids_before_many_duplicates(spark):
    grid = [(10.0 + i // 100, 10.0 + i % 100) for i in range(12_000)]
    points = [(0, 0), (1e-5, 0), *[(5, 5)] * 4100, *grid]
    tree = agglomerate(create_singleton_clusters(spark, points), k=len(points) - 4100)
    expected = [(1, 0, 1), *((step, 2, step + 1) for step in range(2, 4101))]
    assert_same_rows(tree.merges.select("step", "a", "b"), expected)


def test_near_duplicate_merges_in_order_among_exact_duplicates(spark, at_scale):
    points = np.array([(1.0, 1.0), (4.0, 4.0)] * 35)
    points[20] += 1e-5
    tree = agglomerate(create_singleton_clusters(spark, points), k=1)
    assert_same_rows(tree.merges.drop("sums"), expected_merges(points))


def test_resumes_after_crash_during_final_merges(spark, tmp_path):
    clusters_df = create_singleton_clusters(spark, generate_blobs(7, 4000))
    checkpoint_dir = str(tmp_path)
    with stopping_at(Table, "add"):
        agglomerate(clusters_df, 1, checkpoint_dir)
    resumed_merges_df = agglomerate(clusters_df, 1, checkpoint_dir).merges
    row_counts = [
        version.notes["rows"]
        for version in VersionedFolder(spark, checkpoint_dir).committed()
    ]
    assert len(row_counts) > 1 and sum(row_counts) == 3999
    assert_same_rows(
        resumed_merges_df, collect_rows(agglomerate(clusters_df, 1).merges)
    )


def assert_groups_are_exact(spark, points, groups, k):
    rows = zip(range(len(points)), points.tolist(), groups.tolist())
    expected = []
    for group in set(groups.tolist()):
        ids = np.flatnonzero(groups == group).tolist()
        steps = brute_force.merges(ids, points[ids])[: max(len(ids) - k, 0)]
        roots = brute_force.assign_clusters(ids, steps)
        expected += [
            (i, group, root, [*roots.values()].count(root)) for i, root in roots.items()
        ]
    result = agglomerate_by_group(
        stored(spark, rows, f"{POINTS}, site bigint"), "site", k
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("k", [3, 67])
def test_small_and_large_groups_are_clustered_independently(spark, at_scale, k):
    assert_groups_are_exact(
        spark, generate_blobs(8, 160), np.repeat([5, 6, 7, 8], [70, 65, 23, 2]), k
    )


def test_large_groups_share_merge_rounds(spark, at_scale):
    with watching(waves, "merge_wave") as merge_rounds:
        assert_groups_are_exact(
            spark, generate_blobs(9, 20 * 64), np.tile(np.arange(20), 64), 3
        )
    assert len(merge_rounds) <= 10


def test_large_group_of_duplicates_yields_k_clusters(spark, at_scale):
    points = np.vstack([np.ones((70 + 30, 2)), generate_blobs(10, 50)])
    assert_groups_are_exact(spark, points, np.repeat([1, 2], [70, 80]), 3)


@pytest.mark.parametrize("first_iterations", [20, 1])
def test_embedding_clusters_match_brute_force_over_stable_micro_clusters(
    spark, data_root, monkeypatch, first_iterations
):
    monkeypatch.setattr(
        "reelmine.operators.clustering.micro.FIRST_ITERATIONS", first_iterations
    )
    data_dir = data_root / "sf0.01"
    result = agglomerate_embeddings(spark, str(data_dir)).toPandas()
    joined_pdf = pd.read_parquet(data_dir / "embeddings.parquet").merge(
        result, how="left"
    )
    vectors_pdf = pd.DataFrame(np.stack(joined_pdf.embedding).astype(float))
    micro_clusters = vectors_pdf.groupby(joined_pdf.micro_id)
    assert 32 <= micro_clusters.ngroups <= 256
    assert (
        joined_pdf.groupby("micro_id").vec_id.transform("min") == joined_pdf.micro_id
    ).all()
    sq_dists = np.square(
        vectors_pdf.to_numpy()[:, None] - micro_clusters.mean().to_numpy()
    ).sum(axis=2)
    assert (
        micro_clusters.mean().index[sq_dists.argmin(axis=1)] == joined_pdf.micro_id
    ).mean() >= 0.95
    steps = brute_force.merges(
        micro_clusters.size().index,
        micro_clusters.sum(),
        micro_clusters.size().tolist(),
    )
    expected = brute_force.assign_clusters(micro_clusters.size().index, steps[:-9])
    assert (joined_pdf.micro_id.map(expected) == joined_pdf.cluster_id).all()


def test_few_distinct_embeddings_yield_one_micro_cluster_each(spark, tmp_path):
    rows = [(i, [float(i % 3)] * 64) for i in range(9)]
    rows += [(20, None), (21, [1.0] * 63), (22, [np.nan] * 64), (23, [None] * 64)]
    result = agglomerate_embeddings(
        spark, str(write_dataset(tmp_path, {"embeddings": rows}))
    )
    assert_same_rows(result, [(i, i % 3, i % 3) for i in range(9)])
