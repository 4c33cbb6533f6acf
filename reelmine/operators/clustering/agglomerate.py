"""Exact agglomerative clustering with centroid linkage.

The two clusters with the closest centroids are merged until `k` remain. Squared distances are
rounded to nine decimals, ties are broken by smallest id, and a merged cluster keeps the smaller id.

Large inputs are reduced by parallel merge batches, each of which removes a fraction of the
clusters. A single task builds the top of the tree only once the cluster count is known to be small.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, element_at, expr, isnotnull

from reelmine.kernels.linkage import Merge, merge_closest_pairs, find_roots
from reelmine.operators.clustering import waves
from reelmine.operators.clustering.clusters import (
    MERGE_COLUMNS,
    MERGE_SCHEMA,
    apply_merges,
    clusters_from_arrow,
    merges_to_arrow,
    singleton_clusters,
)
from reelmine.operators.clustering.tree import MergeTree
from reelmine.plans.lineage import (
    fingerprint,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    new_scratch_path,
)
from reelmine.plans.ranking import add_row_number, add_group_row_number
from reelmine.plans.skew import repartition_across_cores, skew_join
from reelmine.plans.tasks import union_all
from reelmine.sinks.versions import Table

# Maximum number of clusters to merge in a single task; takes a few megabytes and a few seconds.
TASK_CLUSTERS = 16_000
# In its single-task phase, a resumable run commits half of the remaining merges at a time, with
# this minimum batch size.
MIN_SLICE_MERGES = 1000
# Coordinate offset between groups: larger than any merge distance, and exact in sums and means.
_GROUP_OFFSET = 2.0**500


def agglomerate(clusters: DataFrame, k: int, path: str | None = None) -> MergeTree:
    """Merge (cluster_id, n, sums) rows until at most `k` clusters remain.

    If `path` is set, merges are committed incrementally to a table at that path, and a later run on
    the same input resumes from the committed merges.
    """
    _check_k(k)
    spark = clusters.sparkSession
    leaves, n_leaves = materialize_with_count(
        clusters.select("cluster_id", "n", "sums")
    )
    merge_log = Table(
        spark, path or new_scratch_path(spark), f"step bigint, {MERGE_SCHEMA}"
    )
    input_hash = fingerprint(leaves) if path else None
    version = merge_log.latest()
    can_resume = version is not None and version.notes["run"] == input_hash
    n_merged = (
        version.notes["merges_before"] + version.notes["rows"] if can_resume else 0
    )
    current = apply_merges(leaves, merge_log.read()) if n_merged else leaves
    merger = waves.BatchMerger()

    while (n_remaining := n_leaves - n_merged) > k:
        current = materialize(current) if n_merged else leaves
        if n_remaining <= TASK_CLUSTERS:
            max_merges = (
                max(n_remaining // 2, MIN_SLICE_MERGES) if path else n_remaining
            )
            merges = _finish(
                current, min(n_remaining - k, max_merges), first_step=n_merged + 1
            )
        else:
            dup_merges = None if n_merged else _merge_hot_duplicates(current)
            batch = (
                merger.next_merges(current, n_remaining)
                if dup_merges is None
                else dup_merges
            )
            merges = add_row_number(batch, ["order"], "step", start=n_merged + 1)
        version = (merge_log.add if n_merged else merge_log.replace)(
            merges, run=input_hash, merges_before=n_merged
        )
        n_merged += version.notes["rows"]
        current = apply_merges(current, merge_log.scan(version))
    return MergeTree(leaves, n_leaves, merge_log.read()).cut(k)


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def _take_exactly(n_merges: int, merges: Iterator[Merge]) -> list[Merge]:
    result = list(islice(merges, n_merges))
    if len(result) < n_merges:
        raise OverflowError(
            "these points are too far apart to compare their squared distances"
        )
    return result


def _finish(clusters: DataFrame, n_merges: int, first_step: int) -> DataFrame:
    """Compute the next `n_merges` merges in a single task, for at most `TASK_CLUSTERS` clusters."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, sums = clusters_from_arrow(pa.Table.from_batches(batches))
        merges = _take_exactly(n_merges, merge_closest_pairs(ids, counts, sums))
        steps = pa.array(first_step + np.arange(n_merges))
        yield from merges_to_arrow(merges, sums.shape[1]).append_column(
            "step", steps
        ).to_batches()

    return clusters.coalesce(1).mapInArrow(
        merge_partition, f"{MERGE_SCHEMA}, step bigint"
    )


def _merge_hot_duplicates(clusters: DataFrame) -> DataFrame | None:
    """Return all zero-distance merges if a point has more duplicates than fit in a tile, else None.

    These hot duplicates need no neighbour search: each merges into the duplicate with the smallest
    id. After collapsing them, one merge batch finds the other zero-distance merges, and the two
    sets are interleaved by level. This is exact as long as the batch doesn't involve a collapsed
    point; any that it does involve fall back to the tiled search.
    """
    points = clusters.filter("n = 1").drop("n")
    counts = points.groupBy("sums").agg(
        F.min("cluster_id").alias("a"), count("*").alias("n")
    )
    hot_points, n_hot = materialize_with_count(
        counts.filter(f"n > {waves.TILE_SIZE}").drop("n")
    )
    while n_hot:
        dup_merges = _merge_into_first_point(points, hot_points)
        other_merges = waves.find_zero_distance_merges(
            *materialize_with_count(apply_merges(clusters, dup_merges))
        )
        conflict_ids = other_merges.selectExpr("explode(array(a, b)) AS a")
        hot_points, n_conflict_free = materialize_with_count(
            hot_points.join(conflict_ids, "a", "left_anti")
        )
        if n_conflict_free == n_hot:
            return dup_merges.unionByName(other_merges)
        n_hot = n_conflict_free
    return None


def _merge_into_first_point(points: DataFrame, hot_points: DataFrame) -> DataFrame:
    duplicates = skew_join(points, hot_points, "sums").selectExpr(
        "a", "cluster_id AS b", "sums"
    )
    return (
        add_group_row_number(materialize(duplicates), "a", ["b"], "n")
        .filter("n > 1")
        .selectExpr(
            "a", "b", "0D AS sq_dist", "n", "transform(sums, x -> x * n) AS sums"
        )
        .withColumn("order", expr("struct(struct(sq_dist, a, b) AS level, n)"))
    )


def agglomerate_by_group(points: DataFrame, group_col: str, k: int) -> DataFrame:
    """Run exact agglomerative clustering down to `k` clusters within each group.

    Returns (point_id, `group_col`, cluster_id, cluster_size). Groups under the size limit are
    clustered in parallel, one per UDF call. Larger groups are first reduced to that size in shared
    merge batches, so the number of Spark jobs doesn't grow with the number of groups.
    """
    _check_k(k)
    points = points.filter(isnotnull(group_col)).select(
        "point_id", group_col, "features"
    )
    large_groups, n_large = materialize_with_count(
        _large_groups(points, group_col, k).select(group_col)
    )
    small_group_leaves = singleton_clusters(
        skew_join(points, large_groups, group_col, "left_anti"), group_col
    )
    small_assignments = _cluster_small_groups(small_group_leaves, group_col, k)
    if not n_large:
        return small_assignments

    members, n_members = materialize_with_count(
        skew_join(
            points, add_row_number(large_groups, [group_col], "group_no"), group_col
        )
    )
    offset_features = array_append("features", col("group_no") * _GROUP_OFFSET)
    leaves = singleton_clusters(members.withColumn("features", offset_features))
    tree = MergeTree(leaves, n_members, _shrink_large_groups(leaves, k))
    final_clusters = _cluster_small_groups(
        _with_group_no(tree.clusters()), "group_no", k
    )
    cluster_lookup = final_clusters.selectExpr(
        "point_id AS part_id", "cluster_id", "cluster_size"
    )
    large_assignments = skew_join(
        tree.assign(members, "point_id", "part_id"),
        materialize(cluster_lookup),
        "part_id",
    )
    return small_assignments.unionByName(
        large_assignments.select(*small_assignments.columns)
    )


def _large_groups(clusters: DataFrame, group_col: str, k: int) -> DataFrame:
    return (
        clusters.groupBy(group_col).count().filter(f"count > {max(TASK_CLUSTERS, k)}")
    )


def _with_group_no(clusters: DataFrame) -> DataFrame:
    group_coord = element_at("sums", -1) / col("n")
    return clusters.withColumn("group_no", (group_coord / _GROUP_OFFSET).cast("bigint"))


def _shrink_large_groups(clusters: DataFrame, k: int) -> DataFrame:
    """Return the merges that bring each group within the size limit, leaving at least `k` clusters.

    The last coordinate separates the groups, so one batch over all of them finds each one's merges.
    """
    merger, merge_batches = waves.BatchMerger(), []
    while True:
        keyed_clusters = materialize(_with_group_no(clusters))
        group_sizes, metrics = materialize_with_metrics(
            _large_groups(keyed_clusters, "group_no", k), total=F.sum("count")
        )
        if not metrics["total"]:
            return union_all(merge_batches)
        clusters = materialize(
            skew_join(keyed_clusters, group_sizes, "group_no", "left_semi").drop(
                "group_no"
            )
        )
        dup_merges = None if merge_batches else _merge_hot_duplicates(clusters)
        merges = (
            merger.next_merges(clusters, metrics["total"])
            if dup_merges is None
            else dup_merges
        )
        numbered = add_group_row_number(
            _with_group_no(merges), "group_no", ["order"], "step"
        )
        selected_merges = skew_join(numbered, group_sizes, "group_no").filter(
            f"step <= count - {k}"
        )
        merge_batches.append(
            materialize(selected_merges.select("step", *MERGE_COLUMNS))
        )
        clusters = apply_merges(clusters, merge_batches[-1])


def _cluster_small_groups(clusters: DataFrame, group_col: str, k: int) -> DataFrame:
    """Merge each small group down to `k` clusters.

    Returns one row per input cluster, keyed by its smallest `point_id`.
    """

    def cluster_group(table: pa.Table) -> pa.Table:
        ids, counts, sums = clusters_from_arrow(table)
        merges = _take_exactly(
            max(len(ids) - k, 0), merge_closest_pairs(ids, counts, sums)
        )
        child_ids = np.array([merge.b for merge in merges], np.int64)
        roots = ids.copy()
        roots[ids.searchsorted(child_ids)] = find_roots(
            child_ids, np.array([merge.a for merge in merges], np.int64)
        )
        root_indices = ids.searchsorted(roots)
        sizes = np.bincount(root_indices, counts).astype(np.int64)
        columns = [ids, table[group_col], roots, sizes[root_indices]]
        return pa.table(
            columns, names=["point_id", group_col, "cluster_id", "cluster_size"]
        )

    key_ddl = clusters.select(
        col("cluster_id").alias("point_id"), group_col
    ).schema.toDDL()
    schema = f"{key_ddl}, cluster_id bigint, cluster_size bigint"
    return (
        repartition_across_cores(clusters, group_col)
        .groupBy(group_col)
        .applyInArrow(cluster_group, schema)
    )
