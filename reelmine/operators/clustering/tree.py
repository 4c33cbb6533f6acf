"""A merge tree (dendrogram) that can be cut into any number of clusters."""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from reelmine.kernels.linkage import find_roots
from reelmine.operators.clustering.clusters import apply_merges
from reelmine.plans.lineage import materialize, materialize_with_metrics
from reelmine.plans.skew import skew_join


@dataclass(frozen=True)
class MergeTree:
    """The `n_leaves` initial clusters and their `merges`, numbered by a 1-based `step`."""

    leaves: DataFrame
    n_leaves: int
    merges: DataFrame

    def cut(self, k: int) -> "MergeTree":
        """Return the tree without the merges that would leave fewer than `k` clusters."""
        merges = self.merges.filter(col("step") <= self.n_leaves - k)
        return MergeTree(self.leaves, self.n_leaves, merges)

    def clusters(self) -> DataFrame:
        """Return (cluster_id, n, sums) for the clusters remaining after all merges."""
        return apply_merges(self.leaves, self.merges)

    def assign(
        self, rows: DataFrame, leaf_col: str, name: str = "cluster_id"
    ) -> DataFrame:
        """Add a column `name` with the final cluster id of the leaf cluster in `leaf_col`."""
        roots = _roots(self.merges).toDF(leaf_col, "_root")
        joined = skew_join(rows, roots, leaf_col, "left")
        return joined.select(*rows.columns, coalesce("_root", leaf_col).alias(name))

    def assign_levels(
        self, rows: DataFrame, leaf_col: str, levels: dict[str, int]
    ) -> DataFrame:
        """Run `assign` for each cut in `levels`, which maps column names to cluster counts.

        Only the finest cut is resolved from the leaves. Coarser cuts apply the later merges to it.
        """
        finest = max(levels, key=levels.get)
        assigned = self.cut(levels[finest]).assign(rows, leaf_col, finest)
        for name, k in levels.items():
            if name != finest:
                later_merges = self.cut(k).merges.filter(
                    col("step") > self.n_leaves - levels[finest]
                )
                assigned = replace(self, merges=later_merges).assign(
                    assigned, finest, name
                )
        return assigned.select(*rows.columns, *levels)


def _roots(merges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each merged cluster to its root, using pointer doubling.

    Paths are first compressed within each Arrow batch, which avoids most of the self-joins.
    """

    def compress_paths(batch: pa.RecordBatch) -> pa.RecordBatch:
        parents = find_roots(batch["b"].to_numpy(), batch["a"].to_numpy())
        return pa.record_batch({"member": batch["b"], "parent": parents})

    edges = materialize(
        merges.select("a", "b").mapInArrow(
            lambda batches: map(compress_paths, batches), "member bigint, parent bigint"
        )
    )
    while True:
        with_grandparents, metrics = materialize_with_metrics(
            skew_join(edges, edges.toDF("parent", "grandparent"), "parent", "left"),
            n_moved=count("grandparent"),
        )
        if not metrics["n_moved"]:
            return edges
        edges = with_grandparents.selectExpr(
            "member", "coalesce(grandparent, parent) AS parent"
        )


def with_cluster_size(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add `cluster_size` by joining to `clusters` on `cluster_id`."""
    sizes = clusters.selectExpr("cluster_id", "n AS cluster_size")
    return skew_join(assigned, sizes, "cluster_id").select(
        *assigned.columns, "cluster_size"
    )
