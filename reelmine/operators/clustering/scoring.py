"""Clustering evaluation metrics over member rows of (cluster_id, point_id, features, label).

Labels are compared by exact match, and rows with a null label are treated as unlabelled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from reelmine.functions.numbers import round9
from reelmine.functions.vectors import elementwise, sum_over_dims
from reelmine.operators.clustering.tree import MergeTree
from reelmine.plans.lineage import materialize_with_metrics
from reelmine.plans.ranking import add_row_number
from reelmine.plans.skew import skew_join


def label_counts(members: DataFrame) -> DataFrame:
    """Return the contingency table of clusters and labels as (cluster_id, label, n)."""
    labelled = members.filter("label IS NOT NULL")
    return labelled.groupBy("cluster_id", "label").agg(count("*").alias("n"))


def label_summary(members: DataFrame) -> DataFrame:
    """Return (cluster_id, n_labelled, majority_label, n_wrong), breaking ties by smallest label."""
    return (
        label_counts(members)
        .groupBy("cluster_id")
        .agg(
            expr("sum(n) AS n_labelled"),
            expr("min(struct(-n, label)).label AS majority_label"),
            expr("sum(n) - max(n) AS n_wrong"),
        )
    )


def flag_misassigned_members(members: DataFrame) -> DataFrame:
    """Add `cluster_size`, `cluster_label` and a `misassigned` flag to labelled members."""
    return skew_join(members, label_summary(members), "cluster_id").selectExpr(
        *members.columns,
        "n_labelled AS cluster_size",
        "majority_label AS cluster_label",
        "label != majority_label AS misassigned",
    )


def cluster_profiles(members: DataFrame, dims: int) -> DataFrame:
    """Return each cluster's `n`, `centroid` and `label_summary` columns.

    Also adds `cluster_no`, a row number ordered by cluster id, and the overall `total_wrong`.
    """
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("n"), elementwise("avg(features[{i}])", dims).alias("centroid")
    )
    profiles, metrics = materialize_with_metrics(
        cluster_stats.join(label_summary(members), "cluster_id", "left").fillna(
            0, ["n_labelled", "n_wrong"]
        ),
        total_wrong=F.sum("n_wrong"),
    )
    numbered = add_row_number(profiles, ["cluster_id"], "cluster_no")
    return numbered.withColumn(
        "total_wrong", lit(metrics["total_wrong"]).cast("bigint")
    )


def sweep_cluster_counts(
    points: DataFrame, tree: MergeTree, max_k: int, dims: int
) -> DataFrame:
    """Return (k, n_clusters, largest, n_wrong, sse) for each cut of `tree` from 1 to `max_k`.

    Points are assigned once, at `max_k`; coarser cuts are derived from the last `max_k - 1` merges.
    """
    last_merges = tree.merges.filter(col("step") > tree.n_leaves - max_k).select(
        "step", "a", "b"
    )
    merge_by_k = {tree.n_leaves - step: (a, b) for step, a, b in last_merges.collect()}
    root_by_id, remappings = {}, []
    for k in sorted(merge_by_k, reverse=True):
        a, b = merge_by_k[k]
        root_by_id = {
            child: a if root == b else root for child, root in root_by_id.items()
        } | {b: a}
        remappings += [(k, child, root) for child, root in root_by_id.items()]
    remappings = points.sparkSession.createDataFrame(
        remappings, "k int, finest bigint, moved_to bigint"
    )
    members = (
        tree.cut(max_k)
        .assign(points, "point_id", "finest")
        .withColumn("k", expr(f"explode(sequence(1, {max_k}))"))
        .join(broadcast(remappings), ["k", "finest"], "left")
        .withColumn("cluster_id", expr("struct(k, coalesce(moved_to, finest))"))
    )
    variances = members.groupBy("cluster_id").agg(
        count("*").alias("n"),
        sum_over_dims("var_pop(features[{i}])", dims).alias("variance"),
    )
    return (
        variances.join(label_summary(members), "cluster_id", "left")
        .groupBy("cluster_id.k")
        .agg(
            count("*").cast("int").alias("n_clusters"),
            F.max("n").alias("largest"),
            expr("coalesce(sum(n_wrong), 0) AS n_wrong"),
            round9(expr("sum(n * variance)")).alias("sse"),
        )
    )
