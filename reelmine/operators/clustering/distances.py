"""Distance matrices, nearest neighbours and closest pairs.

All distances are squared Euclidean, rounded to nine decimals. Ties are broken by smallest id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from reelmine.functions.numbers import round9
from reelmine.functions.vectors import elementwise, squared_distance
from reelmine.kernels.metrics import SquaredDistance
from reelmine.operators.clustering.clusters import centroid
from reelmine.operators.nearest import nearest
from reelmine.plans.lineage import materialize, materialize_with_metrics
from reelmine.plans.pairs import pairs_by_key
from reelmine.plans.ranking import top_k

# Up to this many centroids are inlined as literals, so cluster assignment avoids a shuffle.
MAX_INLINED_CENTROIDS = 32


def pairwise_distances(points: DataFrame, group_col: str, dims: int) -> DataFrame:
    """Return each group's full distance matrix as (a, b, `group_col`, sq_dist) for point ids a < b.

    The output is inherently quadratic in the group size; large groups are split into tiles.
    Nothing else in the library depends on this function.
    """
    members = points.filter(isnotnull(group_col)).select(
        group_col, "point_id", "features"
    )
    sq_dist = round9(squared_distance("a.features", "b.features", dims))
    return (
        pairs_by_key(members, group_col, ["point_id"])
        .select("a.point_id", "b.point_id", group_col, sq_dist)
        .toDF("a", "b", group_col, "sq_dist")
    )


def nearest_neighbors(points: DataFrame) -> DataFrame:
    """Find the nearest other point, if there is one, for each (point_id, features) row.

    Returns (point_id, neighbor_id, sq_dist, mutual).
    """
    vectors = points.select("point_id", "features")
    neighbors = nearest(vectors, vectors, 1, SquaredDistance(), skip_self=True)
    pair_window = Window.partitionBy(
        least("query_id", "id"), greatest("query_id", "id")
    )
    return neighbors.select(
        "query_id", "id", "cost", count("*").over(pair_window) == 2
    ).toDF("point_id", "neighbor_id", "sq_dist", "mutual")


def closest_pairs(points: DataFrame) -> DataFrame:
    """Find the closest pair overall (scope 'any') and at a nonzero distance (scope 'apart').

    Returns (scope, a, b, sq_dist).
    """
    # Among duplicate points, only the two smallest ids can be in a closest pair.
    distinct = materialize(
        top_k(points.select("point_id", "features"), ["features"], ["point_id"], 2)
        .groupBy("features")
        .agg(F.min("point_id").alias("a"), F.max("point_id").alias("b"))
    )
    vectors = distinct.select("a", "features")

    def find_closest_distinct(metric: SquaredDistance) -> DataFrame:
        neighbors = nearest(vectors, vectors, 1, metric, skip_self=True)
        return _select_closest_pair(
            neighbors.selectExpr(
                "least(query_id, id)", "greatest(query_id, id)", "cost"
            )
        )

    distinct_pair, metrics = materialize_with_metrics(
        find_closest_distinct(SquaredDistance()), sq_dist=F.min("sq_dist")
    )
    overall_pair = _select_closest_pair(
        distinct.filter("a < b").selectExpr("a", "b", "0D").union(distinct_pair)
    )
    # Distinct points can be so close that their distance rounds to 0.
    is_nonzero = metrics["sq_dist"] != 0
    nonzero_pair = (
        distinct_pair
        if is_nonzero
        else find_closest_distinct(SquaredDistance(ignored_up_to=0))
    )
    return overall_pair.selectExpr("'any' AS scope", "*").union(
        nonzero_pair.selectExpr("'apart'", "*")
    )


def _select_closest_pair(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("a", "b", "sq_dist").orderBy("sq_dist", "a", "b").limit(1)


def merge_mutual_nearest(clusters: DataFrame, dims: int) -> DataFrame:
    """Merge all mutual nearest neighbours once and return (cluster_id, absorbed_id, n, sums)."""
    clusters = materialize(clusters)
    centroids = clusters.select("cluster_id", centroid()).toDF("point_id", "features")
    merge_targets = (
        nearest_neighbors(centroids)
        .filter("mutual AND neighbor_id < point_id")
        .selectExpr(
            "point_id AS cluster_id", "point_id AS absorbed_id", "neighbor_id AS target"
        )
    )
    return (
        clusters.join(merge_targets, "cluster_id", "left")
        .groupBy(coalesce("target", "cluster_id").alias("cluster_id"))
        .agg(
            F.max("absorbed_id").alias("absorbed_id"),
            F.sum("n").alias("n"),
            elementwise("sum(sums[{i}])", dims).alias("sums"),
        )
    )


def assign_to_centroids(
    points: DataFrame, centroids: DataFrame, dims: int
) -> DataFrame:
    """Add the `cluster_id` of each point's nearest centroid.

    `centroids` should be a materialized DataFrame of (cluster_id, centroid).
    """
    centroids = centroids.select("cluster_id", "centroid")
    centroid_rows = centroids.take(MAX_INLINED_CENTROIDS + 1)
    if not 0 < len(centroid_rows) <= MAX_INLINED_CENTROIDS:
        queries = points.select("point_id", "features")
        matches = nearest(queries, centroids, 1, SquaredDistance())
        return points.join(
            matches.selectExpr("query_id AS point_id", "id AS cluster_id"), "point_id"
        )
    candidates = [
        struct(
            round9(squared_distance("features", _sql_array(coords), dims)).alias(
                "sq_dist"
            ),
            lit(cluster_id).cast("bigint").alias("cluster_id"),
        )
        for cluster_id, coords in centroid_rows
    ]
    return points.withColumn("cluster_id", array_min(array(*candidates))["cluster_id"])


def _sql_array(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
