"""Represent clusters as additive summary statistics and apply merges to them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from reelmine.functions.vectors import elementwise, is_finite_vector
from reelmine.kernels.arrow import from_matrix, to_matrix
from reelmine.kernels.linkage import Merge

# Cluster b merges into cluster a at squared distance sq_dist; n and sums describe the result.
MERGE_SCHEMA = "a bigint, b bigint, sq_dist double, n bigint, sums array<double>"
MERGE_COLUMNS = ["a", "b", "sq_dist", "n", "sums"]


def filter_valid_points(points: DataFrame, dims: int) -> DataFrame:
    """Keep rows whose `features` consist of exactly `dims` finite values."""
    return points.filter(is_finite_vector("features", dims))


def singleton_clusters(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Create one cluster per point, passing `extra_cols` through."""
    return points.selectExpr(
        "point_id AS cluster_id", "1L AS n", "features AS sums", *extra_cols
    )


def summary(dims: int) -> list[Column]:
    """Return the expressions that aggregate a group of points to (cluster_id, n, sums)."""
    return [
        F.min("point_id").alias("cluster_id"),
        count("*").alias("n"),
        elementwise("sum(features[{i}])", dims).alias("sums"),
    ]


def centroid() -> Column:
    """Return the mean of a cluster's points as an array column."""
    return expr("transform(sums, total -> total / n) AS centroid")


def centroid_columns(dims: int) -> list[Column]:
    """Return the centroid as one column per dimension: c0, c1 and so on."""
    return [expr(f"sums[{i}] / n AS c{i}") for i in range(dims)]


def apply_merges(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply `merges` and return the remaining clusters."""
    all_versions = clusters.unionByName(
        merges.selectExpr("a AS cluster_id", "n", "sums")
    )
    return (
        all_versions.groupBy("cluster_id")
        .agg(F.max("n").alias("n"), max_by("sums", "n").alias("sums"))
        .join(merges.selectExpr("b AS cluster_id"), "cluster_id", "left_anti")
    )


def clusters_from_arrow(
    clusters: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an Arrow table of clusters to NumPy arrays of ids, counts and sums, sorted by id."""
    clusters = clusters.sort_by("cluster_id")
    return (
        clusters["cluster_id"].to_numpy(),
        clusters["n"].to_numpy(),
        to_matrix(clusters["sums"]),
    )


def merges_to_arrow(merges: list[Merge], dims: int) -> pa.Table:
    """Convert merges to an Arrow table matching `MERGE_SCHEMA`."""
    return pa.table(
        {
            "a": np.array([merge.a for merge in merges], np.int64),
            "b": np.array([merge.b for merge in merges], np.int64),
            "sq_dist": np.array([merge.sq_dist for merge in merges], np.float64),
            "n": np.array([merge.n for merge in merges], np.int64),
            "sums": from_matrix(
                np.reshape([merge.sums for merge in merges], (-1, dims))
            ),
        }
    )
