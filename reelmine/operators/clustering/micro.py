"""Pre-aggregate points into micro-clusters, so a very large table can be clustered in one pass.

Clustering summaries instead of points follows BIRCH (Zhang, Ramakrishnan and Livny, 1996). A
micro-cluster is never split, and merges between micro-clusters are exact.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmine.functions.vectors import elementwise
from reelmine.operators.clustering.clusters import centroid, summary
from reelmine.operators.clustering.distances import assign_to_centroids
from reelmine.plans.lineage import materialize, materialize_with_count
from reelmine.plans.skew import skew_join

CELLS_PER_UNIT = 2
LEARNED_CELLS = 64
# The k-means iteration limit doubles until the fit converges or at least MIN_CONVERGED_FRACTION of
# the points are nearest to their own cell's centroid.
FIRST_ITERATIONS = 20
MIN_CONVERGED_FRACTION = 0.95


@dataclass(frozen=True)
class MicroClusters:
    """Materialized `clusters`, and the `points` with their assigned `micro_id`."""

    clusters: DataFrame
    points: DataFrame

    @classmethod
    def of_cells(cls, points: DataFrame, dims: int) -> "MicroClusters":
        """Build one micro-cluster per distinct value of the `cell` column."""
        cells = materialize(points.groupBy("cell").agg(*summary(dims)))
        assigned = skew_join(
            points, cells.selectExpr("cell", "cluster_id AS micro_id"), "cell"
        )
        return cls(cells.drop("cell"), assigned.drop("cell"))

    def settled_share(self, dims: int) -> float:
        """Return the fraction of points that are nearest to their own micro-cluster's centroid."""
        centroids = materialize(self.clusters.select("cluster_id", centroid()))
        assigned = assign_to_centroids(self.points, centroids, dims)
        return assigned.selectExpr("avg(int(cluster_id = micro_id))").first()[0]


def grid_cell(dims: int, cells_per_unit: float = CELLS_PER_UNIT) -> Column:
    """Return the integer coordinates of the grid cell containing each point."""
    return elementwise(f"floor(features[{{i}}] * {cells_per_unit}D)", dims).alias(
        "cell"
    )


def grid_micro_clusters(
    points: DataFrame, dims: int, cells_per_unit: float = CELLS_PER_UNIT
) -> MicroClusters:
    """Build one micro-cluster per non-empty grid cell. Suitable for low-dimensional data."""
    return MicroClusters.of_cells(
        points.select("*", grid_cell(dims, cells_per_unit)), dims
    )


def learned_micro_clusters(
    points: DataFrame, dims: int, n_cells: int = LEARNED_CELLS, seed: int = 7
) -> MicroClusters:
    """Fit up to `n_cells` micro-clusters with k-means, for data too high-dimensional for a grid.

    Vectors are deduplicated and weighted by their count. Random initialization from the distinct
    vectors makes the cells follow the data distribution, regardless of outliers.
    """
    distinct, n_distinct = materialize_with_count(points.groupBy("features").count())
    if n_distinct <= n_cells:
        return MicroClusters.of_cells(points.withColumn("cell", col("features")), dims)
    vector = array_to_vector(col("features"))
    kmeans = KMeans(
        k=n_cells,
        initMode="random",
        maxIter=FIRST_ITERATIONS,
        tol=0.0,
        seed=seed,
        featuresCol="vector",
        weightCol="count",
        predictionCol="cell",
    )
    while True:
        model = kmeans.fit(distinct.withColumn("vector", vector))
        assigned = model.transform(points.withColumn("vector", vector)).drop("vector")
        micro_clusters = MicroClusters.of_cells(materialize(assigned), dims)
        has_converged = model.summary.numIter < kmeans.getMaxIter()
        if (
            has_converged
            or micro_clusters.settled_share(dims) >= MIN_CONVERGED_FRACTION
        ):
            return micro_clusters
        kmeans.setMaxIter(2 * kmeans.getMaxIter())
