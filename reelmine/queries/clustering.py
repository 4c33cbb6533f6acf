"""Queries for specimen distances, clustering, and cluster evaluation against the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmine.functions.vectors import unpack_vector
from reelmine.jobs.clustering import run_clustering
from reelmine.operators.clustering import distances, scoring
from reelmine.operators.clustering.agglomerate import agglomerate, agglomerate_by_group
from reelmine.operators.clustering.clusters import (
    centroid,
    centroid_columns,
    singleton_clusters,
    summary,
    filter_valid_points,
)
from reelmine.operators.clustering.micro import (
    grid_micro_clusters,
    learned_micro_clusters,
)
from reelmine.operators.clustering.tree import with_cluster_size
from reelmine.plans.lineage import materialize, new_persistent_path
from reelmine.schemas import EMBEDDING_DIMS, POINT_DIMS
from reelmine.sinks.reports import format_cluster_report_lines, write_lines
from reelmine.sinks.versions import VersionedFolder, publish
from reelmine.sources.dataset import Dataset
from reelmine.sources.text import read_points

N_SPECIES = 3


def _load_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(Dataset(spark, data_dir).table("specimens"), POINT_DIMS)


def _load_sites_as_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    site_specimens = _load_specimens(spark, data_dir).filter("site_id IS NOT NULL")
    return site_specimens.withColumnRenamed("site_id", "cluster_id")


def _prepare_point_files(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).text_files("specimen_lines", keep_order=True)


def _load_points_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_points(spark, _prepare_point_files(spark, data_dir)).rows


def centroid_clustering_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full exact clustering job (k=3) on the specimen files and write its report."""
    output = output or new_persistent_path(spark, "clustering")
    members = run_clustering(
        spark, _prepare_point_files(spark, data_dir), N_SPECIES, output
    ).result
    return members.drop("features")


def cluster_merge_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ordered cluster merges for the specimen files. Reuse `output` to resume."""
    points = _load_points_from_files(spark, data_dir)
    tree = agglomerate(
        singleton_clusters(points),
        k=1,
        path=output or new_persistent_path(spark, "merge-tree"),
    )
    return tree.merges.drop("sums")


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the clustering of the specimen files for each k from 1 to 10."""
    points = _load_points_from_files(spark, data_dir)
    tree = agglomerate(singleton_clusters(points), k=1)
    return scoring.sweep_cluster_counts(points, tree, max_k=10, dims=POINT_DIMS)


def nearest_centroid_label_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the specimen files, assign the specimen table to the centroids, and count labels."""
    clusters = agglomerate(
        singleton_clusters(_load_points_from_files(spark, data_dir)), N_SPECIES
    ).clusters()
    centroids = materialize(clusters.select("cluster_id", "n", centroid()))
    assignments = distances.assign_to_centroids(
        _load_specimens(spark, data_dir), centroids, POINT_DIMS
    )
    published = publish(
        spark,
        output or new_persistent_path(spark, "nearest-centroids"),
        centroids=centroids,
        assignments=assignments.select("point_id", "cluster_id", "label"),
    )
    return scoring.label_counts(published["assignments"])


def site_pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the specimens within each site."""
    return distances.pairwise_distances(
        _load_specimens(spark, data_dir), "site_id", POINT_DIMS
    )


def closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of specimens, both including and excluding zero-distance pairs."""
    return distances.closest_pairs(_load_specimens(spark, data_dir))


def nearest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each specimen's nearest neighbor."""
    return distances.nearest_neighbors(_load_specimens(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site as a cluster: size, centroid, majority label and misassignment count."""
    return scoring.cluster_profiles(
        _load_sites_as_clusters(spark, data_dir), POINT_DIMS
    ).select(
        col("cluster_id").alias("site_id"),
        "cluster_no",
        "n",
        *unpack_vector("centroid", "c", POINT_DIMS),
        "n_labelled",
        "majority_label",
        "n_wrong",
        "total_wrong",
    )


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster-by-label contingency table, treating each site as a cluster."""
    return scoring.label_counts(_load_sites_as_clusters(spark, data_dir))


def write_cluster_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report treating each site as a cluster, and return its numbered lines."""
    lines = format_cluster_report_lines(_load_sites_as_clusters(spark, data_dir))
    with VersionedFolder(
        spark, output or new_persistent_path(spark, "site-report")
    ).new_version() as version:
        write_lines(lines, f"{version.path}/report")
    return lines


def merge_nearest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sites whose centroids are mutual nearest neighbors and return all resulting clusters."""
    site_specimens = _load_specimens(spark, data_dir).filter("site_id IS NOT NULL")
    sites = site_specimens.groupBy("site_id").agg(*summary(POINT_DIMS))
    clusters = sites.selectExpr("site_id AS cluster_id", "n", "sums")
    merged = distances.merge_mutual_nearest(clusters, POINT_DIMS)
    return merged.select(
        "cluster_id", "absorbed_id", "n", *centroid_columns(POINT_DIMS)
    )


def agglomerate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact agglomerative clustering (k=3) within each site."""
    return agglomerate_by_group(_load_specimens(spark, data_dir), "site_id", N_SPECIES)


def agglomerate_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all specimens (k=3) from grid micro-clusters; write the clusters and assignments."""
    micro = grid_micro_clusters(_load_specimens(spark, data_dir), POINT_DIMS)
    tree = agglomerate(micro.clusters, N_SPECIES)
    clusters = materialize(tree.clusters().select("cluster_id", "n", centroid()))
    assignments = tree.assign(micro.points, "micro_id").select("point_id", "cluster_id")
    published = publish(
        spark,
        output or new_persistent_path(spark, "grid-clustering"),
        clusters=clusters,
        assignments=with_cluster_size(assignments, clusters),
    )
    return published["assignments"]


def agglomerate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings (k=10) by merging learned micro-clusters."""
    embeddings = (
        Dataset(spark, data_dir).table("embeddings").toDF("point_id", "features")
    )
    as_doubles = col("features").cast("array<double>")
    points = filter_valid_points(embeddings, EMBEDDING_DIMS).withColumn(
        "features", as_doubles
    )
    micro = learned_micro_clusters(points, EMBEDDING_DIMS)
    assignments = agglomerate(micro.clusters, k=10).assign(micro.points, "micro_id")
    return assignments.selectExpr("point_id AS vec_id", "micro_id", "cluster_id")
