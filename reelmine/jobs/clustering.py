"""Group labelled points into k clusters by exact centroid linkage and write an evaluation report."""

from pyspark.sql import SparkSession

from reelmine.jobs import JobOutput
from reelmine.operators.clustering.agglomerate import agglomerate
from reelmine.operators.clustering.clusters import singleton_clusters
from reelmine.operators.clustering.scoring import flag_misassigned_members
from reelmine.plans.lineage import scratch_scope
from reelmine.schemas import POINT_DIMS
from reelmine.sinks.reports import format_cluster_report_lines, write_lines
from reelmine.sinks.versions import VersionedFolder, write_table
from reelmine.sources.files import require_paths
from reelmine.sources.text import read_points


def run_clustering(
    spark: SparkSession, points_path: str, k: int, output: str, dims: int = POINT_DIMS
) -> JobOutput:
    """Cluster all points under `points_path`. Labels are used only for evaluation.

    Writes the text `report`, the skipped lines and the `members` table. The result is `members`:
    (point_id, features, label, cluster_id, cluster_size, cluster_label, misassigned).
    """
    if k < 1 or dims < 1:
        raise ValueError(f"k and dims must be at least 1, not {k} and {dims}")
    require_paths(spark, points_path)

    with scratch_scope(spark), VersionedFolder(spark, output).new_version() as version:
        points = read_points(spark, points_path, dims).set_aside(
            f"{version.path}/skipped_points"
        )
        assignments = agglomerate(singleton_clusters(points), k).assign(
            points, "point_id"
        )
        members = write_table(
            flag_misassigned_members(assignments), f"{version.path}/members"
        )
        write_lines(format_cluster_report_lines(members), f"{version.path}/report")
    return JobOutput(version.path, members)
