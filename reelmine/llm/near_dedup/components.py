"""Connected components of an edge list, without collecting any component into one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from reelmine.plans.skew import skew_join


def connected_components(
    edges: DataFrame, initial_labels: DataFrame | None = None
) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest reachable id. Roots are omitted.

    `edges` has the id columns `a` and `b`. A previous result can be passed as `initial_labels` if
    `edges` connects only its component ids. Each iteration attaches every vertex to its smallest
    neighbour and contracts the resulting trees, so the number of iterations is logarithmic even
    for a chain.
    """
    labels = initial_labels
    while True:
        normalized_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges, n_edges = materialize_with_count(
            normalized_edges.filter("a < b").distinct()
        )
        parents = edges.groupBy(col("b").alias("doc_id")).agg(
            F.min("a").alias("component_id")
        )
        if not n_edges:
            return parents if labels is None else labels
        roots = _compress_paths(materialize(parents))
        if labels is None:
            labels = roots
        else:
            labels = materialize(
                relabel(labels, "component_id", roots).unionByName(roots)
            )
        edges = relabel(relabel(edges, "a", roots), "b", roots)


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in `column` with its component id, leaving unmatched ids unchanged."""
    joined = _join_components(df, column, components)
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def _join_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    lookup_df = components.selectExpr(
        f"doc_id AS {column}", "component_id AS _component"
    )
    return skew_join(df, lookup_df, column, "left")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every vertex at its root by pointer jumping, halving each path per iteration."""
    while True:
        with_grandparents, metrics = materialize_with_metrics(
            _join_components(parents, "component_id", parents),
            moved=count("_component"),
        )
        if not metrics["moved"]:
            return parents
        parents = with_grandparents.selectExpr(
            "doc_id", "coalesce(_component, component_id) AS component_id"
        )
