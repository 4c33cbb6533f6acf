"""Cluster near-duplicates at a cost that is linear, rather than quadratic, in cluster size.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Assign documents that share a MinHash band to the same LSH bucket.
3. Compare each document with the first in its bucket, by signature and then by full shingle set.
   This connects almost every cluster, regardless of size.
4. Search buckets that still contain multiple components for edges between them (see `tiles`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, count, explode, expr, first, size

from reelmine.llm.frames import materialize_and_join, deduplicate_by_key, select_texts
from reelmine.llm.near_dedup.components import connected_components, relabel
from reelmine.llm.near_dedup.minhash import MinHash
from reelmine.llm.near_dedup.tiles import links_between_components
from reelmine.plans.lineage import materialize, materialize_steps
from reelmine.plans.skew import lookup, skew_join


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept`, which flags that smallest id. Every
    edge is verified on the full shingle sets, and the similarity threshold is inclusive. Bucket
    size is not capped, so false negatives come only from hashing (see `minhash.MISS_PROBABILITY`).

    Text that is null or has no words matches nothing, and there is no length limit. Null and
    duplicate ids are handled by `deduplicate_by_key`, other columns are ignored, and empty input
    returns no rows.
    """
    return materialize_steps(
        docs.sparkSession,
        lambda: _label_duplicates(deduplicate_by_key(select_texts(docs)), minhash),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id per `near_duplicates` cluster, preserving all columns."""
    duplicate_ids = near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    return materialize_and_join(
        deduplicate_by_key(docs), duplicate_ids, "doc_id", "left_anti"
    )


def _label_duplicates(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketches = materialize(minhash.sketch(texts))
    distinct_sketches = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            *(first(name).alias(name) for name in ("n_shingles", "signature", "bands")),
        )
    )
    canonical_ids = distinct_sketches.filter("n_copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    exact_match_labels = skew_join(
        sketches.select("doc_id", "n_shingles", "digest"),
        canonical_ids,
        "digest",
        "left",
    ).selectExpr("doc_id", "n_shingles", "coalesce(original, doc_id) AS component_id")
    components = _find_components(
        texts, distinct_sketches.drop("digest", "n_copies"), minhash
    )
    labelled = relabel(exact_match_labels, "component_id", components)
    return labelled.withColumn("kept", expr("doc_id = component_id"))


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    doc_buckets = sketches.select("doc_id", explode("bands").alias("bucket"))
    buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(materialize_and_join(doc_buckets, buckets, "bucket"))
    candidates = materialize_and_join(
        texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    shingle_sets = materialize(minhash.full_sets(candidates))

    other_members = members.filter("doc_id != first_id")
    pairs = other_members.selectExpr("first_id AS a", "doc_id AS b").distinct()
    components = connected_components(
        _verify_pairs(pairs, sketches, shingle_sets, minhash)
    )

    pending_members = other_members.filter("size > 2").selectExpr(
        "bucket", "doc_id", "doc_id AS component"
    )
    pending_members = materialize(relabel(pending_members, "component", components))
    edges = links_between_components(pending_members, sketches, shingle_sets, minhash)
    return components if edges is None else connected_components(edges, components)


def _verify_pairs(
    pairs: DataFrame, sketches: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs (a, b) that meet the Jaccard threshold.

    Shingle sets are joined only for pairs that pass the signature prefilter.
    """

    def join_both_sides(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
        lookups = {
            side: lookup_df.selectExpr(f"doc_id AS {side}", f"{column} AS of_{side}")
            for side in "ba"
        }
        return lookup(df, "inner", **lookups)

    n_differing = minhash.differing_fields(col("of_a"), col("of_b"))
    candidates = join_both_sides(pairs, sketches, "signature").filter(
        minhash.is_plausible(n_differing)
    )
    n_union = size(array_union("of_a", "of_b")).cast("bigint")
    n_intersection = size("of_a") - n_union + size("of_b")
    with_shingles = join_both_sides(
        candidates.select("a", "b"), shingle_sets, "shingles"
    )
    return with_shingles.filter(minhash.is_link(n_intersection, n_union)).select(
        "a", "b"
    )
