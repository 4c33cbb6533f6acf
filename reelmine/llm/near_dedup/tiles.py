"""Exhaustive search for edges between components that share an LSH bucket.

Each bucket is split into blocks, and a pair of blocks forms a tile of bounded size. The bucket's
largest component is never compared with itself, so a huge cluster with a few outliers has linear
cost. Each tile compares signatures first, fetches full shingle sets only for candidate documents,
and returns only the edges needed to connect them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least

from reelmine.kernels.arrow import to_matrix
from reelmine.llm.batches import lengths_to_offsets, concat_ranges
from reelmine.llm.frames import materialize_and_join
from reelmine.llm.near_dedup.minhash import MinHash
from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from reelmine.plans.skew import repartition_across_cores, skew_join

BLOCK_DOCUMENTS = 256
# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 4096
_TILE_KEYS = ["bucket", "low_block", "high_block"]


def links_between_components(
    members: DataFrame, sketches: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame | None:
    """Return edges (a, b) between component ids, or None if there are no candidate pairs.

    `members` has the `bucket`, `doc_id` and `component` of the documents to compare.
    """
    mixed_buckets, n_mixed_buckets = materialize_with_count(
        _multi_component_keys(members, "bucket")
    )
    if not n_mixed_buckets:
        return None
    members = skew_join(members, mixed_buckets, "bucket", "left_semi")
    members = materialize(materialize_and_join(sketches, members, "doc_id"))
    layout, metrics = materialize_with_metrics(
        _lay_out(members), most=F.max("n_minor_blocks")
    )
    if metrics["most"] > 1:
        hot_buckets = layout.filter("n_minor_blocks > 1").select("bucket")
        members = materialize(
            _prune_hot_buckets(members, hot_buckets, shingle_sets, minhash)
        )
        layout = _lay_out(members)

    tiles = (
        repartition_across_cores(_deal_to_tiles(members, layout), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(
            expr(
                "collect_list(struct(doc_id, component, block, signature, bands)) AS members"
            )
        )
    )
    candidates, n_candidates = materialize_with_count(
        tiles.mapInArrow(
            partial(_find_candidate_pairs, minhash),
            "bucket bigint, low_block bigint, high_block bigint, doc_id bigint, component bigint, "
            "partners array<bigint>",
        )
    )
    if not n_candidates:
        return None
    return (
        repartition_across_cores(
            materialize_and_join(shingle_sets, candidates, "doc_id"), *_TILE_KEYS
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _find_spanning_links(tile, minhash), "a bigint, b bigint"
        )
    )


def _multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    is_mixed = F.min("component") < F.max("component")
    return (
        rows.groupBy(key).agg(is_mixed.alias("is_mixed")).filter("is_mixed").select(key)
    )


def _lay_out(members: DataFrame) -> DataFrame:
    """Return each bucket's largest (`main`) component and the block counts for it and the rest."""
    return (
        members.groupBy("bucket", "component")
        .agg(expr(f"sum(1 + n_shingles div {_SHINGLES_PER_DOCUMENT}) AS load"))
        .groupBy("bucket")
        .agg(expr("max(struct(load, component)) AS main"), expr("sum(load) AS load"))
        .filter("load > main.load")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil((load - main.load) / {BLOCK_DOCUMENTS}) AS n_minor_blocks",
            f"ceil(main.load / {BLOCK_DOCUMENTS}) AS n_main_blocks",
        )
    )


def _prune_hot_buckets(
    members: DataFrame,
    hot_buckets: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Drop documents from hot buckets when they share boilerplate but are otherwise unrelated.

    An edge requires at least the threshold fraction of a document's shingles to occur in another
    component. Counting them has linear cost and introduces no false negatives.
    """
    hot_members = materialize(skew_join(members, hot_buckets, "bucket", "left_semi"))
    documents = hot_members.select("doc_id", "component", "n_shingles").distinct()
    shingles = materialize(documents.join(shingle_sets, "doc_id")).select(
        "doc_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    candidates = (
        skew_join(
            shingles, _multi_component_keys(shingles, "shingle"), "shingle", "left_semi"
        )
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(minhash.is_link(col("count"), col("n_shingles")))
    )
    other_members = skew_join(members, hot_buckets, "bucket", "left_anti")
    return other_members.unionByName(
        hot_members.join(candidates, "doc_id", "left_semi")
    )


def _deal_to_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    main_block = "n_minor_blocks + pmod(xxhash64(doc_id), n_main_blocks)"
    minor_block = "pmod(xxhash64(doc_id), n_minor_blocks)"
    n_paired_blocks = "n_minor_blocks + if(component = main, 0, n_main_blocks)"
    return (
        skew_join(members, layout, "bucket")
        .withColumn("block", expr(f"if(component = main, {main_block}, {minor_block})"))
        .withColumn("met", expr(f"explode(sequence(0, {n_paired_blocks} - 1))"))
        .withColumns(
            {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
        )
        .select(*_TILE_KEYS, "doc_id", "component", "block", "signature", "bands")
    )


def _find_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per tile and candidate document. Each pair is listed in one side's `partners`."""
    for batch in batches:
        *scalars, signatures, bands = batch["members"].flatten().flatten()
        doc_ids, components, blocks = map(np.asarray, scalars)
        signatures = to_matrix(signatures)
        bands = to_matrix(bands)
        tiles = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
        tile_bounds = pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        )
        tile_rows, member_idx, partners = [], [], []
        for row, ((bucket, low, high), (start, stop)) in enumerate(
            zip(tiles, tile_bounds)
        ):
            left, right = (
                start + np.flatnonzero(blocks[start:stop] == b) for b in (low, high)
            )
            n_differing = minhash.differing_fields_matrix(
                signatures[left], signatures[right]
            )
            comparator = np.less if low == high else np.not_equal
            is_cross_component = comparator.outer(components[left], components[right])
            left_idx, right_idx = np.nonzero(
                is_cross_component & minhash.is_plausible(n_differing)
            )
            if not len(left_idx):
                continue
            # Deduplicate pairs across buckets: keep each only in that of its first shared band.
            left_idx = left[left_idx]
            right_idx = right[right_idx]
            is_first_band = (
                bands[left_idx, (bands[left_idx] == bands[right_idx]).argmax(axis=1)]
                == bucket
            )
            left_idx = left_idx[is_first_band]
            right_idx = right_idx[is_first_band]
            for member in np.union1d(left_idx, right_idx):
                tile_rows.append(row)
                member_idx.append(member)
                partners.append(
                    doc_ids[
                        right_idx[slice(*left_idx.searchsorted([member, member + 1]))]
                    ]
                )
        if member_idx:
            value_columns = [
                doc_ids[member_idx],
                components[member_idx],
                pa.array(partners),
            ]
            key_columns = batch.select(_TILE_KEYS).take(tile_rows).columns
            yield pa.record_batch(
                [*key_columns, *value_columns],
                [*_TILE_KEYS, "doc_id", "component", "partners"],
            )


def _find_spanning_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidate pairs on the full shingle sets, skipping those already connected."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    last_seen_row = np.full(len(codes), -1, np.int32)
    edges = []
    for row, candidate_ids in enumerate(tile["partners"].to_numpy()):
        candidates = doc_ids.searchsorted(candidate_ids)
        candidates = candidates[components[candidates] != components[row]]
        if not len(candidates):
            continue
        last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            == row
        )
        n_intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1]
        )
        is_link = minhash.is_link(
            n_intersection, sizes[row] + sizes[candidates] - n_intersection
        )
        matched_components = np.unique(components[candidates[is_link]])
        edges += [(components[row], component) for component in matched_components]
        components[np.isin(components, matched_components)] = components[row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
