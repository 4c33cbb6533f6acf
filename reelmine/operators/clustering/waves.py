"""Computes batches of consecutive merges for exact centroid clustering in parallel.

Repeatedly merging the closest pair appears sequential, and a merge can even cause an inversion,
bringing a third cluster closer than the previous pair. Within a small search radius, however,
merges rarely depend on distant regions. Each batch (wave) is computed as follows.

1. Partition the space into tiles. Each task receives one tile's clusters plus those in a
   surrounding margin, and runs the sequential algorithm on them up to the search radius.
2. Results near the edge of the margin may be wrong, so a task reports only merges that remove or
   create a cluster within the radius of its own tile. Such tiles are the merge's `watchers`.
3. A merge's level is the maximum (distance, a, b) over it and the merges that built its inputs.
   The sequential algorithm performs merges in order of level, then size.
4. A merge is a conflict unless all of its watchers report it. Below the lowest conflict level,
   every tile had all the data that could affect its clusters, so by induction those merges match
   the sequential result exactly. They are accepted, and the rest are deferred to the next batch.

The radius and margin affect only how many merges a batch accepts, never the merge sequence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, struct

from reelmine.functions.vectors import elementwise
from reelmine.kernels.arrow import from_entries, from_matrix, to_matrix
from reelmine.kernels.boxes import BoxTree
from reelmine.kernels.islands import Merges, merges_within
from reelmine.kernels.linkage import MAX_SQ_DIST
from reelmine.kernels.metrics import SquaredDistance
from reelmine.operators.clustering.clusters import (
    MERGE_COLUMNS,
    MERGE_SCHEMA,
    centroid,
    clusters_from_arrow,
)
from reelmine.plans.lineage import materialize_with_count
from reelmine.plans.skew import repartition_across_cores
from reelmine.plans.space import TileSample

TILE_SIZE = 4096
# Tiles scale up by at most this factor, provided every core still gets one. Larger tiles have less
# margin overhead, which allows a larger search radius.
_MAX_TILE_GROWTH = 32
# The long-range radius covers this many neighbours. Errors propagate further at that radius, so it
# uses the first margin multiplier within the replication limit, and is skipped if there is none.
_LONG_RANGE_NEIGHBORS = 8
_LONG_RANGE_MARGINS = (1.6, 1.3, 1.0)
_LONG_RANGE_REPLICATION = 3.0
# The radius is reduced if that keeps a task's cluster count, margin included, within this limit.
MAX_TILE_LOAD = 500_000
# Initial margin, as a multiple of the search radius.
_FIRST_MARGIN = 3.0
_MARGIN_GROWTH = 1.25
# Fractions of the densest tile's clusters with a neighbour within the radius, in preference order.
_RADIUS_QUANTILES = (0.8, 0.4, 0.1, 0.0)
_SPACING_PROBES = 128
# Exceeds the maximum error from rounding a squared distance to nine decimals.
_ROUNDING_TOLERANCE = 2e-9
_MERGE_LEVEL_TYPE = pa.struct(
    {"sq_dist": pa.float64(), "a": pa.int64(), "b": pa.int64()}
)
_TILE_MERGE_SCHEMA = f"{MERGE_SCHEMA}, level struct<sq_dist: double, a: bigint, b: bigint>, watchers array<bigint>"


class BatchMerger:
    """Computes merge batches for one run, widening the margin when conflicts reject most merges."""

    def __init__(self):
        self._margin = _FIRST_MARGIN

    def next_merges(self, clusters: DataFrame, n_clusters: int) -> DataFrame:
        """Return the next non-empty merge batch of materialized clusters, with sort key `order`."""
        while True:
            merges, n_reported = merge_wave(clusters, n_clusters, self._margin)
            n_accepted = merges.count()
            if n_accepted < n_reported / 2:
                self._margin *= _MARGIN_GROWTH
            if n_accepted:
                return merges


def find_zero_distance_merges(clusters: DataFrame, n_clusters: int) -> DataFrame:
    """Return all the next merges whose squared distance rounds to 0, with sort key `order`."""
    margin = _FIRST_MARGIN
    while True:
        merges, n_reported = merge_wave(clusters, n_clusters, margin, sq_reach=0.0)
        if merges.count() == n_reported:
            return merges
        margin *= 2


def merge_wave(
    clusters: DataFrame, n_clusters: int, margin: float, sq_reach: float | None = None
) -> tuple[DataFrame, int]:
    """Return one batch of accepted merges, with sort key `order`, and the reported merge count.

    `clusters` must be materialized. `sq_reach` is the squared search radius, estimated if omitted.
    """
    with_centroids = clusters.withColumn("centroid", centroid())
    clusters_per_core = (
        n_clusters // clusters.sparkSession.sparkContext.defaultParallelism
    )
    tile_scale = min(max(clusters_per_core // TILE_SIZE, 1), _MAX_TILE_GROWTH)
    sample = TileSample.draw(
        with_centroids.select("cluster_id", "centroid"),
        n_clusters,
        tile_scale * TILE_SIZE,
    )
    tree = BoxTree(sample.vectors, sample.per_tile)

    def is_within_limits(sq_radius: float, max_replication: float = np.inf) -> bool:
        _, tiles = _find_tiles_within_distance(
            tree, sample.vectors, margin**2 * (sq_radius + _ROUNDING_TOLERANCE)
        )
        tile_fractions = np.bincount(tiles) / len(sample.ids)
        return (
            tile_fractions.max() * n_clusters <= MAX_TILE_LOAD
            and tile_fractions.sum() <= max_replication
        )

    if sq_reach is None:
        *sq_radii, long_sq_radius = _estimate_sq_radii(with_centroids, tree)
        multipliers = (
            _LONG_RANGE_MARGINS if sq_radii[0] < long_sq_radius < MAX_SQ_DIST else ()
        )
        if multiplier := next(
            (
                x
                for x in multipliers
                if is_within_limits(long_sq_radius * x**2, _LONG_RANGE_REPLICATION)
            ),
            None,
        ):
            sq_reach, margin = long_sq_radius, margin * multiplier
        else:
            sq_reach = next(filter(is_within_limits, sq_radii), sq_radii[0])
    sq_margin = margin**2 * (sq_reach + _ROUNDING_TOLERANCE)

    @arrow_udf("array<bigint>")
    def find_nearby_tiles(centroids: pa.Array) -> pa.Array:
        return from_entries(
            *_find_tiles_within_distance(tree, to_matrix(centroids), sq_margin),
            len(centroids),
        )

    replicated = with_centroids.select(
        *clusters.columns, explode(find_nearby_tiles("centroid")).alias("tile")
    )
    tile_merges = (
        repartition_across_cores(replicated, "tile")
        .groupBy("tile")
        .applyInArrow(_make_tile_merger(tree, sq_reach), _TILE_MERGE_SCHEMA)
    )
    merges, n_reported = materialize_with_count(
        tile_merges.groupBy(*tile_merges.columns).count()
    )
    first_conflict = (
        merges.filter("count < size(watchers)").agg(F.min("level")).first()[0]
    )
    if first_conflict is not None:
        conflict_level = struct(*map(lit, first_conflict)).cast(
            merges.schema["level"].dataType
        )
        merges = merges.filter(col("level") < conflict_level)
    return (
        merges.select(*MERGE_COLUMNS, struct("level", "n").alias("order")),
        n_reported,
    )


def _find_tiles_within_distance(
    tree: BoxTree, points: np.ndarray, sq_dist: float
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of point indices and the tiles within `sq_dist` of those points."""
    bounds = SquaredDistance().bounds
    return tree.reached_pairs(
        len(points),
        lambda node, rows: bounds(points[rows], tree.low[node], tree.high[node])
        <= sq_dist,
    )


def _estimate_sq_radii(with_centroids: DataFrame, tree: BoxTree) -> list[float]:
    """Estimate descending squared radii from nearest-neighbour distances in the densest tile.

    The long-range radius, within which half of that tile's clusters have several neighbours, is
    appended as the last element.
    """
    n_radii = len(_RADIUS_QUANTILES) + 1

    @arrow_udf("bigint")
    def assign_tile(centroids: pa.Array) -> pa.Array:
        return pa.array(tree.place(to_matrix(centroids)))

    def estimate_tile_radii(tile: pa.Table) -> pa.Table:
        points = np.asfortranarray(to_matrix(tile["centroid"]))
        if len(points) < 2:
            return pa.table({"sq_dists": [np.full(n_radii, np.inf)]})
        probes = points[:: 1 + len(points) // _SPACING_PROBES]
        k = min(_LONG_RANGE_NEIGHBORS, len(points) - 1)
        sq_dists = (
            np.partition(SquaredDistance().costs(probe, points), k) for probe in probes
        )
        knn_sq_dists = np.array([np.sort(row[: k + 1]) for row in sq_dists])
        short_sq_radii = np.quantile(
            knn_sq_dists[:, 1], _RADIUS_QUANTILES, method="higher"
        )
        return pa.table(
            {"sq_dists": [np.append(short_sq_radii, np.median(knn_sq_dists[:, k]))]}
        )

    tiled_centroids = with_centroids.select(
        "centroid", assign_tile("centroid").alias("tile")
    )
    tiles = repartition_across_cores(tiled_centroids, "tile").groupBy("tile")
    min_sq_dists = elementwise("min(sq_dists[{i}])", n_radii)
    sq_radii = (
        tiles.applyInArrow(estimate_tile_radii, "sq_dists array<double>")
        .agg(min_sq_dists)
        .first()[0]
    )
    if not sq_radii[0] < MAX_SQ_DIST:
        raise OverflowError(
            "these points are too far apart to compare their squared distances"
        )
    return sq_radii


def _make_tile_merger(tree: BoxTree, sq_reach: float) -> Callable[[pa.Table], pa.Table]:
    """Build a function that clusters a tile and its margin, returning the merges near the tile."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        merges = merges_within(*clusters_from_arrow(tile), sq_reach)
        n_merges, n_nodes = len(merges.a), len(tree.child)
        centroids = np.hstack([merges.parents, merges.centroids[:, None]])
        rows, tiles = _find_tiles_within_distance(
            tree,
            centroids.reshape(-1, centroids.shape[2]),
            sq_reach + _ROUNDING_TOLERANCE,
        )
        pair_keys = np.sort(rows // 3 * n_nodes + tiles)
        merge_indices, watchers = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_nodes
        )
        columns = merges._asdict() | {
            "sums": from_matrix(merges.sums),
            "level": _compute_merge_levels(merges),
            "watchers": from_entries(merge_indices, watchers, n_merges),
        }
        del columns["parents"]
        return pa.table(columns).take(
            merge_indices[watchers == tile["tile"][0].as_py()]
        )

    return merge_tile


def _compute_merge_levels(merges: Merges) -> pa.Array:
    """Compute each merge's level as the running maximum of (sq_dist, a, b).

    This is valid because a smaller merge can only follow a larger one if it depends on it.
    """
    ranks = merges.ranks()
    running_max = merges.take(ranks.argsort()[np.maximum.accumulate(ranks)])
    return pa.StructArray.from_arrays(
        [running_max.sq_dist, running_max.a, running_max.b],
        fields=list(_MERGE_LEVEL_TYPE),
    )
