"""Exact top-k nearest-neighbour join between two vector tables, without a full cross join.

The vectors are partitioned into tiles with known bounding boxes. Each query is first shuffled to
its most promising tile, whose k-th best result becomes its pruning bound. It is then sent only to
the other tiles whose bounding box could beat that bound. Hot tiles are replicated, and their
queries are distributed across the replicas. Each task repeats the pruning on smaller boxes.

Pruning works well up to about a dozen effective dimensions; beyond that the result is still exact,
but the cost approaches that of a brute-force search.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
)

from reelmine.functions.vectors import elementwise
from reelmine.kernels.arrow import (
    ArrowColumn,
    from_entries,
    from_matrix,
    to_entries,
    to_matrix,
)
from reelmine.kernels.boxes import NO_ID, BoxTree
from reelmine.kernels.metrics import Metric
from reelmine.kernels.search import TopKCandidates, find_greedy_leaves
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import top_k
from reelmine.plans.skew import fits_broadcast, split_by_key_membership, skew_join
from reelmine.plans.space import TileSample

# Maximum number of vectors, and of queries, processed in a single search call.
TILE_SIZE = 200_000
_MIN_QUERIES_PER_REPLICA = 2048
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, query array<double>, "
    "costs array<double>, ids array<bigint>, other_tiles array<bigint>"
)


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric,
    excluded: DataFrame | None = None,
    skip_self: bool = False,
) -> DataFrame:
    """Return the `k` lowest-cost vectors for each query as (query_id, rank, id, cost).

    `queries` and `vectors` are materialized (id, vector) tables; all vectors must be finite and
    have the same dimension. `excluded` lists (query id, vector id) pairs to ignore, and `skip_self`
    excludes the vector with the query's own id. Ties are broken by the smaller id.
    """
    n_vectors = vectors.count()
    queries = _downcast_vectors(queries).toDF("query_id", "query")
    vectors = _downcast_vectors(vectors)
    queries = queries.withColumns({"limit_cost": lit(math.inf), "limit_id": lit(NO_ID)})
    if n_vectors <= TILE_SIZE:
        tree, tiles = None, vectors.withColumn("tile", lit(0))
    else:
        tree, tiles = _partition_into_tiles(vectors, n_vectors, metric)
    search = _TileSearch(tiles, k, metric, excluded, skip_self)
    if tree is None:
        return _explode_search_results(search.visit(queries.withColumn("tile", lit(0))))

    @arrow_udf("bigint")
    def find_initial_tile(query: pa.Array) -> pa.Array:
        return pa.array(find_greedy_leaves(tree, _to_float64_matrix(query), metric))

    probes = queries.withColumn("tile", coalesce(find_initial_tile("query"), lit(0)))
    pending_query = expr("if(size(other_tiles) > 0, query, NULL)").cast(
        dict(probes.dtypes)["query"]
    )
    first_pass = materialize(
        search.visit(probes, onward=tree).withColumn("query", pending_query)
    )
    completed, pending = (
        first_pass.filter(f"size(other_tiles) {op} 0") for op in ("=", ">")
    )
    remaining_probes = pending.selectExpr(
        "query_id",
        "query",
        f"coalesce(get(costs, {k - 1}), double('inf')) AS limit_cost",
        f"coalesce(get(ids, {k - 1}), {NO_ID}) AS limit_id",
        "explode(other_tiles) AS tile",
    )
    candidates = _explode_search_results(
        pending.unionByName(search.visit(remaining_probes))
    ).drop("rank")
    return _explode_search_results(completed).unionByName(
        top_k(candidates, ["query_id"], ["cost", "id"], k)
    )


def _downcast_vectors(vectors: DataFrame) -> DataFrame:
    """Return (id, vector), downcast to float32 when lossless, as it is for model factors.

    Tables small enough to broadcast are not downcast.
    """
    vectors = vectors.toDF("id", "vector")
    float32_vector = col("vector").cast("array<float>")
    if (
        fits_broadcast(vectors)
        or not vectors.filter(float32_vector != col("vector")).isEmpty()
    ):
        return vectors
    return vectors.withColumn("vector", float32_vector)


def _to_float64_matrix(vectors: ArrowColumn) -> np.ndarray:
    return to_matrix(vectors).astype(np.float64, copy=False)


def _partition_into_tiles(
    vectors: DataFrame, n_vectors: int, metric: Metric
) -> tuple[BoxTree, DataFrame]:
    """Return a tree of the tiles' exact bounding boxes, and the vectors with a `tile` column."""
    float64_vectors = vectors.select("id", col("vector").cast("array<double>"))
    sample = TileSample.draw(float64_vectors, n_vectors, TILE_SIZE)
    tree = BoxTree(metric.coordinates(sample.vectors), sample.per_tile, sample.ids)

    def assign_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        coords = metric.coordinates(_to_float64_matrix(batch["vector"]))
        tile_ids = pa.array(tree.place(coords, batch["id"].to_numpy()))
        return batch.append_column("place", from_matrix(coords)).append_column(
            "tile", tile_ids
        )

    schema = f"{vectors.schema.toDDL()}, place array<double>, tile bigint"
    tiled = vectors.mapInArrow(lambda batches: map(assign_tiles, batches), schema)
    bounds = [
        elementwise(f"{agg}(place[{{i}}])", tree.low.shape[1]) for agg in ("min", "max")
    ]
    tile_ids, low, high, min_ids = (
        tiled.groupBy("tile").agg(*bounds, F.min("id")).toArrow()
    )
    tree.shrink_boxes(
        tile_ids.to_numpy(), to_matrix(low), to_matrix(high), min_ids.to_numpy()
    )
    return tree, tiled.drop("place")


def _group_exclusions_by_tile(excluded: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return (query_id, tile, skipped) for the given tiles; the tile size bounds each list."""
    assignments = materialize(tiles.select("id", "tile"))
    matched, _ = split_by_key_membership(
        excluded.toDF("query_id", "id"), assignments, ["id"]
    )
    tiled_exclusions = skew_join(matched, assignments, "id")
    return tiled_exclusions.groupBy("query_id", "tile").agg(
        collect_set("id").alias("skipped")
    )


def _explode_search_results(results: DataFrame) -> DataFrame:
    return results.selectExpr(
        "query_id", "costs", "posexplode(ids) AS (at, id)"
    ).selectExpr("query_id", "at + 1 AS rank", "id", "costs[at] AS cost")


@dataclass(frozen=True)
class _TileSearch:
    tiles: DataFrame
    k: int
    metric: Metric
    excluded: DataFrame | None
    skip_self: bool

    def visit(self, probes: DataFrame, onward: BoxTree | None = None) -> DataFrame:
        """Search each probe's `tile`. With `onward`, also list tiles that may improve the result."""
        replicas, n_tasks = _plan_tile_replicas(probes)
        probes = probes.join(broadcast(replicas), "tile").selectExpr(
            *probes.columns, "first + pmod(hash(query_id), n) AS task"
        )
        tiles = self.tiles.join(broadcast(replicas), "tile").selectExpr(
            *self.tiles.columns, "explode(sequence(first, first + n - 1)) AS task"
        )
        skipped_expr = "array(query_id)" if self.skip_self else "array()::array<bigint>"
        if self.excluded is not None:
            probed_tiles = self.tiles.join(broadcast(replicas), "tile", "left_semi")
            exclusions = _group_exclusions_by_tile(self.excluded, probed_tiles)
            probes = probes.join(exclusions, ["query_id", "tile"], "left")
            skipped_expr = f"concat({skipped_expr}, coalesce(skipped, array()))"
        left, right = (
            df.repartitionById(max(n_tasks, 1), "task").groupBy("task")
            for df in (probes.withColumn("skipped", expr(skipped_expr)), tiles)
        )
        k, metric = self.k, self.metric
        return left.cogroup(right).applyInArrow(
            lambda task_probes, tile: _search_tile(
                task_probes, tile, k, metric, onward
            ),
            _SEARCH_RESULT_SCHEMA,
        )


def _plan_tile_replicas(probes: DataFrame) -> tuple[DataFrame, int]:
    """Return each tile's range of task ids as (tile, first, n), and the total number of tasks.

    Collects one row per tile to the driver; `TileSample` bounds the number of tiles.
    """
    spark = probes.sparkSession
    tile_ids, counts = (
        column.to_numpy() for column in probes.groupBy("tile").count().toArrow()
    )
    probes_per_core = max(
        counts.sum() / spark.sparkContext.defaultParallelism, _MIN_QUERIES_PER_REPLICA
    )
    n_replicas = np.maximum(
        np.rint(counts / probes_per_core), np.ceil(counts / TILE_SIZE)
    ).astype(np.int32)
    replicas = pa.table(
        {
            "tile": tile_ids,
            "first": n_replicas.cumsum(dtype=np.int32) - n_replicas,
            "n": n_replicas,
        }
    )
    return spark.createDataFrame(replicas), int(n_replicas.sum())


def _search_tile(
    probes: pa.Table, tile: pa.Table, k: int, metric: Metric, onward: BoxTree | None
) -> pa.Table:
    n_probes = len(probes)
    rows = ids = pending_rows = pending_tiles = np.arange(0)
    costs = np.zeros(0)
    if n_probes and len(tile):
        tile = tile.sort_by("id")
        limits = probes["limit_cost"].to_numpy(), probes["limit_id"].to_numpy()
        candidates = TopKCandidates(
            _to_float64_matrix(probes["query"]), k, metric, limits
        )
        exclusions = to_entries(probes["skipped"])
        candidates.search(
            tile["id"].to_numpy(), _to_float64_matrix(tile["vector"]), exclusions
        )
        is_found = candidates.found()
        rows = is_found.nonzero()[0]
        costs = candidates.costs[is_found]
        ids = candidates.ids[is_found]
        if onward is not None:
            probe_tile_pairs = onward.reached_pairs(
                n_probes, partial(candidates.may_improve, onward)
            )
            is_other_tile = probe_tile_pairs[1] != tile["tile"][0].as_py()
            pending_rows, pending_tiles = (
                column[is_other_tile] for column in probe_tile_pairs
            )
    results = pa.table(
        {
            "query_id": probes["query_id"],
            "query": probes["query"].cast(pa.list_(pa.float64())),
            "costs": from_entries(rows, costs, n_probes),
            "ids": from_entries(rows, ids, n_probes),
            "other_tiles": from_entries(pending_rows, pending_tiles, n_probes),
        }
    )
    return results.take(np.union1d(rows, pending_rows))
