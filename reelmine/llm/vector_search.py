"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards. Each block-shard pair is a separate
task, so neither side is broadcast or has to fit in memory. Each task keeps k candidates per query,
and these partial results are merged by tree reduction.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, size

from reelmine.llm.frames import deduplicate_by_key
from reelmine.plans.ranking import top_k
from reelmine.plans.skew import repartition_across_cores

# Target number of vector components per block or shard, and top-k lists merged per tree node.
BLOCK_VALUES = 1 << 19
MERGE_FAN_IN = 32
# Number of scores a task holds in memory at once.
TILE_SCORES = 1 << 21

_INT64 = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 1 << 53


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each x in `embedding`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = "x IS NOT NULL AND abs(x) < double('inf')"
    return embeddings.filter(f"forall(embedding, x -> {is_finite})").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to `k` highest-scoring candidates for each query, excluding the query's own id.

    Both inputs use the `quantize` output schema. Returns `query_id`, `rank` (1-based), `vec_id` and
    the exact `score`; ties go to the smaller `vec_id`. Shorter or empty vectors are zero-padded,
    and scores are clamped to the 64-bit range. Null and duplicate ids are handled by
    `deduplicate_by_key`, other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, n_blocks = _cut(queries, "block")
    candidates, n_shards = _cut(candidates, "shard")
    queries = queries.withColumn(
        "shard", expr(f"explode(sequence(0L, {n_shards - 1}L))")
    )
    candidates = candidates.withColumn(
        "block", expr(f"explode(sequence(0L, {n_blocks - 1}L))")
    )
    left, right = (
        repartition_across_cores(df, "block", "shard").groupBy("block", "shard")
        for df in (queries, candidates)
    )
    partial_top_k = left.cogroup(right).applyInArrow(
        lambda block, shard: _search(block, shard, k),
        "query_id bigint, node bigint, vec_id bigint, score bigint",
    )

    order_by = [desc("score"), "vec_id"]
    n_nodes = n_shards
    while n_nodes > MERGE_FAN_IN:
        parents = partial_top_k.withColumn("node", expr(f"node div {MERGE_FAN_IN}"))
        partial_top_k = top_k(parents, ["query_id", "node"], order_by, k)
        n_nodes = -(-n_nodes // MERGE_FAN_IN)
    return top_k(partial_top_k, ["query_id"], order_by, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _cut(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Hash rows by id into buckets of about `BLOCK_VALUES` values; also return the bucket count."""
    vectors = vectors.select("vec_id", "vector").filter("vector IS NOT NULL")
    vectors = deduplicate_by_key(vectors, "vec_id", "vector")
    n_buckets = (
        vectors.agg(F.sum(size("vector") + 1)).first()[0] or 0
    ) // BLOCK_VALUES + 1
    bucket_expr = f"pmod(xxhash64(vec_id), {n_buckets}) AS {name}"
    return (
        vectors.selectExpr("vec_id AS vec_id", "vector AS vector", bucket_expr),
        n_buckets,
    )


def _search(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates in `shard` for each query in `block`."""
    results = [np.empty((4, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        queries, candidates = _to_padded_matrices(block, shard)
        tile_rows = max(TILE_SCORES // len(shard), 1)
        for start in range(0, len(block), tile_rows):
            products = queries[start : start + tile_rows] @ candidates.T
            scores = products.clip(-_INT64.max, _INT64.max).astype(np.int64)
            scores[query_ids[start : start + tile_rows, None] == vec_ids] = _INT64.min
            rows, columns = np.nonzero(_top_k_mask(scores, k) & (scores > _INT64.min))
            node = np.full(len(rows), shard["shard"][0].as_py())
            results.append(
                [query_ids[start + rows], node, vec_ids[columns], scores[rows, columns]]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "node", "vec_id", "score"])


def _to_padded_matrices(block: pa.Table, shard: pa.Table) -> list[np.ndarray]:
    """Zero-pad both inputs to equal width, using the fastest dtype that keeps products exact."""
    columns = [table["vector"].combine_chunks() for table in (block, shard)]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(int(row_lengths.max()) for row_lengths in lengths)
    matrices, bound = [], width
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    dtype = (
        float
        if bound < _MAX_EXACT_DOUBLE_INT
        else np.int64 if bound <= _INT64.max else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top `k` scores without sorting; ties go to the lowest index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
