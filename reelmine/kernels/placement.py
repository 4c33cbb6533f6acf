"""Co-locate users and the movies they rate in corresponding blocks, using label propagation.

A vector is sent once to each opposite block that needs it. To reduce that shuffle, users and movies
alternately pick the most common block among their neighbors, then the ratings are repartitioned.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.arrow import from_bytes, to_bytes, to_values

PIECE_SCHEMA = "block int, ratings binary"
VOTE_SCHEMA = "block int, sender int, places binary"
_RATINGS_PER_BATCH = 1_000_000
# A target stops accepting a block's ids once it exceeds its share of the ratings by this fraction.
_CAPACITY_TOLERANCE = 0.1


def deal_batches(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Apply `partition_ratings` to a stream of ratings, in chunks of bounded size."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _RATINGS_PER_BATCH:
            yield from partition_ratings(
                pa.Table.from_batches(buffer), n_blocks
            ).to_batches()
            buffer, n_rows = [], 0
    if n_rows:
        yield from partition_ratings(
            pa.Table.from_batches(buffer), n_blocks
        ).to_batches()


def partition_ratings(ratings: pa.Table, n_blocks: int) -> pa.Table:
    """Partition (user_id, user_block, movie_id, movie_block, rating, travels) rows by block.

    Returns `PIECE_SCHEMA` rows holding serialized input for `least_squares.build_block_layout`.
    Movie blocks are numbered after user blocks. A popular movie only needs to know which user
    blocks require its vector, so it keeps one representative row for each.
    """
    ratings = ratings.combine_chunks()
    keys = ["movie_id", "movie_block", "user_block", "travels"]
    values = ["user_id", "rating"]
    representatives = (
        ratings.filter(pc.invert(ratings["travels"]))
        .group_by(keys, use_threads=False)
        .aggregate([(name, "min") for name in values])
        .select([*keys, *(f"{name}_min" for name in values)])
        .rename_columns(keys + values)
    )
    replicated = ratings.select(keys + values).filter(ratings["travels"])

    def partition_side(
        rows: pa.Table, side: str, other_side: str, forced_flag: str, offset: int
    ) -> pa.Table:
        columns = {
            "id": rows[f"{side}_id"],
            "other": rows[f"{other_side}_id"],
            "other_block": rows[f"{other_side}_block"].cast(
                pa.from_numpy_dtype(_block_id_dtype(n_blocks))
            ),
            "rating": rows["rating"],
            "reads": rows["travels"],
            "sends": rows["travels"],
        }
        table = pa.table(
            columns | {forced_flag: pa.repeat(True, len(rows))}
        ).combine_chunks()
        blocks = rows[f"{side}_block"].to_numpy().astype(_block_id_dtype(n_blocks))
        sizes = np.bincount(blocks)
        partitions = np.split(blocks.argsort(kind="stable"), sizes.cumsum())
        serialized = [
            to_bytes(table.take(indices)) for indices in partitions if len(indices)
        ]
        return pa.table(
            {"block": np.int32(offset + np.flatnonzero(sizes)), "ratings": serialized}
        )

    by_user = partition_side(ratings, "user", "movie", "reads", 0)
    by_movie = partition_side(
        pa.concat_tables([replicated, representatives]),
        "movie",
        "user",
        "sends",
        n_blocks,
    )
    return pa.concat_tables([by_user, by_movie])


def concat_pieces(pieces: pa.Table) -> pa.Table:
    """Deserialize one block's `PIECE_SCHEMA` rows and concatenate their ratings."""
    rows = pa.concat_tables(
        map(from_bytes, pieces["ratings"].to_pylist())
    ).combine_chunks()
    return rows.append_column("block", pa.repeat(pieces["block"][0], len(rows)))


def vote(block: pa.Table, inbox: pa.Table | None, with_ids: bool = False) -> pa.Table:
    """Assign each id a block from its neighbors' votes, and return `VOTE_SCHEMA` rows."""
    sizes, assignments = to_values(block["route_sizes"]), pa.table(
        {"place": _choose_blocks(block, inbox)}
    )
    if with_ids:
        assignments = assignments.append_column("id", [to_values(block["ids"])])
    routes = np.split(to_values(block["routes"]), sizes.cumsum())
    payloads = [to_bytes(assignments.take(rows)) for rows in routes if len(rows)]
    columns = {
        "block": np.flatnonzero(sizes).astype(np.int32),
        "sender": pa.repeat(block["block"][0], len(payloads)),
        "places": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def move(block: pa.Table, inbox: pa.Table) -> pa.Table:
    """Repartition a user block's ratings, given the movies' final votes and ids."""
    counts = to_values(block["counts"])
    movie_votes = _neighbor_votes(block, inbox)
    movie_blocks = movie_votes["place"].to_numpy()
    columns = {
        "user_id": to_values(block["ids"]).repeat(counts),
        "user_block": _choose_blocks(block, inbox).repeat(counts),
        "movie_id": movie_votes["id"],
        "movie_block": np.maximum(movie_blocks, ~movie_blocks),
        "rating": to_values(block["ratings"]),
        "travels": movie_blocks >= 0,
    }
    return partition_ratings(pa.table(columns), len(to_values(block["route_sizes"])))


def _block_id_dtype(n_blocks: int) -> np.dtype:
    return np.min_scalar_type(-n_blocks)


def _neighbor_votes(block: pa.Table, inbox: pa.Table) -> pa.Table:
    """Return the vote of the opposite user or movie for each rating."""
    votes = map(from_bytes, inbox.sort_by("sender")["places"].to_pylist())
    return pa.concat_tables(votes).combine_chunks().take(to_values(block["slots"]))


def _choose_blocks(block: pa.Table, inbox: pa.Table | None) -> np.ndarray:
    """Choose a target block for each id, breaking ties randomly.

    A popular movie stays in its block and casts no vote, which is encoded as `~block_id`.
    """
    block_id = block["block"][0].as_py()
    counts = to_values(block["counts"])
    n_blocks = len(to_values(block["route_sizes"]))
    rng = np.random.default_rng(block_id)
    targets = rng.integers(n_blocks, size=len(counts), dtype=_block_id_dtype(n_blocks))
    if inbox:
        votes = _neighbor_votes(block, inbox)["place"].to_numpy()
        vote_keys = (np.arange(len(counts)) * n_blocks).repeat(counts) + votes
        candidates, n_votes = np.unique(vote_keys[votes >= 0], return_counts=True)
        rows, candidates = np.divmod(candidates, n_blocks)
        scores = n_votes + rng.random(len(rows))
        best_scores = np.zeros(len(counts))
        np.maximum.at(best_scores, rows, scores)
        is_best = scores == best_scores[rows]
        targets[rows[is_best]] = candidates[is_best]
    mean_load = counts.sum() / n_blocks
    movable = counts <= _CAPACITY_TOLERANCE * mean_load
    targets[movable] = _rebalance_blocks(
        targets[movable], counts[movable], mean_load, n_blocks
    )
    targets[~movable], targets[counts == 0] = block_id, ~block_id
    return targets


def _rebalance_blocks(
    targets: np.ndarray, counts: np.ndarray, mean_load: float, n_blocks: int
) -> np.ndarray:
    """Reassign ids whose target block is over capacity to blocks below the mean load."""
    order = targets.argsort(kind="stable")
    loads = np.bincount(targets, counts, n_blocks)
    prior_load = (
        counts[order].cumsum()
        - counts[order]
        - (loads.cumsum() - loads)[targets[order]]
    )
    overflow = order[prior_load > (1 + _CAPACITY_TOLERANCE) * mean_load]
    capacity = np.maximum(mean_load - loads, 0).cumsum()
    targets[overflow] = capacity.searchsorted(
        counts[overflow].cumsum() - counts[overflow], "right"
    )
    return targets
