"""Block-partitioned alternating least squares over user blocks and movie blocks.

With sparse ratings, the cost is dominated by shuffling factor vectors twice per iteration. Three
optimisations reduce it:

- Users and movies are partitioned so that their neighbours in the rating graph span few blocks.
- A popular movie's ratings stay in the user blocks, which send partial sums of its normal
  equations instead of user vectors, so no task holds all of that movie's ratings.
- High-rank vectors are rounded to 16 bits in every shuffle except the last.

Sums and solutions are always computed in 64 bits, and the final user factors are solved against
the exact final movie factors.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from reelmine.kernels import least_squares, placement
from reelmine.kernels.arrow import to_matrix, to_values
from reelmine.kernels.least_squares import BLOCK_SCHEMA, FACTOR_SCHEMA, MESSAGE_SCHEMA
from reelmine.kernels.placement import PIECE_SCHEMA, VOTE_SCHEMA
from reelmine.plans.lineage import materialize, materialize_steps
from reelmine.plans.ranking import add_row_number
from reelmine.plans.tasks import union_all
from reelmine.schemas import USER_MOVIE_KEYS

# A movie is popular above this many raters per block, where a block's partial sums are smaller
# than the raters' vectors. The block size therefore bounds the number of popular movies.
POPULAR_MOVIE = 64
# Vectors up to this rank are already small, so they are never rounded.
LOW_RANK_THRESHOLD = 5
# Dense indexes start here to use the full signed 32-bit range.
FIRST_INDEX = -(2**31)
_ITERATIONS_ON_DISK = 10
_PLACEMENT_PASSES = 4
_ENTITY_TYPES = ["user", "movie"]


class RatingBlocks:
    """Ratings partitioned into blocks, once by user and once by movie."""

    def __init__(self, ratings: DataFrame, n_blocks: int):
        self._spark = ratings.sparkSession
        self._n_blocks = n_blocks
        ratings = ratings.selectExpr(
            *(f"bigint({name}) AS {name}" for name in USER_MOVIE_KEYS),
            "float(rating) AS rating",
        )
        counts = ratings.groupBy("movie_id").count()
        popular_movies = broadcast(
            materialize(counts.filter(f"count > {POPULAR_MOVIE * n_blocks}"))
        )
        flagged = ratings.join(popular_movies, "movie_id", "left").selectExpr(
            *ratings.columns, "count IS NULL AS travels"
        )
        block_cols = {
            f"{kind}_block": pmod(F.hash(f"{kind}_id"), n_blocks)
            for kind in _ENTITY_TYPES
        }
        blocks = materialize_steps(
            self._spark, lambda: self._place(flagged.withColumns(block_cols))
        )
        self._blocks = self._sides(blocks)
        users = self._blocks["user"].mapInArrow(
            _iter_block_users, "block int, user_id bigint"
        )
        self._users = add_row_number(users, ["user_id"], "index", start=FIRST_INDEX)

    def _place(self, ratings: DataFrame) -> DataFrame:
        """Build blocks from the initial assignment, refine it by voting, and rebuild the blocks."""
        partition_batches = partial(placement.deal_batches, n_blocks=self._n_blocks)
        initial_blocks = materialize(
            self._lay_out(ratings.mapInArrow(partition_batches, PIECE_SCHEMA))
        )
        user_blocks, movie_blocks = self._sides(initial_blocks).values()

        def vote(
            blocks: DataFrame, messages: DataFrame, with_ids: bool = False
        ) -> DataFrame:
            return self._meet(
                blocks,
                messages,
                partial(placement.vote, with_ids=with_ids),
                VOTE_SCHEMA,
            )

        votes = self._grouped(user_blocks).applyInArrow(
            lambda block: placement.vote(least_squares.unpack_block(block), None),
            VOTE_SCHEMA,
        )
        for _ in range(_PLACEMENT_PASSES - 1):
            votes = vote(user_blocks, vote(movie_blocks, votes))
        final_votes = vote(movie_blocks, votes, with_ids=True)
        return self._lay_out(
            self._meet(user_blocks, final_votes, placement.move, PIECE_SCHEMA)
        )

    def _lay_out(self, pieces: DataFrame) -> DataFrame:
        n_blocks = self._n_blocks
        blocks = pieces.repartitionById(2 * n_blocks, "block").groupBy("block")
        return blocks.applyInArrow(
            lambda block: least_squares.build_block_layout(
                placement.concat_pieces(block), n_blocks
            ),
            BLOCK_SCHEMA,
        )

    def _sides(self, blocks: DataFrame) -> dict[str, DataFrame]:
        block_id = col("block") % self._n_blocks
        is_user_block = col("block") < self._n_blocks
        sides = (
            blocks.filter(condition).withColumn("block", block_id)
            for condition in (is_user_block, ~is_user_block)
        )
        return dict(zip(_ENTITY_TYPES, sides))

    def factorise(
        self, rank: int, iterations: int, reg: float, seed: int
    ) -> list[DataFrame]:
        """Run ALS and return the materialized user and movie factors.

        The tables are (user_id, user_n, user_factors) and (movie_id, movie_n, movie_factors).
        """
        is_high_rank = rank > LOW_RANK_THRESHOLD

        def solve(block: pa.Table, incoming: pa.Table) -> pa.Table:
            return least_squares.solve_factors(block, incoming, rank, reg)

        def run_half_step(
            kind: str, messages: DataFrame, quantize: bool = is_high_rank
        ) -> DataFrame:
            def update_block(block: pa.Table, incoming: pa.Table) -> pa.Table:
                factors = to_matrix(solve(block, incoming)["factors"])
                return least_squares.build_messages(block, factors, quantize)

            return self._meet(
                self._blocks[kind], messages, update_block, MESSAGE_SCHEMA
            )

        def init_messages(block: pa.Table, users: pa.Table) -> pa.Table:
            samples = to_matrix(users.sort_by("user_id")["draws"])
            unit_vectors = samples * (
                1 / np.linalg.norm(samples, axis=1, keepdims=True)
            )
            return least_squares.build_messages(block, unit_vectors, is_high_rank)

        def run_iterations(messages: DataFrame, n_iterations: int) -> DataFrame:
            for _ in range(n_iterations):
                messages = run_half_step("user", run_half_step("movie", messages))
            return messages

        def solve_final_factors(messages: DataFrame) -> DataFrame:
            incoming = {
                "movie": messages,
                "user": run_half_step("movie", messages, quantize=False),
            }
            return union_all(
                self._meet(blocks, incoming[kind], solve, FACTOR_SCHEMA).withColumn(
                    "kind", lit(kind)
                )
                for kind, blocks in self._blocks.items()
            )

        messages_to_movies = self._meet(
            self._blocks["user"], self._draws(rank, seed), init_messages, MESSAGE_SCHEMA
        )
        n_checkpoints, n_remaining = divmod(iterations - 1, _ITERATIONS_ON_DISK)
        for _ in range(n_checkpoints):
            build_plan = partial(
                run_iterations, messages_to_movies, _ITERATIONS_ON_DISK
            )
            messages_to_movies = materialize_steps(self._spark, build_plan)
        final_factors = materialize_steps(
            self._spark,
            lambda: solve_final_factors(
                run_iterations(messages_to_movies, n_remaining)
            ),
        )
        return [
            final_factors.filter(col("kind") == kind)
            .select("id", "n", col("factors").cast("array<double>"))
            .toDF(f"{kind}_id", f"{kind}_n", f"{kind}_factors")
            for kind in self._blocks
        ]

    def _draws(self, rank: int, seed: int) -> DataFrame:
        """Return (block, user_id, draws) with Spark ML's initial Gaussian samples for this seed."""
        jvm = self._spark._jvm
        base_seed = jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextLong()
        hash_seed = jvm.scala.util.hashing.package.byteswap64
        # `randn` adds the partition index to its seed, so subtract it here.
        when_clauses = " ".join(
            f"WHEN {partition_id} THEN randn({hash_seed(base_seed ^ partition_id) - partition_id}L)"
            for partition_id in range(self._n_blocks)
        )
        samples_expr = f"transform(sequence(1, {rank}), i -> float(CASE part {when_clauses} END)) AS draws"
        return (
            self._users.withColumn("part", pmod("index", self._n_blocks).cast("int"))
            .repartitionById(self._n_blocks, "part")
            .sortWithinPartitions("index")
            .select("block", "user_id", expr(samples_expr))
        )

    def _grouped(self, rows: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when a plan reuses the same blocks.
        aliased = rows.select(*(col(name).alias(name) for name in rows.columns))
        return aliased.repartitionById(self._n_blocks, "block").groupBy("block")

    def _meet(
        self, blocks: DataFrame, messages: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = self._grouped(blocks).cogroup(self._grouped(messages))
        return cogrouped.applyInArrow(
            lambda block, incoming: func(least_squares.unpack_block(block), incoming),
            schema,
        )


def _iter_block_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a batch of (block, user_id) rows for each user block."""
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"]):
            ids = to_values(
                least_squares.unpack_block(batch.slice(row_index, 1))["ids"]
            )
            yield pa.record_batch(
                {"block": pa.repeat(block_id, len(ids)), "user_id": ids}
            )
