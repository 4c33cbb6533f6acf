"""Matrix factorisation by alternating least squares (ALS), with support for 64-bit ids.

Ratings that fit in a single block are trained with Spark ML, mapping each id to a dense 32-bit
index. Larger inputs use `als_blocks`, which has the same initialisation and update steps but
shuffles far less data between blocks. Each user is solved within a single task, so the user with
the most ratings sets a lower bound on the duration of a step.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, when

from reelmine.functions.vectors import dot, elementwise
from reelmine.kernels.arrow import from_matrix, to_matrix
from reelmine.operators.recommend.als_blocks import FIRST_INDEX, RatingBlocks
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import add_row_number
from reelmine.plans.skew import lookup, skew_join
from reelmine.plans.tasks import map_concurrently
from reelmine.schemas import USER_MOVIE_KEYS
from reelmine.sinks.versions import Table, Version, VersionedFolder

_MIN_RATINGS_PER_BLOCK = 50_000
_MAX_RATINGS_PER_BLOCK = 5_000_000
_ITERATIONS_ON_DISK = 3
_ENTITY_TYPES = ["user", "movie"]


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for explicit-feedback ALS without bias terms.

    `reg` is scaled by each user's or movie's number of ratings.
    """

    rank: int = 10
    iterations: int = 10
    reg: float = 0.5
    seed: int = 7

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model, backed by materialized factor tables.

    `users` is (user_id, user_n, user_factors) and `movies` is (movie_id, movie_n, movie_factors).
    """

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings

    @staticmethod
    def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> "FactorModel":
        """Fit a model to a materialized table with one rating per (user, movie)."""
        return AlsTrainer(ratings).fit(settings)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclamped `prediction`, which is null if the user or movie isn't in the model."""
        prediction = dot("user_factors", "movie_factors", self.settings.rank)
        users, movies = map(_downcast_factors, (self.users, self.movies), _ENTITY_TYPES)
        # Join movies first: the first vector is shuffled with each pair, and the repeated vectors
        # of popular movies compress well.
        with_factors = lookup(pairs, movie_id=movies, user_id=users).withColumns(
            {
                f"{kind}_factors": coalesce(f"_{kind}_wide", f"_{kind}_narrow")
                for kind in _ENTITY_TYPES
            }
        )
        return with_factors.select(*pairs.columns, prediction.alias("prediction"))

    def factors(self) -> DataFrame:
        """Return (kind, id, n, factors) for every 'user' and 'movie'."""
        all_factors = self.users.selectExpr("'user'", "*").union(
            self.movies.selectExpr("'movie'", "*")
        )
        return all_factors.toDF("kind", "id", "n", "factors")

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Return (user_id, user_n, user_factors, rmse) for users in `ratings` not in the model.

        Each user is fitted by least squares to the fixed factors of the known movies they rated.
        Spark aggregates the normal equations, so Python receives one small row per user.
        """
        rank, reg = self.settings.rank, self.settings.reg
        rows, columns = np.triu_indices(rank)
        gram_exprs = (
            f"sum(movie_factors[{i}] * movie_factors[{j}])"
            for i, j in zip(rows, columns)
        )
        new_user_ratings = skew_join(
            ratings, self.users.select("user_id"), "user_id", "left_anti"
        )
        equations = (
            skew_join(new_user_ratings, self.movies, "movie_id")
            .groupBy("user_id")
            .agg(
                count("*").alias("user_n"),
                expr(f"array({', '.join(gram_exprs)}) AS gram"),
                elementwise("sum(rating * movie_factors[{i}])", rank).alias("target"),
                expr("sum(rating * rating) AS energy"),
            )
        )

        def solve(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = batch["user_n"].to_numpy()
            rhs = to_matrix(batch["target"])
            lhs = np.empty((len(counts), rank, rank))
            lhs[:, rows, columns] = lhs[:, columns, rows] = to_matrix(batch["gram"])
            lhs += reg * counts[:, None, None] * np.eye(rank)
            factors = np.linalg.solve(lhs, rhs[..., None])[..., 0]
            explained_sum_sq = (factors * (rhs + reg * counts[:, None] * factors)).sum(
                axis=1
            )
            rmse = np.sqrt(
                np.maximum(batch["energy"].to_numpy() - explained_sum_sq, 0) / counts
            )
            users = batch.select(["user_id", "user_n"])
            return users.append_column(
                "user_factors", from_matrix(factors)
            ).append_column("rmse", pa.array(rmse))

        return equations.mapInArrow(
            lambda batches: map(solve, batches),
            f"{_factor_schema('user')}, rmse double",
        )


class AlsTrainer:
    """An ALS trainer that indexes the ratings once and reuses them across fits."""

    def __init__(self, ratings: DataFrame):
        self._spark = ratings.sparkSession
        ratings_with_ids = ratings.dropna(subset=USER_MOVIE_KEYS)
        self._n_ratings = ratings_with_ids.count()
        n_cores = self._spark.sparkContext.defaultParallelism
        n_blocks = max(
            min(n_cores, math.ceil(self._n_ratings / _MIN_RATINGS_PER_BLOCK)),
            math.ceil(self._n_ratings / _MAX_RATINGS_PER_BLOCK),
        )
        if n_blocks > 1:
            self._ratings = RatingBlocks(ratings_with_ids, n_blocks)
        else:
            self._ratings = _SingleBlock(ratings)

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Train a model, checkpointing the iterations to the shared checkpoint directory.

        Each checkpoint frees the earlier shuffle files; the rest are freed once the factors are
        materialized.
        """
        if not self._n_ratings:
            empty_factors = (
                self._spark.createDataFrame([], _factor_schema(kind))
                for kind in _ENTITY_TYPES
            )
            return FactorModel(*empty_factors, settings)
        return FactorModel(*self._ratings.factorise(**asdict(settings)), settings)


class _SingleBlock:
    """Ratings that fit in a single block, in Spark ML's input format."""

    def __init__(self, ratings: DataFrame):
        self._spark = ratings.sparkSession
        self._indexes = dict(
            zip(
                _ENTITY_TYPES,
                map_concurrently(
                    self._spark, lambda kind: _index(ratings, kind), _ENTITY_TYPES
                ),
            )
        )
        indexes = {
            f"{kind}_id": index.selectExpr(f"{kind}_id", f"index AS {kind}_index")
            for kind, index in self._indexes.items()
        }
        self._ratings = materialize(
            lookup(ratings, "inner", **indexes).selectExpr(
                "user_index AS user", "movie_index AS item", "float(rating) AS rating"
            )
        )

    def factorise(
        self, rank: int, iterations: int, reg: float, seed: int
    ) -> list[DataFrame]:
        """Run Spark ML's ALS and return the materialized user and movie factors."""
        model = ALS(
            rank=rank,
            maxIter=iterations,
            regParam=reg,
            seed=seed,
            numUserBlocks=1,
            numItemBlocks=1,
            checkpointInterval=_ITERATIONS_ON_DISK,
            # The factors are read only once, so keep them out of memory while they await cleanup.
            finalStorageLevel="DISK_ONLY",
        ).fit(self._ratings)
        indexed_factors = dict(
            zip(_ENTITY_TYPES, (model.userFactors, model.itemFactors))
        )

        def restore_ids(kind: str) -> DataFrame:
            factors_expr = f"cast(features AS array<double>) AS {kind}_factors"
            with_ids = self._indexes[kind].join(
                indexed_factors[kind].toDF("index", "features"), "index"
            )
            return materialize(
                with_ids.selectExpr(f"{kind}_id", f"{kind}_n", factors_expr)
            )

        factor_tables = map_concurrently(self._spark, restore_ids, _ENTITY_TYPES)
        for factors in indexed_factors.values():
            _release_factors(factors)
        return factor_tables


def _release_factors(factors: DataFrame) -> None:
    """Free the cache and shuffle files behind Spark ML's factors, which it leaves to the GC."""
    rdd = factors._jdf.rdd()
    while not rdd.getStorageLevel().isValid() and rdd.dependencies().nonEmpty():
        rdd = rdd.dependencies().head().rdd()
    rdd.unpersist(True)
    rdd.cleanShuffleDependencies(True)


def _factor_schema(kind: str) -> str:
    return f"{kind}_id bigint, {kind}_n bigint, {kind}_factors array<double>"


def _downcast_factors(factors: DataFrame, kind: str) -> DataFrame:
    """Return each id with its factor vector, downcast to float32 only when lossless."""
    float64_factors = col(f"{kind}_factors")
    float32_factors = float64_factors.cast("array<float>")
    return factors.select(
        f"{kind}_id",
        when(float32_factors != float64_factors, float64_factors).alias(
            f"_{kind}_wide"
        ),
        when(float32_factors == float64_factors, float32_factors).alias(
            f"_{kind}_narrow"
        ),
    )


def _index(ratings: DataFrame, kind: str) -> DataFrame:
    """Return each id with its rating count and a dense `index`."""
    counts = ratings.groupBy(f"{kind}_id").agg(count("*").alias(f"{kind}_n"))
    return add_row_number(counts, [f"{kind}_id"], "index", start=FIRST_INDEX)


class FactorStore:
    """Versioned models stored under `path`. The latest is active and supports adding new users."""

    def __init__(self, spark: SparkSession, path: str):
        self._models = VersionedFolder(spark, path)

    def _table(self, version: Version, kind: str) -> Table:
        return Table(
            self._models.spark, f"{version.path}/{kind}_factors", _factor_schema(kind)
        )

    def save(self, model: FactorModel) -> FactorModel:
        """Commit the factors and settings as one version, and return the reloaded model."""
        factors = dict(zip(_ENTITY_TYPES, (model.users, model.movies)))
        with self._models.new_version(**asdict(model.settings)) as version:
            map_concurrently(
                self._models.spark,
                lambda kind: self._table(version, kind).replace(factors[kind]),
                _ENTITY_TYPES,
            )
        return self.load()

    def load(self) -> FactorModel:
        """Load the latest model."""
        version = self._models.require_latest()
        users, movies = (self._table(version, kind).read() for kind in _ENTITY_TYPES)
        return FactorModel(users, movies, AlsSettings(**version.notes))

    def add_users(self, ratings: DataFrame) -> DataFrame:
        """Append and return the result of `FactorModel.fold_in`. Existing users are skipped."""
        new_users = materialize(self.load().fold_in(ratings))
        self._table(self._models.require_latest(), "user").add(new_users)
        return new_users
