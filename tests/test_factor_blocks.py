"""Test blocked matrix factorization against Spark ML's ALS. All ratings are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from reelmine.kernels import least_squares
from reelmine.kernels.arrow import from_bytes, to_bytes, to_values
from reelmine.operators.recommend import als, als_blocks
from reelmine.operators.recommend.als import AlsSettings, AlsTrainer, FactorModel
from reelmine.plans.lineage import materialize
from tests.support import (
    collect_rows,
    list_shuffle_files,
    sum_shuffle_write_bytes,
    stages_run,
)

N_BLOCKS = 4


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate 10,000 users, each rating up to 4 of 6,000 niche movies and 3 of 10 popular ones."""
    rng, n_users = np.random.default_rng(0), 10_000
    movies = np.hstack(
        [rng.integers(10, 6010, (n_users, 4)), rng.integers(0, 10, (n_users, 3))]
    )
    users, movies = np.unique([np.arange(n_users).repeat(7), movies.ravel()], axis=1)
    columns = {
        "user_id": users,
        "movie_id": movies,
        "rating": rng.integers(4, 11, len(users)) / 2,
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture
def in_blocks(ratings, monkeypatch):
    for limit in ("_MIN_RATINGS_PER_BLOCK", "_MAX_RATINGS_PER_BLOCK"):
        monkeypatch.setattr(als, limit, ratings.count() // N_BLOCKS + 1)


def collect_vectors(*factor_dfs):
    return np.array([row[-1] for df in factor_dfs for row in sorted(collect_rows(df))])


def fit_spark_ml_als(ratings, settings):
    column_params = {"userCol": "user_id", "itemCol": "movie_id"}
    estimator = ALS(
        rank=settings.rank, regParam=settings.reg, seed=settings.seed, **column_params
    )
    return estimator.setMaxIter(settings.iterations).setNumBlocks(N_BLOCKS).fit(ratings)


def test_blocked_als_matches_spark_ml_factors_with_less_shuffle(
    spark, ratings, in_blocks
):
    with stages_run(spark) as stages:
        model = FactorModel.fit(ratings)
    with stages_run(spark) as baseline_stages:
        baseline = fit_spark_ml_als(ratings, model.settings)
    errors = collect_vectors(model.users, model.movies) - collect_vectors(
        baseline.userFactors, baseline.itemFactors
    )
    assert np.abs(errors).max() < 1e-3 and np.abs(errors).mean() < 1e-4
    assert sum_shuffle_write_bytes(stages) < 0.6 * sum_shuffle_write_bytes(
        baseline_stages
    )


def test_low_rank_factors_are_not_quantized_and_checkpoints_remove_shuffle_files(
    spark, ratings, in_blocks, monkeypatch
):
    monkeypatch.setattr(als_blocks, "_ITERATIONS_ON_DISK", 2)
    trainer = AlsTrainer(ratings)
    settings = AlsSettings(rank=4, iterations=4, reg=0.1, seed=-3)
    files_before = list_shuffle_files(spark)
    model = trainer.fit(settings)
    assert list_shuffle_files(spark) <= files_before
    baseline = fit_spark_ml_als(ratings, settings)
    errors = collect_vectors(model.users, model.movies) - collect_vectors(
        baseline.userFactors, baseline.itemFactors
    )
    assert np.abs(errors).max() < 1e-4 and np.abs(errors).mean() < 1e-6


def sum_by_block(trainer, column_name):
    block_dfs = trainer._ratings._blocks.values()
    return [
        [to_values(from_bytes(row[1])[column_name]).sum() for row in collect_rows(df)]
        for df in block_dfs
    ]


def create_cohort_blocks(spark, monkeypatch, n_clubs, size):
    """Build a trainer where users rate all movies in their cohort. Shuffled IDs hide membership."""
    cohort, user, movie = np.indices((n_clubs, size, size)).reshape(3, -1)
    ids = (
        np.random.default_rng(0)
        .permutation(2 * n_clubs * size)
        .reshape(2, n_clubs, size)
    )
    columns = {
        "user_id": ids[0, cohort, user],
        "movie_id": ids[1, cohort, movie],
        "rating": user % 5,
    }
    for limit in ("_MIN_RATINGS_PER_BLOCK", "_MAX_RATINGS_PER_BLOCK"):
        monkeypatch.setattr(als, limit, len(cohort) // N_BLOCKS)
    return AlsTrainer(materialize(spark.createDataFrame(pa.table(columns))))


def test_cohort_vectors_are_routed_to_few_blocks(spark, monkeypatch):
    trainer = create_cohort_blocks(spark, monkeypatch, n_clubs=500, size=8)
    assert np.sum(sum_by_block(trainer, "route_sizes")) < 1.5 * 2 * 500 * 8


def test_single_large_cohort_does_not_skew_blocks(spark, monkeypatch):
    trainer = create_cohort_blocks(spark, monkeypatch, n_clubs=1, size=200)
    for block_sizes in sum_by_block(trainer, "counts"):
        assert (
            sum(block_sizes) == 200 * 200
            and max(block_sizes) <= 1.2 * sum(block_sizes) / N_BLOCKS
        )


def measure_block_bytes(n_ids):
    """Return the byte size of a block of 20,000 users with 5 ratings each and IDs below `n_ids`."""
    rng, n_ratings = np.random.default_rng(0), 100_000
    movies = rng.choice(n_ids, 20_000, replace=False)[
        rng.integers(20_000, size=n_ratings)
    ]
    columns = {
        "block": np.zeros(n_ratings, np.int32),
        "id": rng.choice(n_ids, 20_000, replace=False).repeat(5),
        "other": movies,
        "other_block": movies % N_BLOCKS,
        "rating": np.float32(rng.integers(1, 11, n_ratings) / 2),
        "reads": np.ones(n_ratings, bool),
        "sends": np.ones(n_ratings, bool),
    }
    return len(
        least_squares.build_block_layout(pa.table(columns), N_BLOCKS)["layout"][
            0
        ].as_py()
    )


@pytest.mark.parametrize("n_ids", [100_000, 10_000_000])
def test_block_layout_uses_under_four_bytes_per_rating(n_ids):
    assert measure_block_bytes(n_ids) < 4 * 100_000


@pytest.mark.parametrize("n_rows", [0, 1, 150])
def test_serialization_round_trip_is_lossless(n_rows):
    ids = [-(2**63), *range(98), 2**63 - 1]
    columns = {
        "rising": ids,
        "falling": ids[::-1],
        "small": np.linspace(-128, 127, 100).astype(np.int8),
        "rating": np.logspace(-40, 38, 100).astype(np.float32),
        "flag": np.arange(100) % 3 == 0,
        "lists": [ids[: row % 50] for row in range(100)],
    }
    table = pa.concat_tables([pa.table(columns)] * 2).slice(3, n_rows)
    assert from_bytes(to_bytes(table)).equals(table)


def test_quantized_vectors_round_trip_within_tolerance_at_any_magnitude():
    scales = np.append(0, np.logspace(-30, 30, 99))[:, None]
    vectors = (np.random.default_rng(0).normal(size=(100, 10)) * scales).astype(
        np.float32
    )
    full_payload, empty_payload = least_squares._encode_vectors(
        vectors, [np.arange(100), np.arange(0)], rounded=True
    )
    errors = least_squares._decode_vectors(
        full_payload, 10, rounded=True
    ) - vectors.astype(float)
    tolerances = 1e-4 * np.linalg.norm(vectors.astype(float), axis=1)
    assert (np.linalg.norm(errors, axis=1) <= tolerances).all()
    assert least_squares._decode_vectors(empty_payload, 10, rounded=True).shape == (
        0,
        10,
    )
