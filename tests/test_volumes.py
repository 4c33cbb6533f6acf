"""Test the storage and shuffle volume of the recommenders. All ratings are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import rand

from reelmine.operators.ratings import Holdout
from reelmine.operators.recommend.als import AlsSettings, FactorModel
from reelmine.plans.lineage import materialize
from reelmine.session import using_settings
from tests.support import (
    PAIRS,
    collect_rows,
    sum_shuffle_write_bytes,
    stages_run,
    stored,
)


@pytest.fixture
def shuffled_joins(spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def log(spark):
    """Return 60,000 unsorted ratings, about half of them for ten popular movies."""
    rng, n_ratings = np.random.default_rng(0), 60_000
    columns = {
        "user_id": rng.integers(0, 6000, n_ratings),
        "movie_id": rng.integers(0, rng.choice([10, 4000], n_ratings)),
        "rating": rng.integers(1, 11, n_ratings) / 2,
    }
    return materialize(spark.createDataFrame(pa.table(columns)).coalesce(1))


def test_training_split_shuffles_fewer_bytes_than_unsorted_ratings(spark, log):
    train_df = Holdout.split(log, log.limit(0)).train
    shuffle_bytes = []
    for ratings in (
        train_df,
        materialize(train_df.coalesce(1).sortWithinPartitions(rand(0))),
    ):
        with stages_run(spark) as stages:
            materialize(ratings.repartition(4, "user_id"))
        shuffle_bytes.append(sum_shuffle_write_bytes(stages))
    assert shuffle_bytes[0] < 0.85 * shuffle_bytes[1]


def test_popular_movie_factors_are_not_shuffled_per_prediction(spark, shuffled_joins):
    vectors = np.random.default_rng(0).random((2000, 10))
    user_factors, movie_factors = (
        stored(
            spark,
            enumerate(vectors.tolist()),
            f"{entity}_id long, {entity}_factors array<double>",
        )
        for entity in ("user", "movie")
    )
    pairs = stored(spark, [(user, user % 3) for user in range(2000)], PAIRS)
    model = FactorModel(
        user_factors, movie_factors.filter("movie_id < 3"), AlsSettings()
    )
    with stages_run(spark) as stages:
        predictions = [row[-1] for row in sorted(collect_rows(model.predict(pairs)))]
    assert np.allclose(
        predictions, (vectors * vectors[np.arange(2000) % 3]).sum(axis=1)
    )
    assert sum_shuffle_write_bytes(stages) < 1.7 * vectors.nbytes


def test_factor_lookup_downcasts_to_float32_only_when_lossless(spark, shuffled_joins):
    float64_vectors = np.random.default_rng(0).random((2000, 10))
    pairs = stored(spark, [(i, i) for i in range(2000)], PAIRS)
    shuffle_bytes = []
    for vectors in (float64_vectors.astype(np.float32).astype(float), float64_vectors):
        rows = list(enumerate(vectors.tolist()))
        user_factors, movie_factors = (
            stored(spark, rows, f"{entity}_id long, {entity}_factors array<double>")
            for entity in ("user", "movie")
        )
        with stages_run(spark) as stages:
            predictions = sorted(
                collect_rows(
                    FactorModel(user_factors, movie_factors, AlsSettings()).predict(
                        pairs
                    )
                )
            )
        assert [row[-1] for row in predictions] == (vectors * vectors).cumsum(axis=1)[
            :, -1
        ].tolist()
        shuffle_bytes.append(sum_shuffle_write_bytes(stages))
    assert shuffle_bytes[0] < 0.65 * shuffle_bytes[1]
