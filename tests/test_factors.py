"""ALS is randomly initialised, so these tests check model invariants and holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelmine.operators.ratings import average_ratings
from reelmine.operators.recommend import serving
from reelmine.operators.recommend.als import AlsSettings, FactorModel, FactorStore
from reelmine.plans.lineage import materialize
from reelmine.queries import factors
from reelmine.queries.inputs import load_all_ratings, load_holdout
from reelmine.sources.dataset import Dataset
from tests import brute_force
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import PAIRS, collect_rows, stored


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "awkward_at_scale"])
def any_data(request, data, tmp_path_factory):
    if request.param == "sample":
        return data
    request.getfixturevalue("at_scale")
    return str(
        write_dataset(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    )


@pytest.fixture(scope="module")
def train(spark, data):
    return load_holdout(spark, data).train.toPandas()


@pytest.fixture(scope="module")
def scorable(spark, data, train):
    truth = load_holdout(spark, data).truth.toPandas()
    return truth[
        truth.user_id.isin(train.user_id) & truth.movie_id.isin(train.movie_id)
    ]


@pytest.fixture(scope="module")
def rmse_of_mean(train, scorable):
    return rms(scorable.rating - train.rating.mean())


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def to_factor_matrix(factors_df):
    ids, _, vectors = zip(*sorted(collect_rows(factors_df)))
    return pd.DataFrame(list(vectors), index=list(ids))


def load_factors(spark, path):
    model = FactorStore(spark, str(path)).load()
    return to_factor_matrix(model.users), to_factor_matrix(model.movies)


def dot_products(users, movies, pairs):
    return (
        users.loc[pairs.user_id].to_numpy() * movies.loc[pairs.movie_id].to_numpy()
    ).sum(axis=1)


def solve_user_factors(movies, ratings):
    rated = movies.loc[ratings.movie_id].to_numpy()
    penalty = 0.5 * len(rated) * np.eye(10)
    return np.linalg.solve(rated.T @ rated + penalty, rated.T @ ratings.rating)


def test_factors_minimise_count_weighted_loss(spark, data, train, tmp_path):
    result = factors.als_factors(spark, data, str(tmp_path)).toPandas()
    for kind in ("user", "movie"):
        counts = result[result.kind == kind].set_index("id").n
        assert counts.to_dict() == train[f"{kind}_id"].value_counts().to_dict()
        assert counts.index.max() > 2**32
    users, movies = load_factors(spark, tmp_path)
    for user, ratings in list(train.groupby("user_id"))[::20]:
        expected = solve_user_factors(movies, ratings)
        assert users.loc[user].tolist() == pytest.approx(expected, abs=1e-4)
    sq_norms = np.square([users.loc[train.user_id], movies.loc[train.movie_id]]).sum(
        axis=(0, 2)
    )
    loss = np.mean(
        (train.rating - dot_products(users, movies, train)) ** 2 + sq_norms / 2
    )
    assert loss <= 0.92 * (train.rating.var() + train.rating.mean() - 0.25)


def test_als_job_predicts_held_out_ratings(spark, data):
    result = factors.als_job(spark, data).toPandas()
    assert np.isfinite(result.prediction).all() and result.rating.isna().any()
    assert not result.duplicated(["user_id", "movie_id"]).any()
    rated = result.dropna()
    assert rated.prediction.corr(rated.rating) >= 0.45
    assert 0.85 <= rms(rated.rating - rated.prediction) / rated.rating.std() <= 1.05


def test_accuracy_drops_only_cold_start_pairs(spark, data, scorable, rmse_of_mean):
    metrics = factors.als_accuracy(spark, data).toPandas()
    assert metrics.n.sum() == metrics.n_scored[0] == len(scorable)
    assert (
        metrics.n_dropped[0]
        == load_holdout(spark, data).truth.count() - len(scorable)
        > 0
    )
    assert 0.85 <= metrics.rmse[0] / rmse_of_mean <= 1.05
    scored = factors.als_predict(spark, data).toPandas().dropna()
    assert rms(scored.rating - scored.prediction) == pytest.approx(metrics.rmse[0])


def test_baseline_fallback_applies_only_to_cold_start_pairs(spark, any_data, tmp_path):
    result = factors.als_with_baseline_fallback(
        spark, any_data, str(tmp_path)
    ).toPandas()
    users, movies = load_factors(spark, tmp_path)
    has_factors = result.user_id.isin(users.index) & result.movie_id.isin(movies.index)
    assert len(result) == load_holdout(spark, any_data).requests.count()
    assert (result.source == np.where(has_factors, "als", "baseline")).all()
    assert (result.prediction == result.fallback)[~has_factors].all()
    unclamped = dot_products(users, movies, result[has_factors])
    assert np.allclose(result.prediction[has_factors], unclamped.clip(0, 5))


def test_top_n_matches_brute_force(spark, any_data, tmp_path):
    result = factors.als_top_n(spark, any_data, str(tmp_path)).toPandas()
    result = result.sort_values(["user_id", "rank"])
    users, movies = load_factors(spark, tmp_path / "model")
    rated = load_all_ratings(spark, any_data).toPandas()
    scores = users.to_numpy() @ movies.to_numpy().T
    rated_idx = users.index.get_indexer(rated.user_id), movies.index.get_indexer(
        rated.movie_id
    )
    scores[rated_idx] = -np.inf
    assert np.allclose(
        result.score, -np.sort(-scores)[:, :10].ravel(), rtol=0, atol=1e-9
    )
    assert np.allclose(
        result.score, dot_products(users, movies, result), rtol=0, atol=1e-9
    )
    assert (
        result.merge(rated).empty
        and not result.duplicated(["user_id", "movie_id"]).any()
    )


def test_similar_movies_match_brute_force(spark, any_data, tmp_path):
    result = factors.als_similar_movies(spark, any_data, str(tmp_path)).toPandas()
    result = result.sort_values(["movie_id", "rank"])
    _, movies = load_factors(spark, tmp_path)
    normed = movies.to_numpy() / np.maximum(
        np.linalg.norm(movies, axis=1, keepdims=True), 1e-300
    )
    cosines = normed @ normed.T
    np.fill_diagonal(cosines, -np.inf)
    pair_idx = tuple(
        movies.index.get_indexer(result[col]) for col in ("movie_id", "neighbor_id")
    )
    assert np.allclose(
        result.cosine, -np.sort(-cosines)[:, :5].ravel(), rtol=0, atol=1e-12
    )
    assert np.allclose(result.cosine, cosines[pair_idx], rtol=0, atol=1e-12)


def test_serving_handles_zero_and_opposite_vectors(spark):
    movies = [(1, 1, [0, 0]), (2, 1, [1, 0]), (3, 1, [-2, 0]), (4, 1, [3, 0])]
    model = FactorModel(
        stored(
            spark, movies[:3], "user_id long, user_n long, user_factors array<double>"
        ),
        stored(
            spark, movies, "movie_id long, movie_n long, movie_factors array<double>"
        ),
        AlsSettings(rank=2),
    )
    similar = sorted(collect_rows(serving.similar_by_factors(model, 1)))
    assert similar == [(1, 1, 2, 0), (2, 1, 4, 1), (3, 1, 1, 0), (4, 1, 2, 1)]
    rated = stored(
        spark, [(1, 1), (3, 3), *((2, movie) for movie in (1, 2, 3, 4))], PAIRS
    )
    recommendations = sorted(
        collect_rows(serving.recommend_by_factors(model, rated, 2))
    )
    assert recommendations == [(1, 1, 2, 0), (1, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, -2)]


def test_new_user_fold_in_is_idempotent(spark, any_data, tmp_path):
    result = factors.als_fold_in_new_users(spark, any_data, str(tmp_path)).toPandas()
    users, movies = load_factors(spark, tmp_path)
    updates = average_ratings(Dataset(spark, any_data).table("rating_updates"))
    known_ids = load_all_ratings(spark, any_data).toPandas().user_id
    eligible = updates.toPandas()
    eligible = eligible[
        ~eligible.user_id.isin(known_ids) & eligible.movie_id.isin(movies.index)
    ]
    assert sorted(result.user_id) == sorted(set(eligible.user_id))
    for user, n, vector, rmse in result.itertuples(index=False):
        ratings = eligible[eligible.user_id == user]
        assert vector == pytest.approx(solve_user_factors(movies, ratings))
        assert rmse == pytest.approx(
            rms(ratings.rating - dot_products(users, movies, ratings))
        )
        assert n == len(ratings)
    assert FactorStore(spark, str(tmp_path)).add_users(updates).isEmpty()
    assert load_factors(spark, tmp_path)[0].equals(users)


def test_grid_search_saves_best_model(spark, data, scorable, rmse_of_mean, tmp_path):
    grid = factors.als_grid_search(spark, data, str(tmp_path)).toPandas()
    [best] = grid[grid.best].to_dict("records")
    assert (grid.n == len(scorable)).all() and (grid.train_rmse < grid.test_rmse).all()
    assert (
        grid.sort_values("reg_pct")
        .groupby("rank")
        .train_rmse.is_monotonic_increasing.all()
    )
    assert best["test_rmse"] == grid.test_rmse.min() <= 0.95 * rmse_of_mean
    settings = FactorStore(spark, str(tmp_path)).load().settings
    assert (settings.rank, settings.reg) == (best["rank"], best["reg_pct"] / 100)
    errors = scorable.rating - dot_products(*load_factors(spark, tmp_path), scorable)
    assert rms(errors) == pytest.approx(best["test_rmse"])


def test_fit_converges_with_skewed_user_and_movie_keys(spark):
    rng, n = np.random.default_rng(0), 150_000
    tail_ids = np.arange(1, n + 1)
    user_ids = np.concatenate([0 * tail_ids, tail_ids, tail_ids])
    movie_ids = np.concatenate([tail_ids, 0 * tail_ids, rng.permutation(tail_ids)])
    ratings = rng.integers(1, 11, 3 * n) / 2
    ratings_table = pa.table(
        {"user_id": user_ids, "movie_id": movie_ids, "rating": ratings}
    )
    model = FactorModel.fit(materialize(spark.createDataFrame(ratings_table)))
    users = to_factor_matrix(model.users).to_numpy()
    rated = to_factor_matrix(model.movies).to_numpy()[movie_ids]

    def compute_loss(user_factors):
        raters = user_factors[user_ids]
        return np.mean(
            (ratings - (raters * rated).sum(1)) ** 2 + (raters**2 + rated**2).sum(1) / 2
        )

    def sum_by_user(values):
        return np.stack([np.bincount(user_ids, column) for column in values.T], axis=1)

    gram_matrices = np.stack(
        [sum_by_user(rated * column[:, None]) for column in rated.T], axis=1
    )
    gram_matrices += 0.5 * np.bincount(user_ids)[:, None, None] * np.eye(10)
    optimal = np.linalg.solve(
        gram_matrices, sum_by_user(rated * ratings[:, None])[..., None]
    )[..., 0]
    assert compute_loss(users) <= 1.001 * compute_loss(optimal)


def test_recommenders_are_compared_on_the_same_pairs(spark, data, scorable):
    [(n, rmse_cf, rmse_als)] = collect_rows(factors.recommender_comparison(spark, data))
    assert n == len(scorable)
    assert 0.95 <= rmse_als / rmse_cf <= 1.35


def test_popularity_ranking_metrics_match_brute_force(spark, data, train):
    metrics = (
        factors.recommender_ranking_quality(spark, data)
        .toPandas()
        .set_index("recommender")
    )
    liked = load_holdout(spark, data).truth.where("rating >= 4").toPandas()
    popular = (
        train.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:500]
    )
    history = train.groupby("user_id").movie_id.agg(set)
    top_n = {
        user: [m for m in popular if m not in rated][:10]
        for user, rated in history.items()
    }
    hits = sum(
        movie in top_n.get(user, ())
        for user, movie in zip(liked.user_id, liked.movie_id)
    )
    assert sorted(metrics.index) == ["als", "item_cf", "popularity"]
    assert (metrics.n_users == liked.user_id.nunique()).all()
    assert metrics.n_hits["popularity"] == hits
    assert metrics[["precision", "recall", "coverage"]].stack().between(0, 1).all()


def test_taste_clusters_are_nested_and_recover_synthetic_genres(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        (user, movie, 2.0 + 2 * (user % 4 == movie % 4) + rng.random(), None)
        for user in range(200)
        for movie in range(120)
        if rng.random() < 0.4
    ]
    clusters = factors.movie_taste_clusters(
        spark, str(write_dataset(tmp_path, {"ratings": rows}))
    )
    clusters = clusters.toPandas().sort_values("movie_id")
    levels = ["movie_id", "fine_taste", "narrow_taste", "broad_taste"]
    assert clusters[levels].nunique().tolist() == [120, 32, 12, 4]
    for finer, coarser in zip(levels, levels[1:]):
        assert (clusters.groupby(finer)[coarser].nunique() == 1).all()
    assert (clusters.broad_taste == clusters.movie_id % 4).all()
    merges = brute_force.merges(range(120), np.stack(clusters.direction))
    for level, k in zip(levels[1:], (32, 12, 4)):
        expected = brute_force.assign_clusters(range(120), merges[: 120 - k])
        assert clusters[level].tolist() == list(expected.values())


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (factors.als_accuracy, 5),
        (factors.als_grid_search, 6),
        (factors.als_similar_movies, 0),
        (factors.als_fold_in_new_users, 0),
        (factors.recommender_ranking_quality, 3),
        (factors.movie_taste_clusters, 0),
    ],
)
def test_queries_handle_empty_ratings(spark, tmp_path, query, n_rows):
    assert len(collect_rows(query(spark, str(write_dataset(tmp_path, {}))))) == n_rows
