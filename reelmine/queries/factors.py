"""Matrix factorisation: training, tuning, serving, and comparison with the other recommenders."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.predictions import run_als
from reelmine.operators.clustering.tastes import taste_hierarchy
from reelmine.operators.ratings import average_ratings
from reelmine.operators.recommend import experiments, serving
from reelmine.operators.recommend.als import FactorModel, FactorStore
from reelmine.operators.recommend.baseline import Baseline
from reelmine.operators.recommend.evaluation import accuracy
from reelmine.plans.lineage import new_persistent_path
from reelmine.plans.tasks import map_concurrently
from reelmine.queries.inputs import load_all_ratings, load_holdout
from reelmine.sinks.versions import publish
from reelmine.sources.dataset import Dataset


def _open_factor_store(spark: SparkSession, output: str | None) -> FactorStore:
    return FactorStore(spark, output or new_persistent_path(spark, "factor-model"))


def als_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the full ALS job on the CSV files: generate, export and evaluate predictions."""
    dataset = Dataset(spark, data_dir)
    input_paths = map_concurrently(
        spark, dataset.text_files, ["rating_csv_lines", "test_csv_lines"]
    )
    return run_als(
        spark, *input_paths, output or new_persistent_path(spark, "als")
    ).result


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unclamped predictions for the rating log's test pairs, excluding cold-start pairs."""
    holdout = load_holdout(spark, data_dir)
    return (
        FactorModel.fit(holdout.train)
        .predict(holdout.requests)
        .filter("prediction IS NOT NULL")
    )


def als_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram, RMSE and unscored count for the held-out ratings."""
    holdout = load_holdout(spark, data_dir)
    return accuracy(FactorModel.fit(holdout.train).predict(holdout.truth)).drop("mse")


def als_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the training ratings, and return its user and movie factors."""
    model = FactorModel.fit(load_holdout(spark, data_dir).train)
    return _open_factor_store(spark, output).save(model).factors()


def als_top_n(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on all ratings; write and return each user's top 10 unrated movies."""
    output = output or new_persistent_path(spark, "recommendations")
    ratings = load_all_ratings(spark, data_dir)
    model = _open_factor_store(spark, f"{output}/model").save(FactorModel.fit(ratings))
    recommendations = serving.recommend_by_factors(model, ratings, n=10)
    return publish(spark, f"{output}/lists", recommendations=recommendations)[
        "recommendations"
    ]


def als_similar_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on all ratings; return each movie's top 5 neighbors in factor space."""
    model = _open_factor_store(spark, output).save(
        FactorModel.fit(load_all_ratings(spark, data_dir))
    )
    return serving.similar_by_factors(model, n=5)


def als_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid search two ranks and three regularisation values, and save the best model."""
    holdout = load_holdout(spark, data_dir)
    scores, best_model = experiments.search_als_grid(
        holdout, ranks=(5, 10), reg_pcts=(10, 25, 50)
    )
    _open_factor_store(spark, output).save(best_model)
    return scores


def als_with_baseline_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each test pair from the saved factors, using the baseline for cold-start pairs."""
    holdout = load_holdout(spark, data_dir)
    model, baseline = map_concurrently(
        spark, lambda model_cls: model_cls.fit(holdout.train), [FactorModel, Baseline]
    )
    saved_model = _open_factor_store(spark, output).save(model)
    return serving.predict_with_fallback(saved_model, baseline, holdout.requests)


def als_fold_in_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model, then fold in new users from `rating_updates` without retraining."""
    store = _open_factor_store(spark, output)
    store.save(FactorModel.fit(load_all_ratings(spark, data_dir)))
    rating_updates = average_ratings(Dataset(spark, data_dir).table("rating_updates"))
    return store.add_users(rating_updates).toDF("user_id", "n", "factors", "rmse")


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare item-based collaborative filtering and ALS errors on the same held-out pairs."""
    return experiments.compare_accuracy(load_holdout(spark, data_dir))


def recommender_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-10 precision, recall and catalogue coverage of three recommenders."""
    return experiments.compare_rankings(load_holdout(spark, data_dir), n=10)


def movie_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie to a hierarchy of 4 broad, 12 narrow and 32 fine taste clusters."""
    levels = {"broad_taste": 4, "narrow_taste": 12, "fine_taste": 32}
    return taste_hierarchy(load_all_ratings(spark, data_dir), levels)
