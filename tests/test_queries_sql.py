"""Compare each query expressible in SQL with its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from reelmine.queries import (
    baseline,
    baseline_sql,
    clustering,
    clustering_sql,
    itemsets,
    itemsets_sql,
    loading,
    loading_sql,
    ratings,
    ratings_sql,
    streams,
    streams_sql,
)
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import assert_same_rows, large_data_plans, collect_rows, run_sql

REFERENCE_SQL = {
    loading.read_interactions: loading_sql.PARSED_INTERACTIONS,
    loading.read_users: loading_sql.PARSED_USERS,
    loading.read_ratings: loading_sql.PARSED_RATINGS,
    loading.read_test_pairs: loading_sql.PARSED_TEST_PAIRS,
    loading.read_points: loading_sql.PARSED_POINTS,
    ratings.drop_invalid_ratings: ratings_sql.VALID_RATINGS,
    ratings.holdout_split: ratings_sql.HOLDOUT_SPLIT,
    ratings.holdout_coverage: ratings_sql.HOLDOUT_COVERAGE,
    ratings.distinct_entities: ratings_sql.DISTINCT_ENTITIES,
    ratings.subtract_rating_rows: ratings_sql.NEW_UPDATE_ROWS,
    ratings.upsert_ratings: ratings_sql.UPSERTED_RATINGS,
    ratings.join_user_attributes: ratings_sql.INTERACTIONS_WITH_GENDER,
    ratings.movie_vectors: ratings_sql.MOVIE_VECTORS,
    ratings.user_histories: ratings_sql.USER_HISTORIES,
    itemsets.frequent_movie_sets_job: itemsets_sql.MOVIE_SETS_FROM_FILES,
    itemsets.frequent_user_groups_job: itemsets_sql.USER_GROUPS_FROM_FILES,
    itemsets.write_itemset_report: itemsets_sql.ITEMSET_REPORT_LINES,
    itemsets.frequent_movie_sets: itemsets_sql.MALE_MOVIE_SETS,
    itemsets.frequent_user_groups: itemsets_sql.FEMALE_USER_GROUPS,
    itemsets.baskets_by_user: itemsets_sql.BASKETS_BY_USER,
    itemsets.baskets_by_movie: itemsets_sql.BASKETS_BY_MOVIE,
    itemsets.frequent_movies_by_segment: itemsets_sql.FREQUENT_MOVIES_BY_SEGMENT,
    itemsets.candidate_itemsets: itemsets_sql.CANDIDATE_TRIPLES,
    itemsets.apriori_itemsets: itemsets_sql.FREQUENT_MOVIE_SETS,
    itemsets.son_candidates: itemsets_sql.CHUNK_CANDIDATES,
    itemsets.match_bundles: itemsets_sql.BUNDLE_MATCHES,
    itemsets.bundle_support: itemsets_sql.BUNDLE_SUPPORTS,
    itemsets.itemset_support_sweep: itemsets_sql.SUPPORT_SWEEP,
    itemsets.closed_and_maximal_itemsets: itemsets_sql.CLOSED_USER_GROUPS,
    itemsets.association_rules: itemsets_sql.ASSOCIATION_RULES,
    itemsets.rule_recommendations: itemsets_sql.RULE_RECOMMENDATIONS,
    itemsets.segment_itemset_contrast: itemsets_sql.SEGMENT_CONTRAST,
    itemsets.refresh_frequent_itemsets: itemsets_sql.ITEMSET_CHANGES,
    baseline.bias_model: baseline_sql.BIAS_MODEL,
    baseline.center_ratings: baseline_sql.CENTERED_RATINGS,
    baseline.baseline_prediction_errors: baseline_sql.PREDICTION_ERRORS,
    baseline.baseline_accuracy_by_slice: baseline_sql.ACCURACY_BY_SLICE,
    baseline.baseline_monthly_backtest: baseline_sql.MONTHLY_BACKTEST,
    baseline.write_predictions: baseline_sql.EXPORTED_PREDICTIONS,
    clustering.centroid_clustering_job: clustering_sql.CLUSTERED_FILE_POINTS,
    clustering.cluster_merge_tree: clustering_sql.MERGE_TREE,
    clustering.cluster_count_sweep: clustering_sql.CLUSTER_COUNT_SWEEP,
    clustering.nearest_centroid_label_counts: clustering_sql.NEAREST_CENTROID_LABEL_COUNTS,
    clustering.site_pairwise_distances: clustering_sql.SITE_DISTANCES,
    clustering.closest_pair: clustering_sql.CLOSEST_PAIRS,
    clustering.nearest_point: clustering_sql.NEAREST_POINTS,
    clustering.cluster_profiles: clustering_sql.SITE_PROFILES,
    clustering.cluster_label_counts: clustering_sql.SITE_LABEL_COUNTS,
    clustering.write_cluster_report: clustering_sql.SITE_REPORT_LINES,
    clustering.merge_nearest_clusters: clustering_sql.MUTUALLY_MERGED_SITES,
    clustering.agglomerate_by_site: clustering_sql.CLUSTERS_BY_SITE,
    clustering.agglomerate_summaries: clustering_sql.CLUSTERS_FROM_CELLS,
    streams.stream_rating_ingest: streams_sql.LINES_PER_FILE,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_bias_model: streams_sql.BIASES_FROM_ALL_ROWS,
    streams.stream_bundle_support: streams_sql.BUNDLES_REACHING_SUPPORT,
    streams.stream_monthly_frequent_movies: streams_sql.MONTHLY_FREQUENT_MOVIES,
    streams.stream_item_cf_scoring: streams_sql.SERVED_PREDICTIONS,
    streams.stream_error_monitor: streams_sql.DAILY_ERRORS,
    streams.stream_micro_clusters: streams_sql.GRID_SUMMARIES,
}


@pytest.fixture(scope="module", params=["sf0.001", "awkward_at_scale", "empty"])
def runs(request, spark, data_root, tmp_path_factory):
    """Yield a dataset path and futures for the selected queries, run concurrently to use idle cores."""
    if request.param == "sf0.001":
        data_dir = data_root / request.param
    else:
        tables = {} if request.param == "empty" else generate_edge_case_tables()
        data_dir = write_dataset(tmp_path_factory.mktemp(request.param), tables)
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["runs"] == request.param
    ]

    def run_query(query):
        return query(spark, str(data_dir)).toArrow()

    with (
        large_data_plans(spark)
        if request.param == "awkward_at_scale"
        else nullcontext()
    ):
        pool = ThreadPoolExecutor(4)
        yield data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    data_dir, futures = runs
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    result = futures[query].result()
    assert len(expected) or data_dir.name != "sf0.001"
    assert result.column_names == expected.column_names
    assert_same_rows(result, collect_rows(expected))
