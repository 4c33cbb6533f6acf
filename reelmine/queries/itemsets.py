"""Frequent itemset queries over movies and users, and analyses built on them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmine.functions.text import format_itemset
from reelmine.jobs.frequent_sets import run_frequent_sets
from reelmine.operators.itemsets import analysis, condensed, rules
from reelmine.operators.itemsets.apriori import apriori
from reelmine.operators.itemsets.baskets import (
    MOVIE_SETS,
    USER_GROUPS,
    Baskets,
    MiningCase,
    RelativeSupport,
)
from reelmine.operators.itemsets.containment import Bundles
from reelmine.operators.itemsets.mining import frequent_itemsets
from reelmine.operators.ratings import extract_interactions
from reelmine.plans.lineage import materialize, new_persistent_path
from reelmine.plans.tasks import map_concurrently, run_concurrently, union_all
from reelmine.sinks import reports
from reelmine.sinks.versions import VersionedFolder
from reelmine.sources.dataset import Dataset
from reelmine.stores.itemsets import ItemsetStore

SEGMENTS = ("M", "F")
# Minimum support for a movie set across all users, and within a user segment or chunk.
OVERALL_SUPPORT = RelativeSupport(3)
SEGMENT_SUPPORT = RelativeSupport(5)
# Minimum support counts: co-rated movies per user group, and matching users per bundle.
GROUP_SUPPORT = 25
BUNDLE_SUPPORT = 5
CASE_SUPPORTS = {MOVIE_SETS: SEGMENT_SUPPORT, USER_GROUPS: GROUP_SUPPORT}
MIN_CONFIDENCE = Fraction(3, 5)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_interactions(Dataset(spark, data_dir).table("ratings"))


def _load_user_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(_pairs(spark, data_dir))


def _load_case_baskets(spark: SparkSession, data_dir: str, case: MiningCase) -> Baskets:
    return case.baskets(
        _pairs(spark, data_dir), Dataset(spark, data_dir).table("user_profiles")
    )


def _load_segment_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    profiles = Dataset(spark, data_dir).table("user_profiles")
    return Baskets.by_segment(_pairs(spark, data_dir), profiles, SEGMENTS)


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(format_itemset("items").alias("itemset"), "*").drop("items")


def _run_case(
    spark: SparkSession, data_dir: str, case: MiningCase, output: str | None
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    files = map_concurrently(
        spark, dataset.text_files, ["rating_dat_lines", "user_dat_lines"]
    )
    output = output or new_persistent_path(spark, "frequent-sets")
    return run_frequent_sets(
        spark, case.number, *files, CASE_SUPPORTS[case], output
    ).result


def frequent_movie_sets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run case 1 end to end on the '::' files: movie sets rated by at least 5% of male users."""
    return _run_case(spark, data_dir, MOVIE_SETS, output)


def frequent_user_groups_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run case 2 end to end on the '::' files: female user groups with 25+ co-rated movies."""
    return _run_case(spark, data_dir, USER_GROUPS, output)


def write_itemset_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine both cases from the rating log, write their reports, and return the report lines."""
    folder = VersionedFolder(
        spark, output or new_persistent_path(spark, "itemset-reports")
    )
    with folder.new_version() as version:

        def write_case_report(case: MiningCase) -> DataFrame:
            baskets = _load_case_baskets(spark, data_dir, case)
            min_support = baskets.min_support(CASE_SUPPORTS[case])
            itemsets = materialize(
                analysis.order_itemsets(frequent_itemsets(baskets, min_support))
            )
            reports.write_itemset_report(
                itemsets, f"{version.path}/{case.report_name(min_support)}"
            )
            return reports.format_itemset_lines(itemsets).selectExpr(
                f"{case.number} AS case_no", "*"
            )

        return union_all(map_concurrently(spark, write_case_report, CASE_SUPPORTS))


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine case 1 from the rating log, including the support counts that the report omits."""
    baskets = _load_case_baskets(spark, data_dir, MOVIE_SETS)
    return _format_itemsets(frequent_itemsets(baskets, SEGMENT_SUPPORT))


def frequent_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine case 2 from the rating log, including the support counts that the report omits."""
    baskets = _load_case_baskets(spark, data_dir, USER_GROUPS)
    return _format_itemsets(frequent_itemsets(baskets, GROUP_SUPPORT))


def baskets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case 1 baskets: the movies rated by each male user."""
    baskets = _load_case_baskets(spark, data_dir, MOVIE_SETS)
    return baskets.as_arrays().toDF("user_id", "movie_ids", "size")


def baskets_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case 2 baskets: each movie's female raters, in chunks of up to 1,000."""
    baskets = _load_case_baskets(spark, data_dir, USER_GROUPS)
    return baskets.as_pieces().toDF("movie_id", "piece", "user_ids", "size")


def frequent_movies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each gender segment, the movies rated by at least 1% of its users."""
    baskets = _load_segment_baskets(spark, data_dir)
    frequent_movies = analysis.frequent_items_by_segment(
        baskets, SEGMENTS, RelativeSupport(1)
    )
    return frequent_movies.toDF("gender", "movie_id", "support", "n_baskets")


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate 3-itemsets from the movie pairs with at least 1% support."""
    itemsets = frequent_itemsets(
        _load_user_baskets(spark, data_dir), RelativeSupport(1), max_size=2
    )
    candidates = analysis.generate_next_candidates(itemsets.filter("size = 2"))
    return _format_itemsets(
        candidates.withColumnRenamed("n_subsets", "n_frequent_pairs")
    )


def apriori_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent movie sets across all users with Apriori. Reuse `output` to resume a run."""
    levels_path = output or new_persistent_path(spark, "itemset-levels")
    return analysis.order_itemsets(
        apriori(_load_user_baskets(spark, data_dir), OVERALL_SUPPORT, levels_path)
    )


def son_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SON candidate itemsets from four user chunks and flag the globally frequent ones."""
    return _format_itemsets(
        analysis.generate_son_candidates(
            _pairs(spark, data_dir), SEGMENT_SUPPORT, n_chunks=4
        )
    )


def _load_bundles_and_baskets(spark: SparkSession, data_dir: str) -> list:
    bundle_members = Dataset(spark, data_dir).table("movie_bundles")
    return run_concurrently(
        spark,
        lambda: Bundles.of(bundle_members),
        lambda: _load_user_baskets(spark, data_dir),
    )


def match_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bundle to the users who rated all of its movies."""
    bundles, baskets = _load_bundles_and_baskets(spark, data_dir)
    return bundles.matches(baskets).toDF("bundle_id", "user_id")


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support counts for the bundles fully rated by at least five users."""
    bundles, baskets = _load_bundles_and_baskets(spark, data_dir)
    return bundles.supports(baskets, BUNDLE_SUPPORT)


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets by size at three thresholds per case, to tune minimum support."""
    thresholds_by_case = {
        MOVIE_SETS: {percent: RelativeSupport(percent) for percent in (5, 10, 20)},
        USER_GROUPS: {n_movies: n_movies for n_movies in (25, 30, 35)},
    }

    def sweep_case(case: MiningCase) -> DataFrame:
        baskets = _load_case_baskets(spark, data_dir, case)
        min_supports = {
            setting: baskets.min_support(support)
            for setting, support in thresholds_by_case[case].items()
        }
        itemset_counts = analysis.sweep_supports(baskets, min_supports)
        return itemset_counts.selectExpr(f"{case.number} AS case_no", "*")

    return union_all(map_concurrently(spark, sweep_case, thresholds_by_case))


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed itemsets of users with at least 25 co-rated movies and flag the maximal ones."""
    baskets = Baskets.of(_pairs(spark, data_dir), basket="movie_id", item="user_id")
    return _format_itemsets(condensed.mine_closed_itemsets(baskets, GROUP_SUPPORT))


def top_itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movie sets by support for each size from 1 to 4."""
    top_itemsets = condensed.mine_top_k_itemsets(
        _load_user_baskets(spark, data_dir), k=20, max_size=4
    )
    return _format_itemsets(top_itemsets).select("size", "rank", "itemset", "support")


def _mine_rules(baskets: Baskets) -> DataFrame:
    itemsets = frequent_itemsets(baskets, OVERALL_SUPPORT)
    return rules.generate_association_rules(itemsets, baskets.total, MIN_CONFIDENCE)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules 'who rated these also rated that' with 3% support and 60% confidence."""
    mined_rules = _mine_rules(_load_user_baskets(spark, data_dir))
    return mined_rules.withColumn("antecedent", format_itemset("antecedent"))


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three unrated movies for each user, ranked by rule confidence."""
    baskets = _load_user_baskets(spark, data_dir)
    recommendations = rules.recommend_by_rules(_mine_rules(baskets), baskets, n=3)
    return recommendations.toDF("user_id", "rank", "movie_id", "confidence")


def segment_itemset_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare support between male and female users for movie sets frequent in either segment."""
    baskets = _load_segment_baskets(spark, data_dir)
    segment_columns = [
        col(f"{metric}s")[i].alias(f"{metric}_{segment.lower()}")
        for metric in ("support", "share")
        for i, segment in enumerate(SEGMENTS)
    ]
    contrast = analysis.contrast_segments(baskets, SEGMENTS, SEGMENT_SUPPORT)
    return _format_itemsets(contrast.select("items", *segment_columns, "frequent_in"))


def refresh_frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the itemset store, apply rating updates, and report added, dropped and kept sets."""
    dataset = Dataset(spark, data_dir)
    store = ItemsetStore(
        spark, output or new_persistent_path(spark, "itemset-store"), OVERALL_SUPPORT
    )
    store.build(dataset.table("ratings"))
    return _format_itemsets(store.refresh(dataset.table("rating_updates")))


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent movie sets from a user sample, with relative support within 0.005."""
    interactions = _pairs(spark, data_dir)
    return _format_itemsets(
        analysis.estimate_frequent_itemsets(interactions, OVERALL_SUPPORT, error=0.005)
    )
