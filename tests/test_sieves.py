"""Test that updates too large to broadcast still shuffle few existing rows. All rows are synthetic."""

from reelmine.plans.lineage import materialize
from reelmine.plans.skew import split_by_key_membership
from reelmine.stores.ratings import RatingStore
from tests.support import (
    assert_same_rows,
    collect_rows,
    sum_shuffle_write_records,
    stages_run,
    stored,
)


def test_key_membership_split_has_no_false_negatives_and_preserves_rows(
    spark, at_scale
):
    rows = [(None,), (7,), *zip(range(-500, 500))]
    keys_df = stored(spark, [(None,), *zip(range(-490, 500, 7))], "key int")
    candidate_df, unmatched_df = split_by_key_membership(
        stored(spark, rows, "key bigint"), keys_df, ["key"]
    )
    assert set(collect_rows(keys_df)) <= set(collect_rows(candidate_df))
    assert candidate_df.count() < 300
    assert_same_rows(candidate_df.union(unmatched_df), rows)


def test_merge_and_read_do_not_shuffle_existing_ratings(spark, at_scale, tmp_path):
    def create_rating_log(start, stop, rating):
        columns = [
            "id AS user_id",
            "id % 50 AS movie_id",
            f"double({rating}) AS rating",
        ]
        rated_at_expr = f"timestamp_seconds({rating}) AS rated_at"
        return materialize(spark.range(start, stop).selectExpr(*columns, rated_at_expr))

    store = RatingStore(spark, str(tmp_path))
    updates_df = create_rating_log(19_800, 20_200, 5)
    store.build(create_rating_log(0, 20_000, 1))
    with stages_run(spark) as stages:
        store.merge(updates_df)
        assert_same_rows(
            store.table.read().groupBy("rating").count(), [(1.0, 19_800), (5.0, 400)]
        )
    assert sum_shuffle_write_records(stages) < 10_000
