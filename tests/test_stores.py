import random
from datetime import datetime, timezone

import pytest

from reelmine.operators.itemsets.baskets import RelativeSupport
from reelmine.operators.ratings import get_latest_ratings
from reelmine.operators.recommend.similarity import symmetrize_pairs, find_similar_pairs
from reelmine.schemas import RATING_LOG_SCHEMA
from reelmine.sinks.versions import Table
from reelmine.sources.files import Location
from reelmine.stores import itemsets
from reelmine.stores.itemsets import ItemsetStore
from reelmine.stores.ratings import RatingStore
from reelmine.stores.similar_movies import SimilarMovieStore
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, stopping_at, stored


def day(day_of_month):
    return datetime(2023, 1, day_of_month, tzinfo=timezone.utc)


def random_ratings(seed, n_ratings, n_users, rated_at):
    rng = random.Random(seed)
    return [
        (rng.randrange(n_users), rng.randrange(8), rng.randint(1, 5), rated_at)
        for _ in range(n_ratings)
    ]


def group_movies_by_user(ratings):
    return [
        {movie for rater, movie, *_ in ratings if rater == user}
        for user in {row[0] for row in ratings}
    ]


def test_merge_is_atomic_and_upserts_only_newer_ratings(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    ratings = [
        (1, 1, 3.0, day(5)),
        (1, 2, 3.0, day(5)),
        (1, 3, 3.0, None),
        (1, 4, 3.0, day(5)),
    ]
    store.build(stored(spark, ratings, RATING_LOG_SCHEMA))
    newer_ratings = [(1, 2, 4.0, day(5)), (1, 3, 1.0, day(1)), (2, 1, 2.0, None)]
    updates_df = stored(
        spark,
        [(1, 1, 5.0, day(4)), (1, 4, 5.0, None), *newer_ratings],
        RATING_LOG_SCHEMA,
    )
    with stopping_at(Location, "create_text"):
        store.merge(updates_df)
    assert_same_rows(store.table.read(), ratings)
    assert [store.merge(updates_df).notes["rows"] for _ in range(2)] == [3, 0]
    assert_same_rows(store.table.read(), [ratings[0], ratings[3], *newer_ratings])


def test_itemset_refresh_handles_small_and_large_batches(spark, tmp_path):
    store, ratings = ItemsetStore(
        spark, str(tmp_path), RelativeSupport(20)
    ), random_ratings(0, 2400, 500, day(1))
    store.build(stored(spark, ratings, RATING_LOG_SCHEMA))

    def assert_matches_brute_force():
        baskets = group_movies_by_user(ratings)
        expected = brute_force.supports(baskets, RelativeSupport(20).of(len(baskets)))
        assert {
            tuple(items): n for items, n in collect_rows(store.frequent())
        } == expected

    small_batch = [
        (user, movie, 3, day(2)) for user in (1, 2, 3, 4, 900) for movie in range(6)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            itemsets, "frequent_itemsets", lambda *_: pytest.fail("mined afresh")
        )
        store.refresh(stored(spark, small_batch, RATING_LOG_SCHEMA))
    ratings += small_batch
    assert_matches_brute_force()

    large_batch = random_ratings(1, 900, 700, day(3))
    updates_df = stored(spark, large_batch, RATING_LOG_SCHEMA)
    with stopping_at(Table, "replace"):
        store.refresh(updates_df)
    before, after = (
        brute_force.supports(group_movies_by_user(rows))
        for rows in (ratings, ratings + large_batch)
    )
    changes = collect_rows(store.refresh(updates_df))
    assert all(
        (old, new) == (before[tuple(items)], after[tuple(items)])
        for items, old, new, _ in changes
    )
    ratings += large_batch
    assert_matches_brute_force()

    replay_changes = store.refresh(updates_df)
    assert replay_changes.filter(
        "status != 'kept' OR support_before != support_after"
    ).isEmpty()
    assert_matches_brute_force()


def test_similar_movies_match_full_rebuild_after_retrying_interrupted_refresh(
    spark, tmp_path
):
    ratings = random_ratings(2, 45, 14, day(1))
    updates = [
        (user, movie, 1 + user % 5, day(2)) for user in range(6) for movie in (0, 99)
    ]
    store = SimilarMovieStore(spark, str(tmp_path), min_sim=0.3)
    store.build(stored(spark, ratings, RATING_LOG_SCHEMA))
    before = {(a, b): sim for a, b, sim in collect_rows(store.links())}
    latest_ratings = get_latest_ratings(
        stored(spark, ratings + updates, RATING_LOG_SCHEMA)
    )
    rebuilt_links = collect_rows(
        symmetrize_pairs(find_similar_pairs(latest_ratings, 0.3))
    )
    after = {(a, b): sim for a, b, sim in rebuilt_links}

    updates_df = stored(spark, updates, RATING_LOG_SCHEMA)
    with stopping_at(Table, "add", call=2):
        store.refresh(updates_df)
    changes = store.refresh(updates_df)
    assert {row[-1] for row in collect_rows(changes)} == {"kept", "added", "dropped"}
    expected_changes = [
        (*link, before.get(link), after.get(link)) for link in before | after
    ]
    assert_same_rows(changes.drop("status"), expected_changes)
    assert_same_rows(store.links(), rebuilt_links)
    assert_same_rows(
        store.refresh(updates_df), [(*link, link[2], "kept") for link in rebuilt_links]
    )
