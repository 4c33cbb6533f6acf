import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.operators.itemsets import analysis
from reelmine.operators.itemsets.apriori import apriori
from reelmine.operators.itemsets.baskets import (
    Baskets,
    RelativeSupport,
    filter_by_gender,
)
from reelmine.operators.itemsets.condensed import (
    mine_closed_itemsets,
    mine_top_k_itemsets,
)
from reelmine.operators.itemsets.mining import ItemsetMiner, frequent_itemsets
from reelmine.operators.itemsets.overlap import generate_candidate_pairs
from reelmine.operators.itemsets.rules import generate_association_rules
from reelmine.queries.itemsets import approx_frequent_itemsets, top_itemsets_by_size
from reelmine.sinks.versions import VersionedFolder
from tests import brute_force
from tests.awkward import COHORT_MOVIE_IDS, generate_edge_case_tables, write_dataset
from tests.support import (
    PAIRS,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    stopping_at,
    stored,
)


def create_pairs(spark, baskets):
    return stored(
        spark, [(i, item) for i, basket in enumerate(baskets) for item in basket], PAIRS
    )


def create_baskets(spark, baskets):
    return Baskets.of(create_pairs(spark, baskets))


def random_baskets(seed, n=80):
    rng = random.Random(seed)
    items = [-3, 9, 110, 2**40, *range(20, 32)]
    weights = [1 / (rank + 2) for rank in range(len(items))]
    return [set(rng.choices(items, weights, k=rng.randrange(1, 10))) for _ in range(n)]


def to_itemset_rows(supports):
    return [(list(items), len(items), n) for items, n in supports.items()]


def assert_itemsets(result, supports):
    assert sorted(collect_rows(result)) == sorted(to_itemset_rows(supports))


def test_min_support_is_inclusive_and_duplicate_baskets_count_separately(spark):
    baskets = create_baskets(
        spark, [[10, 20, 30], [10, 20, 30, 30], [10, 20], [20, 30, 110], [9, 110]]
    )
    ordered = analysis.order_itemsets(frequent_itemsets(baskets, 2)).orderBy(
        "size", "position"
    )
    assert collect_rows(ordered.select("itemset", "support")) == [
        *[("(10)", 3), ("(20)", 4), ("(30)", 3), ("(110)", 2)],
        *[("(10,20)", 3), ("(10,30)", 2), ("(20,30)", 3), ("(10,20,30)", 2)],
    ]
    assert frequent_itemsets(baskets, 5).isEmpty()


def test_relative_support_is_exact():
    assert [RelativeSupport(7).of(n) for n in (0, 100, 101)] == [1, 7, 8]
    assert RelativeSupport(Fraction("0.1")).of(3000) == 3
    with pytest.raises(ValueError):
        RelativeSupport(0)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(-2, 5)), min_size=3, max_size=15), st.integers(1, 3)
)
def test_frequent_itemsets_match_brute_force(spark, baskets, support):
    itemsets = frequent_itemsets(create_baskets(spark, baskets), support)
    assert_itemsets(itemsets, brute_force.supports(baskets, support))


@pytest.mark.parametrize("support, max_size", [(1, 3), (4, None)])
def test_levelwise_mining_with_prefix_filter_matches_brute_force(
    spark, at_scale, support, max_size
):
    baskets = random_baskets(support)
    expected = brute_force.supports(baskets, support)
    expected = {
        items: n for items, n in expected.items() if len(items) <= (max_size or 99)
    }
    assert_itemsets(
        frequent_itemsets(create_baskets(spark, baskets), support, max_size), expected
    )


def test_basket_with_all_items_does_not_cause_pair_explosion(spark):
    basket_items = [
        (basket, item, 3) for item in range(30_000) for basket in (-1, -2, item // 2)
    ]
    basket_items = stored(
        spark, basket_items, "basket_id bigint, item bigint, item_support bigint"
    )
    assert generate_candidate_pairs(basket_items, min_support=3).count() == 15_000


def test_apriori_resumes_from_last_committed_level(spark, tmp_path):
    baskets = random_baskets(2)
    stored_baskets = create_baskets(spark, baskets)
    expected = brute_force.supports(baskets, 6)
    with stopping_at(ItemsetMiner, "next_level", call=2):
        apriori(stored_baskets, 6, str(tmp_path))
    assert_itemsets(apriori(stored_baskets, 6, str(tmp_path)), expected)
    sizes = [
        level.notes["size"]
        for level in VersionedFolder(spark, str(tmp_path)).committed()
    ]
    assert len(sizes) == len(set(sizes)) > 2
    assert_itemsets(
        apriori(stored_baskets, 30, str(tmp_path)), brute_force.supports(baskets, 30)
    )


def test_closed_itemsets_match_brute_force(spark, either_plan):
    baskets = random_baskets(3, n=25) * 2
    supports = brute_force.supports(baskets, 4)
    expected = []
    for items, n in supports.items():
        superset_supports = [
            m for other, m in supports.items() if set(other) > set(items)
        ]
        if n not in superset_supports:
            expected.append((list(items), len(items), n, not superset_supports))
    assert sorted(
        collect_rows(mine_closed_itemsets(create_baskets(spark, baskets), 4))
    ) == sorted(expected)


def test_large_closed_itemset_is_mined_without_enumerating_subsets(spark):
    items = list(range(60))
    closed = mine_closed_itemsets(create_baskets(spark, [items] * 3 + [items[:40]]), 3)
    assert sorted(collect_rows(closed)) == [
        (items[:40], 40, 4, False),
        (items, 60, 3, True),
    ]


@pytest.mark.parametrize(
    "baskets", [random_baskets(4, n=300), [set(range(12)), {3, 40}, {3, 40}]]
)
def test_top_k_itemsets_match_brute_force(spark, baskets):
    ranked = sorted(
        brute_force.supports(baskets).items(), key=lambda kv: (-kv[1], kv[0])
    )
    expected = [
        (list(items), size, n, rank)
        for size in (1, 2, 3)
        for rank, (items, n) in enumerate(
            [kv for kv in ranked if len(kv[0]) == size][:5], 1
        )
    ]
    assert sorted(
        collect_rows(mine_top_k_itemsets(create_baskets(spark, baskets), 5, 3))
    ) == sorted(expected)


def test_generates_next_level_candidates(spark):
    triples = [[1, 2, 3], [1, 2, 4], [1, 3, 4], [3, 4, 5]]
    candidates = analysis.generate_next_candidates(
        stored(spark, zip(triples), "items array<bigint>")
    )
    assert sorted(collect_rows(candidates)) == [([1, 2, 3, 4], 3), ([1, 3, 4, 5], 2)]


@pytest.mark.parametrize("n_chunks", [1, 7])
def test_son_finds_all_frequent_itemsets_regardless_of_chunk_count(spark, n_chunks):
    baskets = random_baskets(5)
    candidates = analysis.generate_son_candidates(
        create_pairs(spark, baskets), RelativeSupport(15), n_chunks
    )
    frequent = candidates.filter("frequent").select("items", "size", "support")
    assert_itemsets(frequent, brute_force.supports(baskets, 12))


def test_min_confidence_is_inclusive(spark):
    baskets = create_baskets(spark, [[1, 2]] * 3 + [[1]] * 2 + [[2]] * 3)
    rules = generate_association_rules(
        frequent_itemsets(baskets, 3), baskets.total, Fraction(3, 5)
    )
    assert_same_rows(rules, [([1], 2, 3, 0.6, 0.8)])


def test_sampled_support_is_within_error_bound(spark):
    users = spark.range(30_000).toDF("user_id")
    pairs = users.selectExpr("user_id", "explode(array(1, 2, 5, 50)) AS movie_id")
    estimates = analysis.estimate_frequent_itemsets(
        pairs.filter("user_id % movie_id = 0"), RelativeSupport(6), error=0.04
    )
    actual = {
        tuple(items): rel_support for items, _, rel_support in collect_rows(estimates)
    }
    exact = {
        (1,): 1,
        (2,): 0.5,
        (5,): 0.2,
        (1, 2): 0.5,
        (1, 5): 0.2,
        (2, 5): 0.1,
        (1, 2, 5): 0.1,
    }
    assert actual == pytest.approx(exact, abs=0.04)
    assert actual != exact


def test_top_and_approx_itemsets_ignore_invalid_ids(spark, tmp_path):
    ratings = [
        row
        for row in generate_edge_case_tables()["ratings"]
        if row[1] not in COHORT_MOVIE_IDS
    ]
    valid_pairs = [
        (user, movie) for user, movie, *_ in ratings if not {user, movie} & {None, -1}
    ]
    baskets = [
        {movie for uid, movie in valid_pairs if uid == user}
        for user in dict(valid_pairs)
    ]
    supports = {
        f"({','.join(map(str, x))})": n
        for x, n in brute_force.supports(baskets).items()
    }
    data = str(write_dataset(tmp_path, {"ratings": ratings}))

    rel_supports = {itemset: n / len(baskets) for itemset, n in supports.items()}
    expected = [
        (itemset, support)
        for itemset, support in rel_supports.items()
        if support >= 0.03
    ]
    assert_same_rows(approx_frequent_itemsets(spark, data).drop("size"), expected)

    top_rows = sorted(collect_rows(top_itemsets_by_size(spark, data)))
    for size in (1, 2, 3, 4):
        counts = sorted(
            (n for x, n in supports.items() if x.count(",") == size - 1), reverse=True
        )
        assert [
            supports[itemset] for k, _, itemset, _ in top_rows if k == size
        ] == counts[:20]


def test_gender_filter_is_pushed_down_to_profile_scan(spark):
    profiles = stored(spark, [(0, "M")], "user_id bigint, gender string")
    assert "EqualTo(gender,M)" in get_executed_plan(
        filter_by_gender(create_pairs(spark, [[1]]), profiles, "M")
    )
