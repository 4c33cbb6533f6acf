import random
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id, struct

from reelmine.plans import skew
from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    scratch_scope,
    get_checkpoint_dir,
)
from reelmine.plans.pairs import pairs_by_key
from reelmine.plans.ranking import (
    collect_into_chunks,
    add_row_number,
    add_group_row_number,
    top_k,
)
from reelmine.plans.tasks import run_concurrently
from reelmine.sources.files import Location
from tests.support import assert_same_rows, get_executed_plan, collect_rows, stored

# Key 0 holds two thirds of the rows.
SKEWED_ROWS = [
    (0 if i % 3 else i % 30, i) for i in random.Random(0).sample(range(900), 900)
]


@pytest.fixture(scope="module")
def hot(spark):
    return stored(spark, SKEWED_ROWS, "key bigint, value bigint")


def largest_share(df, group_col):
    counts = [n for _, n in collect_rows(df.groupBy(group_col).count())]
    return max(counts) / sum(counts)


def test_materialize_writes_to_checkpoint_dir(spark):
    df, n_rows = materialize_with_count(spark.range(5))
    assert n_rows == 5
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope(spark):
        [scoped_files] = run_concurrently(
            spark, lambda: materialize(unscoped_df).inputFiles()
        )
    assert not any(Location(spark, path).exists() for path in scoped_files)
    assert unscoped_df.count() == 5


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, at_scale, how):
    fact_df = stored(
        spark, SKEWED_ROWS + [(None, 1), (3, 3)] * 90, "key bigint, value bigint"
    )
    lookup_df = stored(
        spark, [(0, "a"), (0, "b"), (6, "c"), (None, "d")], "key bigint, tag string"
    )
    joined_df = skew.skew_join(fact_df, lookup_df, "key", how)
    assert skew.SALT_COLUMN in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(fact_df.join(lookup_df, "key", how)))


def test_only_tables_within_the_threshold_are_broadcast(spark, hot):
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.skew_join(hot, hot.toDF("key", "other"), "key")
    )
    large_df = spark.range(10**7).toDF("key")
    assert not skew.fits_broadcast(large_df)
    assert "Broadcast" not in get_executed_plan(
        skew.skew_join(large_df, large_df.toDF("key"), "key")
    )


def test_materializes_aggregates_but_not_filtered_scans(at_scale, hot):
    scan_df = hot.filter("key > 0")
    counts_df = hot.groupBy("key").count()
    assert skew.materialize_if_needed(scan_df) is scan_df
    assert "Aggregate" not in get_executed_plan(skew.materialize_if_needed(counts_df))


def test_small_fact_table_prefilters_large_lookup_without_shuffle(spark, hot):
    joined_df = skew.skew_join(
        hot, spark.range(3, 10**7).toDF("key"), "key", "left_anti"
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, [row for row in SKEWED_ROWS if row[0] < 3])


def test_salting_distributes_hot_key(at_scale, hot):
    hot_keys, _ = skew.find_hot_keys(hot, ["key"])
    salted_df, _ = skew.salt(hot, hot, ["key"], hot_keys)
    assert largest_share(salted_df, struct("key", skew.SALT_COLUMN)) < 0.15


@pytest.mark.parametrize("keys", [["key"], ["key", "kind"]])
def test_salting_distributes_null_keys(at_scale, hot, keys):
    fact_df = materialize(
        hot.selectExpr("nullif(key, 0) AS key", "'a' AS kind", "value")
    )
    salted_df, _ = skew.salt(
        fact_df, fact_df, keys, skew.find_hot_keys(fact_df, keys)[0]
    )
    assert largest_share(salted_df, struct(*keys, skew.SALT_COLUMN)) < 0.15


def test_salted_join_supports_mixed_int_and_bigint_keys(spark, at_scale, hot):
    lookup_df = stored(spark, [(0, "a"), (6, "b")], "key int, tag string")
    assert_same_rows(
        skew.skew_join(hot, lookup_df, "key"), collect_rows(hot.join(lookup_df, "key"))
    )


def test_salting_distributes_high_fanout_keys(spark, at_scale, hot):
    fact_df = stored(
        spark, [(0, 600, "a"), (0, 600, "b"), (3, 30, "c")], "key long, n int, x string"
    )
    joined_df = skew.skew_join(fact_df, hot, "key", matches="n")
    assert_same_rows(joined_df, collect_rows(fact_df.join(hot, "key")))
    _, salted_lookup_df = skew.salt(
        fact_df, hot, ["key"], skew.find_hot_keys(fact_df, ["key"], "n")[0]
    )
    assert largest_share(salted_lookup_df, struct("key", skew.SALT_COLUMN)) < 0.05


def test_rows_are_numbered_across_range_partitions(at_scale, hot):
    numbered_df = add_row_number(hot, ["key", "value"], "number", start=0)
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df, [(*row, i) for i, row in enumerate(sorted(SKEWED_ROWS))]
    )


def test_rows_are_numbered_within_groups(either_plan, hot):
    expected = [
        (key, value, sum(k == key and v <= value for k, v in SKEWED_ROWS))
        for key, value in SKEWED_ROWS
    ]
    assert_same_rows(add_group_row_number(hot, "key", ["value"], "number"), expected)


def test_chunks_contain_all_entries_in_order(either_plan, hot):
    expected = []
    for key in {key for key, _ in SKEWED_ROWS}:
        values = sorted(value for k, value in SKEWED_ROWS if k == key)
        starts = range(0, len(values), 100)
        expected += [
            (key, start // 100, values[start : start + 100], len(values))
            for start in starts
        ]
    chunks_df = collect_into_chunks(hot, "key", ["value"], 100)
    assert_same_rows(
        chunks_df.select("key", "piece", "entries.value", "size"), expected
    )


def test_top_k_limits_groups_before_shuffle(hot):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k(hot, ["key"], ["value"], 3)
    )


def test_pairs_by_key_returns_all_pairs_and_distributes_hot_key(either_plan, hot):
    rows = [row for row in SKEWED_ROWS if row[1] < 150]
    expected = [
        (a[0], a[1], b[1]) for a, b in combinations(sorted(rows), 2) if a[0] == b[0]
    ]
    pairs = pairs_by_key(hot.filter("value < 150"), "key", ["value"])
    assert_same_rows(
        pairs.select("key", "a.value", "b.value").toDF("key", "a", "b"), expected
    )
    assert largest_share(pairs.select(spark_partition_id().alias("task")), "task") < 0.3
