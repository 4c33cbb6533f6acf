"""Join utilities that handle data skew, where a single key holds a large share of the rows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmine.plans.lineage import materialize

SALT_COLUMN = "_salt"
# Hot key thresholds: fact rows per key and table rows per key, respectively.
ROWS_PER_SALT = 100_000
TABLE_ROWS_PER_BLOCK = 10_000
SAMPLED_SHARE = 0.01
# Salt only the most skewed keys, to bound the size of the broadcast key list. Any remaining key
# is smaller than all of these, so it accounts for a negligible share of the work.
MAX_HOT_KEYS = 100_000
_MAX_SPLITS = 100_000
# File size is a poor estimate for highly compressible keys, so count them before broadcasting.
MAX_BROADCAST_KEYS = 2_000_000
# The Bloom filter uses 16 bits per key, up to this many 64-bit words; then false positives rise.
MAX_BLOOM_FILTER_WORDS = 1_000_000
# Number of rows a task can sort or aggregate in memory without spilling.
TASK_ROWS = 500_000
# Number of join output rows that cost as much as one shuffled row.
_OUTPUTS_PER_ROW = 10
_EXPENSIVE_OPERATOR_PATTERN = re.compile(r"\b(Join|Aggregate|Window) ")


def fits_broadcast(table: DataFrame) -> bool:
    """Whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The size is that of the files behind it, which bounds any filter, projection or aggregate.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it already has a known size and is cheap to recompute.

    Scans and results derived from small inputs are returned unchanged.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    is_cheap = fits_broadcast(df) or not _EXPENSIVE_OPERATOR_PATTERN.search(
        plan.toString()
    )
    return df if is_cheap else materialize(df)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, before a step that is expensive for its input size.

    Adaptive execution sizes partitions by input bytes and would coalesce them into too few tasks.
    """
    spark = df.sparkSession
    min_partitions = (
        1 if fits_broadcast(df) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core, with at most about `TASK_ROWS` rows per task.

    Adaptive execution relies on compressed size, which is a poor estimate of memory usage.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def prefilter_by_keys(
    table: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` to the join keys in `facts` with a broadcast semi-join, avoiding a shuffle.

    This keeps incremental loads and micro-batches cheap. `table` is returned unchanged unless it
    is large and the keys are small enough to broadcast.
    """
    fact_keys = facts.select(*keys).distinct()
    if (
        fits_broadcast(table)
        or not fits_broadcast(fact_keys)
        or fact_keys.count() > MAX_BROADCAST_KEYS
    ):
        return table
    matching = table.join(broadcast(fact_keys), list(keys), "left_semi")
    return materialize(matching.select(*table.columns))


def split_by_key_membership(
    table: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows whose keys may be in `facts` and rows whose keys definitely are not.

    `facts` should be materialized. Only a size-limited Bloom filter is broadcast, so `table` is
    not shuffled even when there are too many keys to broadcast.
    """
    if fits_broadcast(table) or fits_broadcast(facts):
        return table, table.limit(0)
    n_words = min(facts.count() // 4 + 1, MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), n_words).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    fact_keys = facts.select(
        *(col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    bloom_filter = broadcast(
        fact_keys.toDF(*keys).groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    probed = table.select("*", word_index).join(bloom_filter, "_word", "left")
    might_match = coalesce(bit_mask.bitwiseAND(col("_bits")) != 0, lit(False))
    return tuple(
        probed.filter(condition).select(*table.columns)
        for condition in (might_match, ~might_match)
    )


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    matches: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Equi-join `facts`, whose join keys may be skewed, to `table`.

    A small table is broadcast. A large one is shuffled, with the hot keys of `facts` salted.
    `how` is inner, left, left_semi or left_anti. For high fan-out joins, `matches` names the
    `facts` column holding each row's match count, so work is balanced by output, not input, size.
    `n_tasks` sets the number of tasks for a memory-intensive downstream step. A broadcast join
    applies it only if it exceeds the number of cores.
    """
    keys = (on,) if isinstance(on, str) else tuple(on)
    return _join_each(facts, {keys: table}, how, matches, n_tasks)


def lookup(facts: DataFrame, how: str = "left", **tables: DataFrame) -> DataFrame:
    """Apply `skew_join` to several tables, each passed with its join key as the keyword."""
    return _join_each(
        facts, {(key,): table for key, table in tables.items()}, how, None, None
    )


def _join_each(
    facts: DataFrame,
    tables: dict[tuple[str, ...], DataFrame],
    how: str,
    matches: str | None,
    n_tasks: int | None,
) -> DataFrame:
    tables = {keys: materialize_if_needed(table) for keys, table in tables.items()}
    joined = key_source = (
        facts
        if all(map(fits_broadcast, tables.values()))
        else materialize_if_needed(facts)
    )
    for keys, table in tables.items():
        joined = _join(joined, key_source, table, list(keys), how, matches, n_tasks)
    return joined


def _join(
    facts: DataFrame,
    key_source: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    matches: str | None,
    n_tasks: int | None,
) -> DataFrame:
    """Join `facts` to `table`. `key_source` has every key in `facts` and is cheaper to scan."""
    table = prefilter_by_keys(table, key_source, keys)
    if fits_broadcast(table):
        if n_tasks and n_tasks > facts.sparkSession.sparkContext.defaultParallelism:
            facts = facts.repartition(n_tasks, *_get_partition_safe_columns(facts))
        elif matches:
            facts = repartition_across_cores(facts, *_get_partition_safe_columns(facts))
        return facts.join(broadcast(table), keys, how)
    hot_keys, n_hot_keys = find_hot_keys(key_source, keys, matches)
    if n_hot_keys:
        facts, table = salt(facts, table, keys, hot_keys)
        keys = [*keys, SALT_COLUMN]
    if n_tasks:
        facts, table = (side.repartition(n_tasks, *keys) for side in (facts, table))
    joined = facts.join(table, keys, how)
    return joined.drop(SALT_COLUMN) if n_hot_keys else joined


def find_hot_keys(
    facts: DataFrame, keys: list[str], matches: str | None = None
) -> tuple[DataFrame, int]:
    """Return the hot keys that need salting, and their count.

    For each key, `_salts` and `_blocks` give the number of splits for its fact rows and table rows.
    These are estimated from a sample, which affects only partitioning, never the join result.
    """
    n_matches = matches or "1"
    is_high_fanout = f"{n_matches} > {TABLE_ROWS_PER_BLOCK}"
    n_facts = f"sum(if({is_high_fanout}, 1, {1 / SAMPLED_SHARE}))"
    block_rows = f"least(max({n_matches}), {TABLE_ROWS_PER_BLOCK})"
    n_salts = (
        f"{n_facts} * greatest({block_rows} / {_OUTPUTS_PER_ROW}, 1) / {ROWS_PER_SALT}"
    )
    n_blocks = f"max({n_matches}) / {TABLE_ROWS_PER_BLOCK}"
    hot_keys = (
        facts.filter(f"{is_high_fanout} OR rand(0) < {SAMPLED_SHARE}")
        .groupBy(*keys)
        .agg(
            expr(f"least(bigint(ceil({n_salts})), {_MAX_SPLITS}) AS _salts"),
            expr(f"least(bigint(ceil({n_blocks})), {_MAX_SPLITS}) AS _blocks"),
        )
        .filter("_salts * _blocks > 1")
        .orderBy(expr("_salts * _blocks").desc())
        .limit(MAX_HOT_KEYS)
    )
    collected = hot_keys.toArrow()
    return facts.sparkSession.createDataFrame(collected, hot_keys.schema), len(
        collected
    )


def salt(
    facts: DataFrame, table: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides, so that each matching pair of rows joins exactly once.

    A hot key's salt values form a `_salts` by `_blocks` grid. Each fact is replicated across one
    grid row, and each table row across one grid column. Null can also be a hot key, since an outer
    join keeps those facts, so keys are looked up as structs for null-safe equality.
    """
    key_struct = struct(*keys).alias("_key")
    split_counts = broadcast(hot_keys.select(key_struct, "_salts", "_blocks"))

    def replicate_with_salt(
        df: DataFrame, n_splits_col: str, sequence_args: str
    ) -> DataFrame:
        # The hash is stable across task retries, and the partition ID spreads duplicate rows too.
        row_hash = xxhash64(*_get_partition_safe_columns(df), spark_partition_id())
        return (
            df.select("*", key_struct)
            .join(split_counts, "_key", "left")
            .fillna(1, ["_salts", "_blocks"])
            .withColumn("_own", pmod(row_hash, n_splits_col))
            .select(
                *df.columns,
                expr(f"explode(sequence({sequence_args})) AS {SALT_COLUMN}"),
            )
        )

    return (
        replicate_with_salt(
            facts, "_salts", "_own * _blocks, (_own + 1) * _blocks - 1"
        ),
        replicate_with_salt(table, "_blocks", "_own, _salts * _blocks - 1, _blocks"),
    )


def _get_partition_safe_columns(df: DataFrame) -> list[str]:
    """Return columns safe to partition by. Floats can differ in the last bit when recomputed."""
    return [name for name, dtype in df.dtypes if dtype in ("bigint", "int", "string")]
