"""Ranking and row numbering that avoid sending a whole table or a hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelmine.plans.lineage import materialize_with_metrics
from reelmine.plans.skew import fits_broadcast, skew_join

# The largest per-group limit that Spark pushes down before the shuffle (the default of
# spark.sql.optimizer.windowGroupLimitThreshold).
MAX_PUSHED_LIMIT = 1000
# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33
_PARTITION_ID_EXPR = f"int(shiftright(_slot, {_INDEX_BITS}))"


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank` column.

    Each map task keeps only its local top `k` per group, so hot keys shuffle few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as `output_col`, ordered by the `order_by` columns.

    Rows are range-partitioned, sorted and numbered within each partition. One count per partition
    is collected to compute the partition offsets.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", monotonically_increasing_id()),
        last_range=F.max(expr(_PARTITION_ID_EXPR)),
    )
    max_partition_id = metrics["last_range"] or 0
    partition_sizes = (
        dict(partitioned.groupBy(expr(_PARTITION_ID_EXPR)).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_EXPR}]"
    )
    return partitioned.withColumn(
        output_col, expr(f"{offset_expr} + _slot % {1 << _INDEX_BITS}")
    ).drop("_slot")


def add_group_row_number(
    df: DataFrame, partition_by: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based bigint row numbers as `output_col` within each group of a materialized table.

    A table known to be small uses a plain window. Otherwise rows are numbered globally, which lets
    a hot key span multiple partitions, and each group's starting offset is subtracted.
    """
    if fits_broadcast(df):
        row_number = F.row_number().over(
            Window.partitionBy(partition_by).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint"))
    numbered = add_row_number(df, [partition_by, *order_by], output_col)
    group_starts = numbered.groupBy(partition_by).agg(F.min(output_col).alias("_first"))
    return skew_join(numbered, group_starts, partition_by).selectExpr(
        *df.columns, f"{output_col} - _first + 1 AS {output_col}"
    )


def collect_into_chunks(
    df: DataFrame, key: str, entry_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Collect all of each key's entries into sorted arrays of at most `chunk_size` elements.

    Returns `key`, `piece` (the 0-based chunk index), `entries` (structs of `entry_cols`, sorted by
    those columns) and `size` (the key's total entry count across all chunks).
    """
    if chunk_size < 1:
        raise ValueError(f"the piece length must be at least 1, not {chunk_size}")
    group_sizes = df.groupBy(key).agg(count("*").alias("size"))
    chunks = (
        add_group_row_number(df.select(key, *entry_cols), key, entry_cols, "_position")
        .groupBy(key, expr(f"int((_position - 1) div {chunk_size}) AS piece"))
        .agg(sort_array(collect_list(struct(*entry_cols))).alias("entries"))
    )
    return skew_join(chunks, group_sizes, key)
