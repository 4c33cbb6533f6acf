"""Self-joins that pair rows sharing a key and spread large groups across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from reelmine.plans.skew import MAX_HOT_KEYS, repartition_across_cores, fits_broadcast

BLOCK_ROWS = 512


def pairs_by_key(
    rows: DataFrame, key: str, order_by: Sequence[str], focus: str | None = None
) -> DataFrame:
    """Self-join a materialized table on `key`, returning each unordered pair once.

    Returns `key` and the structs `a` and `b` of the other columns, where `a` sorts strictly
    before `b` by the `order_by` columns, which must be unique within a group. A table known to be
    small enough is repartitioned and joined to a broadcast copy of itself; otherwise a block join
    is used. If `focus` names a boolean column, only pairs where it is true for at least one row
    are generated.

    The output is quadratic in the group size, so callers should first filter each group to the
    rows that can contribute to the result.
    """
    value_cols = [name for name in rows.columns if name != key]
    a_exprs, b_exprs = (
        [f"{name} AS {side}_{name}" for name in value_cols] for side in "ab"
    )
    left_filter = focus or "true"
    if fits_broadcast(rows):
        left = repartition_across_cores(
            rows.filter(left_filter), key, *order_by
        ).selectExpr(key, *a_exprs)
        pairs = left.join(broadcast(rows.selectExpr(key, *b_exprs)), key)
    else:
        pairs = _self_join_in_blocks(rows, key, order_by, left_filter, a_exprs, b_exprs)
    a, b = (
        f"struct({', '.join(f'{side}_{name} AS {name}' for name in value_cols)})"
        for side in "ab"
    )
    a_precedes_b = _precedes(order_by)
    if focus is None:
        return pairs.filter(a_precedes_b).selectExpr(key, f"{a} AS a", f"{b} AS b")
    return pairs.filter(f"{a_precedes_b} OR NOT b_{focus}").selectExpr(
        key, f"if({a_precedes_b}, {a}, {b}) AS a", f"if({a_precedes_b}, {b}, {a}) AS b"
    )


def _self_join_in_blocks(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    left_filter: str,
    a_exprs: list[str],
    b_exprs: list[str],
) -> DataFrame:
    """Split large groups into blocks and self-join with a separate join key per pair of blocks."""
    large_groups = (
        rows.groupBy(key)
        .agg(
            expr(
                f"int(greatest(ceil(count_if({left_filter}) / {BLOCK_ROWS}), 1)) AS _a_blocks"
            ),
            expr(f"int(ceil(count(*) / {BLOCK_ROWS})) AS _b_blocks"),
        )
        .filter("_b_blocks > 1")
        .orderBy(desc("_b_blocks"), key)
        .limit(MAX_HOT_KEYS)
    )
    with_block_counts = rows.join(broadcast(large_groups), key, "left")
    with_block_counts = with_block_counts.fillna(1, ["_a_blocks", "_b_blocks"])
    assign_block = (
        f"pmod(hash({', '.join(order_by)}), _{{0}}_blocks) AS _{{0}}_block".format
    )
    explode_blocks = "explode(sequence(0, _{0}_blocks - 1)) AS _{0}_block".format
    join_keys = [key, "_a_block", "_b_block"]
    left = with_block_counts.filter(left_filter).selectExpr(
        key, assign_block("a"), explode_blocks("b"), *a_exprs
    )
    right = with_block_counts.selectExpr(
        key, explode_blocks("a"), assign_block("b"), *b_exprs
    )
    return repartition_across_cores(left, *join_keys).join(
        repartition_across_cores(right, *join_keys).hint("merge"), join_keys
    )


def _precedes(order_by: Sequence[str]) -> str:
    first, *rest = order_by
    if not rest:
        return f"a_{first} < b_{first}"
    return f"(a_{first} < b_{first} OR a_{first} <=> b_{first} AND {_precedes(rest)})"
