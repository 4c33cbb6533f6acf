"""DataFrame and Column helpers shared by the operators."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    lit,
    sequence,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.llm.batches import from_rows, to_rows
from reelmine.plans.lineage import materialize_with_count, materialize_with_metrics
from reelmine.plans.ranking import top_k
from reelmine.plans.skew import skew_join

MAX_BROADCAST_ROWS = 1_000_000
_ELEMENTS_PER_ROW = 4


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as string, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per `key`, for operators that compare rows and report results by id.

    Rows with a null key are dropped. Among duplicates, the row with the greatest `content_col` is
    kept. If the keys are already unique, the only cost is a scan of the key column.
    """
    non_null_rows = df.where(col(key).isNotNull())
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        non_null_rows.groupBy(key).agg(count("*").alias("n")).where("n > 1").select(key)
    )
    if not n_duplicate_keys:
        return non_null_rows
    packed = non_null_rows.select(key, content_col, struct("*").alias("row"))
    duplicate_rows = skew_join(packed, duplicate_keys, key, "left_semi")
    deduplicated = top_k(duplicate_rows, [key], [desc(content_col), to_json("row")], 1)
    unique_rows = skew_join(packed, duplicate_keys, key, "left_anti")
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def materialize_and_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize `lookup_df`, estimate its size and join it to `rows`.

    The estimate assumes that its columns are fixed-width or arrays. A small `lookup_df` is
    broadcast to avoid shuffling the corpus; a larger one uses `skew_join`.
    The column order of `rows` is preserved.
    """
    array_columns = [
        name for name, dtype in lookup_df.dtypes if dtype.startswith("array")
    ]
    row_weight = sum((size(name) / _ELEMENTS_PER_ROW for name in array_columns), lit(1))
    lookup_df, metrics = materialize_with_metrics(lookup_df, load=F.sum(row_weight))
    if (metrics["load"] or 0) <= MAX_BROADCAST_ROWS:
        joined = rows.join(broadcast(lookup_df), key, how)
    else:
        joined = skew_join(rows, lookup_df, key, how)
    column_names = dict.fromkeys([*rows.columns, *joined.columns])
    return joined.select(*(f"`{name.replace('`', '``')}`" for name in column_names))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, using Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return from_rows(func(to_rows(batches)), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may inline a plain column into a lambda, which then evaluates it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(n: Column) -> Column:
    """Return the array [0, ..., n - 1], or an empty array if `n` is null or not positive."""
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array().cast("array<int>"))
