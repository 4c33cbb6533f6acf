"""Readers that parse delimited text files into typed DataFrames.

Fields are split on a fixed separator, without quoting, and fields beyond the schema are ignored.
Malformed lines never fail a job; they are returned separately as rejected lines.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit, nullif, split, when

from reelmine.functions.text import parse_id, parse_number, trimmed
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import add_row_number
from reelmine.schemas import PLACEHOLDER_ID, POINT_DIMS
from reelmine.sources.files import require_paths


@dataclass(frozen=True)
class LineFormat:
    """The schema of a text file: its separator, and the name and parser of each leading field."""

    separator: str
    fields: dict[str, Callable[[Column], Column]]
    header_mark: str | None = None

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields and a `status` (header, accepted or rejected) to a batch or stream.

        The raw text in `line` is retained only for rejected lines.
        """
        parts = col("_parts")
        split_expr = split("line", re.escape(self.separator), len(self.fields) + 1)
        typed_cols = {
            name: parser(get(parts, i))
            for i, (name, parser) in enumerate(self.fields.items())
        }
        is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in self.fields))
        status = (
            when(parts[0] == lit(self.header_mark), "header")
            .when(is_complete, "accepted")
            .otherwise("rejected")
        )
        parsed_df = (
            lines.withColumn("_parts", split_expr)
            .withColumns(typed_cols)
            .withColumn("status", status)
        )
        return parsed_df.withColumn(
            "line", expr("if(status = 'rejected', line, NULL)")
        ).drop(parts)


def _parse_valid_id(field: Column) -> Column:
    return nullif(parse_id(field), lit(PLACEHOLDER_ID))


def _parse_verbatim(field: Column) -> Column:
    return field


# user::movie::rating::time
INTERACTIONS_FORMAT = LineFormat("::", {"user_id": parse_id, "movie_id": parse_id})
# user::gender::age
USERS_FORMAT = LineFormat("::", {"user_id": parse_id, "gender": _parse_verbatim})
# userId,movieId,rating,timestamp
RATINGS_FORMAT = LineFormat(
    ",",
    {"user_id": _parse_valid_id, "movie_id": _parse_valid_id, "rating": parse_number},
    "userId",
)
# userId,movieId
TEST_PAIRS_FORMAT = LineFormat(
    ",", {"user_id": _parse_valid_id, "movie_id": _parse_valid_id}, "userId"
)


@dataclass(frozen=True)
class LoadResult:
    """The parsed `rows` of a load, and its `rejected` lines as (file_name, line)."""

    rows: DataFrame
    rejected: DataFrame

    def set_aside(self, path: str) -> DataFrame:
        """Quarantine the rejected lines in a new directory, and return the valid rows."""
        self.rejected.write.parquet(path)
        return self.rows


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    return expr(
        "struct(_metadata.file_path, _metadata.file_block_start, "
        "monotonically_increasing_id() AS row)"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as (file_name, line), splitting on line feeds only.

    Files in a partition such as `file_name=ratings.csv` use the partition value as their name.
    """
    require_paths(spark, path)
    lines = spark.read.text(path, lineSep="\n")
    file_name_expr = (
        "string(file_name)" if "file_name" in lines.columns else "_metadata.file_name"
    )
    return lines.selectExpr(f"{file_name_expr} AS file_name", "value AS line")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream files arriving in a directory as (line_id, file_name, line), with null `line_id`."""
    require_paths(spark, path)
    lines = spark.readStream.text(path, lineSep="\n")
    return lines.selectExpr(
        "bigint(NULL) AS line_id", "_metadata.file_name", "value AS line"
    )


def _load(
    lines: DataFrame, line_format: LineFormat, *passthrough_cols: str
) -> LoadResult:
    """Split lines into valid and rejected rows, materializing them so parsing runs only once."""
    parsed_df = materialize(line_format.parse(lines))
    return LoadResult(
        rows=parsed_df.filter("status = 'accepted'").select(
            *line_format.fields, *passthrough_cols
        ),
        rejected=parsed_df.filter("status = 'rejected'").select("file_name", "line"),
    )


def read_interactions(spark: SparkSession, path: str) -> LoadResult:
    """Read (user_id, movie_id) from '::'-delimited rating files."""
    return _load(read_lines(spark, path), INTERACTIONS_FORMAT)


def read_users(spark: SparkSession, path: str) -> LoadResult:
    """Read (user_id, gender) from '::'-delimited user files, without normalizing gender."""
    return _load(read_lines(spark, path), USERS_FORMAT)


def read_ratings(spark: SparkSession, path: str) -> LoadResult:
    """Read (user_id, movie_id, rating) from CSV files, skipping header rows at any position."""
    return _load(read_lines(spark, path), RATINGS_FORMAT)


def read_test_pairs(spark: SparkSession, path: str) -> LoadResult:
    """Read (user_id, movie_id) from CSV files, skipping header rows at any position."""
    return _load(read_lines(spark, path), TEST_PAIRS_FORMAT)


def read_points(spark: SparkSession, path: str, dims: int = POINT_DIMS) -> LoadResult:
    """Read (point_id, features, label) from lines of `dims` numbers followed by a label.

    Accepted lines get consecutive IDs from 0, ordered by file path and then position in the file.
    """
    if dims < 1:
        raise ValueError(f"points need at least one dimension, not {dims}")
    feature_cols = [f"x{i}" for i in range(dims)]
    line_format = LineFormat(
        ",", {**dict.fromkeys(feature_cols, parse_number), "label": trimmed}
    )
    lines = read_lines(spark, path).withColumn("place", file_position())
    result = _load(lines, line_format, "place")
    points = add_row_number(result.rows, ["place"], "point_id", start=0)
    return LoadResult(
        points.select("point_id", array(*feature_cols).alias("features"), "label"),
        result.rejected,
    )
