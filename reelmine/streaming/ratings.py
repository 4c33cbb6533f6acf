"""Streaming jobs that ingest raw rating lines and maintain the latest rating per user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelmine.operators.ratings import get_latest_ratings
from reelmine.plans.lineage import materialize
from reelmine.plans.tasks import union_all
from reelmine.schemas import ARCHIVED_LINES_SCHEMA, USER_MOVIE_KEYS, RATING_LOG_SCHEMA
from reelmine.sinks.versions import Table
from reelmine.sources.text import RATINGS_FORMAT
from reelmine.streaming.job import StreamJob, is_new_batch


class RatingIngest(StreamJob):
    """Parses (line_id, file_name, line) rows into typed `ratings`; rejects go to `quarantine`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ratings = self.table(
            "ratings",
            "line_id bigint, file_name string, user_id bigint, movie_id bigint, rating double",
        )
        self.quarantine = self.table("quarantine", ARCHIVED_LINES_SCHEMA)
        self._headers = self.table("headers", "line_id bigint, file_name string")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return RATINGS_FORMAT.parse(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df)
        for status, table in self._tables_by_status().items():
            if is_new_batch(table, batch_id):
                table.add(lines.filter(col("status") == status), batch=batch_id)

    def result(self) -> DataFrame:
        """Aggregate the tables into (file_name, n_header, n_accepted, n_rejected, rating_sum)."""
        tables = self._tables_by_status()
        lines = union_all(
            table.read().select(
                "file_name",
                lit(status).alias("status"),
                (col("rating") if table is self.ratings else lit(0.0)).alias("rating"),
            )
            for status, table in tables.items()
        )
        count_exprs = (
            expr(f"count_if(status = '{status}') AS n_{status}") for status in tables
        )
        return lines.groupBy("file_name").agg(
            *count_exprs, F.sum("rating").alias("rating_sum")
        )

    def _tables_by_status(self) -> dict[str, Table]:
        return {
            "header": self._headers,
            "accepted": self.ratings,
            "rejected": self.quarantine,
        }


class LatestRatings(StreamJob):
    """Upserts the latest rating for each user-movie pair.

    Late-arriving rows count toward `n_rows` but never overwrite a newer rating.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._current = self.table(
            "ratings", f"{RATING_LOG_SCHEMA}, n_rows bigint", USER_MOVIE_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_ratings(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.add(batch_df)

    def result(self) -> DataFrame:
        """Return the latest ratings as (user_id, movie_id, rating, rated_at, n_rows)."""
        return self._current.read()
