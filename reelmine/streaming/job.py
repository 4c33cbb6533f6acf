"""Base class for streaming jobs: storage layout, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmine.plans.lineage import scratch_scope
from reelmine.session import DEFAULT_SETTINGS, using_settings
from reelmine.sinks.versions import Table


class StreamJob(ABC):
    """Transforms a stream and commits each micro-batch to tables under `path`.

    A job restarted on the same path resumes from its checkpoint, and Spark replays the in-flight
    batch. `commit` must therefore be idempotent: it either upserts totals, which are identical on
    replay, or guards its writes with `is_new_batch`.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime="1 minute"`.

        State is stored off-heap in RocksDB unless the session configures another state store.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._commit_and_tidy)
        )
        with using_settings(self.spark, DEFAULT_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _commit_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(batch_df, batch_id)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> Table:
        """Return the versioned table `name` under the job's path."""
        return Table(self.spark, f"{self.path}/{name}", schema, key)


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether this batch has not yet been committed to the table.

    Each table version must record its batch ID under the `batch` metadata key.
    """
    latest_version = table.latest()
    return latest_version is None or latest_version.notes["batch"] < batch_id
