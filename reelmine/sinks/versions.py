"""Versioned outputs with atomic commits.

Every write goes to a new numbered directory (v000001, v000002, ...) and ends by creating a commit
marker in it. Readers see only committed versions, so an interrupted write never exposes partial
data. Nothing is overwritten, moved or deleted, which also makes this safe on object stores.
Concurrent writers to the same output are not supported.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, max_by, struct
from pyspark.sql.types import StructType

from reelmine.plans.lineage import PARQUET_CODEC
from reelmine.plans.skew import split_by_key_membership
from reelmine.plans.tasks import union_all
from reelmine.sources.files import Location

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A numbered version directory and the metadata (`notes`) stored in its commit marker."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A directory of numbered versions. The latest committed version is the current output."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("an output path is required")
        self.spark = spark
        self.path = path
        self._known = range(0)

    def _numbers(self) -> range:
        """Return the version numbers, caching the directory listing and probing for newer ones."""
        if not self._known:
            names = Location(self.spark, self.path).child_names()
            numbers = [
                int(match[1])
                for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
                if match
            ]
            self._known = range(min(numbers, default=1), max(numbers, default=0) + 1)
        while Location(self.spark, self._path_of(self._known.stop)).exists():
            self._known = range(self._known.start, self._known.stop + 1)
        return self._known

    def _path_of(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def committed(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            marker = Location(self.spark, f"{self._path_of(number)}/{COMMIT_MARKER}")
            if marker.exists():
                yield Version(
                    number, self._path_of(number), json.loads(marker.read_text())
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.committed(), None)

    def require_latest(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return version

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with `metadata` if the block succeeds."""
        number = self._numbers().stop
        version = Version(number, self._path_of(number), metadata)
        Location(self.spark, version.path).create_folder()
        yield version
        marker = Location(self.spark, f"{version.path}/{COMMIT_MARKER}")
        marker.create_text(json.dumps(version.notes))


def publish(
    spark: SparkSession, path: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write the named tables as one new version of `path`, and read them back as DataFrames."""
    with VersionedFolder(spark, path).new_version() as version:
        return {
            name: write_table(df, f"{version.path}/{name}")
            for name, df in tables.items()
        }


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory, and read it back as a DataFrame."""
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Table(VersionedFolder):
    """A Parquet table where each overwrite, append or upsert commits a new version.

    `add` writes only the new rows, as a delta. If the table has a `key`, a new row supersedes the
    existing row with the same key, which makes `add` an upsert. Each version's metadata records its
    input row count (`rows`) and the previous versions that are still live (`earlier`), so a reader
    only opens one commit marker.
    """

    # Compact the deltas once this many accumulate. Keyed tables also rewrite the base version.
    ADDITIONS_BEFORE_REWRITE = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)

    def replace(self, df: DataFrame, **metadata: Any) -> Version:
        """Replace the table contents with `df`."""
        return self._write(df, metadata, [], 0)

    def add(self, df: DataFrame, **metadata: Any) -> Version:
        """Append `df`, or upsert it if the table has a key. Keys must be unique within `df`."""
        live_versions = self._live_versions()
        n_deltas = live_versions[0].notes["additions"] if live_versions else 0
        if n_deltas >= self.ADDITIONS_BEFORE_REWRITE:
            to_compact, retained = (
                (live_versions, [])
                if self.key
                else (live_versions[:n_deltas], live_versions[n_deltas:])
            )
            compacted_df = self._content(to_compact).hint("rebalance")
            live_versions = [
                self._write(compacted_df, live_versions[0].notes, retained, 0),
                *retained,
            ]
            n_deltas = 0
        return self._write(df, metadata, live_versions, n_deltas + 1)

    def read(self, after: int = 0) -> DataFrame:
        """Read the current rows, or only those written or compacted after version `after`."""
        return self._content(
            [version for version in self._live_versions() if version.number > after]
        )

    def _content(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if not self.key or len(versions) == 1:
            return self.scan(*versions)
        *deltas, base = versions
        updates_df = self._newest_rows(deltas)
        candidates_df, unchanged_df = split_by_key_membership(
            self.scan(base), self.scan(*deltas), self.key
        )
        return union_all(
            [
                updates_df,
                candidates_df.join(updates_df, self.key, "left_anti"),
                unchanged_df,
            ]
        )

    def scan(self, *versions: Version) -> DataFrame:
        """Read the rows written by the given versions, without deduplicating by key."""
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(
        self,
        df: DataFrame,
        metadata: dict[str, Any],
        earlier_versions: list[Version],
        n_deltas: int,
    ) -> Version:
        metadata = {
            **metadata,
            "earlier": [v.number for v in earlier_versions],
            "additions": n_deltas,
        }
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, count("*").alias("rows")
        )
        with self.new_version(**metadata) as version:
            observed_df.write.parquet(
                version.path, mode="append", compression=PARQUET_CODEC
            )
            version.notes.setdefault("rows", observation.get["rows"])
        return version

    def _live_versions(self) -> list[Version]:
        """Return the current snapshot's versions, newest first. Only the first has metadata."""
        latest = self.latest()
        if latest is None:
            return []
        return [
            latest,
            *(Version(n, self._path_of(n), {}) for n in latest.notes["earlier"]),
        ]

    def _newest_rows(self, versions: list[Version]) -> DataFrame:
        if len(versions) == 1:
            return self.scan(*versions)
        versioned_df = union_all(
            self.scan(version).select(
                struct("*").alias("row"), lit(version.number).alias("version")
            )
            for version in versions
        )
        key_cols = [f"row.{name}" for name in self.key]
        return (
            versioned_df.groupBy(*key_cols)
            .agg(max_by("row", "version").alias("row"))
            .select("row.*")
        )
