"""Write pages to WARC bundles and read records back by full scan or by record id.

An archive is a folder containing `bundles/*.warc.zst` and an `index` table that maps each record id
to its bundle, frame, and offset within the frame. Fetching a record takes one range request and
decompresses one frame.

Each task attempt writes bundles under unique names, and a bundle becomes part of the archive only
after Spark commits its index rows. A failed or speculative attempt therefore leaves at most
orphaned files. Executors access the folder through PyArrow, so it can be on a shared mount, HDFS or
an object store.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from reelmine.llm.frames import map_rows
from reelmine.llm.warc.records import Record
from reelmine.llm.warc.seekable import SeekableReader, SeekableWriter
from reelmine.plans.lineage import materialize
from reelmine.plans.skew import repartition_across_cores, skew_join
from reelmine.sources.files import Location, get_task_file_system

MIN_REVISIT_BYTES = 100
# Reads are partitioned into ranges of up to this many consecutive frames of a bundle.
_FRAMES_PER_READ = 8

_INDEX_SCHEMA = (
    "record_id string, page_id bigint, refers_to string, bundle string, frame int, offset bigint, "
    "length bigint"
)
_RECORDS_SCHEMA = (
    "record_id string, page_id bigint, url string, refers_to string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


@dataclass(frozen=True)
class BundleLayout:
    """Bundle settings. A frame is flushed once it reaches `frame_bytes`; records aren't split."""

    frame_bytes: int = 256 << 10
    frames_per_bundle: int = 4096
    compression_level: int = 3


@dataclass(frozen=True)
class Archive:
    """An indexed WARC archive stored in `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        layout: BundleLayout = BundleLayout(),
    ) -> "Archive":
        """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

        The payload is the UTF-8 encoded HTML, with no size limit; null HTML is written as empty.
        Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` (nulls
        last) stores the payload, and the others become revisit records. A null or empty URL becomes
        `about:blank`. The record id is derived from the page id, URL and payload, so duplicate rows
        are all written under the same id. Other columns are ignored, and an empty input produces an
        empty archive.
        """
        archive = cls(pages.sparkSession, folder)
        date = (captured_at or datetime.now()).astimezone(timezone.utc)
        Location(archive.spark, archive._bundles).create_folder()
        write_fn = partial(
            _write_bundles, archive._bundles, f"{date:%Y-%m-%dT%H:%M:%SZ}", layout
        )
        map_rows(
            _plan_records(pages, min_revisit_bytes), write_fn, _INDEX_SCHEMA
        ).write.parquet(archive._index)
        return archive

    @property
    def _bundles(self) -> str:
        return Location(self.spark, f"{self.folder}/bundles").uri()

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"

    def index(self) -> DataFrame:
        """Read the index: each record's id, `page_id`, `refers_to` and storage location."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those whose `record_id` is in `record_ids`, as `Record` columns.

        Only the required frames are read, once each, and every payload is verified.
        """
        locations = self.index()
        if record_ids is not None:
            locations = locations.join(
                record_ids.select("record_id"), "record_id", "left_semi"
            )
        locations = locations.selectExpr(
            "bundle",
            "frame",
            "offset",
            "length",
            f"frame div {_FRAMES_PER_READ} AS stretch",
        )
        sorted_df = repartition_across_cores(
            locations, "bundle", "stretch"
        ).sortWithinPartitions("bundle", "frame")
        return map_rows(
            sorted_df.drop("stretch"),
            partial(_read_records, self._bundles),
            _RECORDS_SCHEMA,
        )

    def pages(self) -> DataFrame:
        """Return the `page_id`, `url` and `html` of every record, with revisits resolved."""
        records = materialize(self.records())
        payloads = records.filter("refers_to IS NULL").dropDuplicates(["record_id"])
        revisits = skew_join(
            records.filter("refers_to IS NOT NULL").drop("payload"),
            payloads.selectExpr("record_id AS refers_to", "payload"),
            "refers_to",
        )
        resolved = records.filter("refers_to IS NULL").unionByName(revisits)
        return resolved.selectExpr("page_id", "url", "string(payload) AS html")

    def inventory(self) -> DataFrame:
        """Scan the full archive and return the record metadata for each page.

        Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`, which
        here is the referenced response's `page_id`. A revisit reports the size and digest of the
        referenced payload.
        """
        records = materialize(self.records().drop("payload", "url"))
        responses = records.filter("refers_to IS NULL")
        payload_cols = ["payload_bytes", "payload_digest"]
        targets = responses.selectExpr(
            "record_id AS refers_to", "page_id AS target", *payload_cols
        )
        revisits = skew_join(
            records.filter("refers_to IS NOT NULL").select("page_id", "refers_to"),
            targets.distinct(),
            "refers_to",
            "left",
        )
        return responses.selectExpr(
            "page_id",
            *payload_cols,
            "'response' AS record_type",
            "bigint(NULL) AS refers_to",
        ).union(revisits.selectExpr("page_id", *payload_cols, "'revisit'", "target"))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the `Record` columns for each page. Deduplication groups digests, never payloads."""
    id_hash = md5(to_json(struct("page_id", "url", "payload_digest")))
    record_id = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )
    records = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "binary(coalesce(string(html), '')) AS payload",
        )
        .withColumns(
            {
                "payload_bytes": F.length("payload"),
                "payload_digest": sha2("payload", 256),
            }
        )
        .withColumn("record_id", record_id)
    )
    canonical_ids = materialize(
        records.filter(f"payload_bytes >= {min_revisit_bytes}")
        .groupBy("payload_digest")
        .agg(
            expr(
                "min(struct(page_id IS NULL, page_id, record_id)).record_id AS original"
            ),
            count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
        .drop("n_copies")
    )
    return (
        skew_join(records, canonical_ids, "payload_digest", "left")
        .withColumn("refers_to", nullif("original", "record_id"))
        .withColumn("payload", expr("if(refers_to IS NULL, payload, NULL)"))
        .select(*Record._fields)
    )


def _write_bundles(
    folder: str, date: str, layout: BundleLayout, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write one partition's records to bundles and yield their index rows."""
    fs, path = get_task_file_system(folder)
    frames = _group_into_frames(
        (Record(*row) for row in rows), date, layout.frame_bytes
    )
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as stream:
            writer = SeekableWriter(stream, layout.compression_level)
            for frame in chain(
                [first_frame], islice(frames, layout.frames_per_bundle - 1)
            ):
                frame_index, offset = (
                    writer.add_frame(b"".join(data for _, data in frame)),
                    0,
                )
                for record, data in frame:
                    ids = record.record_id, record.page_id, record.refers_to
                    yield *ids, bundle, frame_index, offset, len(data)
                    offset += len(data)
            writer.finish()


def _group_into_frames(
    records: Iterator[Record], date: str, target_bytes: int
) -> Iterator[list[tuple[Record, bytes]]]:
    frame, buffered_bytes = [], 0
    for record in records:
        data = record.serialize(date)
        frame.append((record, data))
        buffered_bytes += len(data)
        if buffered_bytes >= target_bytes:
            yield frame
            frame, buffered_bytes = [], 0
    if frame:
        yield frame


def _read_records(folder: str, places: Iterator[tuple]) -> Iterator[Record]:
    fs, path = get_task_file_system(folder)
    for bundle, bundle_entries in groupby(places, itemgetter(0)):
        with fs.open_input_file(f"{path}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                content = reader.frame(frame_index)
                for _, _, offset, length in frame_entries:
                    yield Record.parse(content[offset : offset + length])
