"""Remove long duplicate substrings from a corpus, keeping the first occurrence (Lee et al., 2022).

1. Split texts into pieces by anchor (see `pieces`). A piece whose anchor occurs only once can't
   contain a duplicate, so its bytes are never shuffled.
2. Deduplicate identical pieces, keeping the earliest. This also happens map-side, before the
   shuffle. A passage or text is indexed once no matter how many copies it has.
3. Partition pieces by anchor into shards of a few megabytes. A hot anchor that would overflow a
   shard is a common phrase in many contexts; re-split its pieces with longer anchors to spread them.
4. In each shard, build a suffix array over the pieces that may still contain duplicates, and report
   the first occurrence of each distinct window.
5. Every other window in the shuffled pieces is a duplicate, so remove its bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelmine.llm.batches import (
    split_batches,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    to_bytes,
)
from reelmine.llm.frames import deduplicate_by_key, select_texts
from reelmine.llm.substring_dedup.pieces import Pieces
from reelmine.llm.substring_dedup.suffix_array import permuted_lcp_array, suffix_array
from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_steps,
)
from reelmine.plans.skew import repartition_across_cores, skew_join
from reelmine.plans.tasks import union_all

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 2 << 20
# Each re-split of a hot anchor's pieces shortens them by this factor.
_REFINEMENT_FACTOR = 8

_PIECES_SCHEMA = "anchor bigint, doc_id bigint, start bigint, bytes binary"
_RUNS_SCHEMA = "doc_id bigint, start bigint, n_windows bigint"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a lower `doc_id`, or at a lower offset in the same document. Substrings never
    cross documents, may overlap, and are matched against the original input. Returns `doc_id`,
    `n_bytes`, `spans` (the maximal removed ranges, as UTF-8 byte offsets `start` and exclusive
    `end`) and `kept`, the remaining bytes. `kept` is binary because a span may end mid-character.

    Null text is treated as empty, and text shorter than `min_bytes` is left unchanged. There is no
    length limit. Null and duplicate ids are handled by `deduplicate_by_key`, other columns are
    ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat must have at least 1 byte, not {min_bytes}")
    texts = deduplicate_by_key(select_texts(docs))
    marks = materialize_steps(
        docs.sparkSession, lambda: _mark_windows(texts, min_bytes)
    )
    return texts.join(marks, "doc_id", "left").mapInArrow(
        partial(_remove_marked_spans, min_bytes),
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def _mark_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's window runs, with count 1 for candidates and -1 for first occurrences.

    A window is a duplicate if its counts sum to 1.
    """
    anchor = max(window // 3, 1)
    candidates = materialize(_pieces_with_shared_anchors(texts, window, anchor))
    pieces = texts.join(candidates, "doc_id").mapInArrow(
        partial(_read_pieces, window), _PIECES_SCHEMA
    )
    first_occurrences = (
        repartition_across_cores(_deal_to_shards(pieces, window, anchor), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _first_occurrences(shard, window, anchor), _RUNS_SCHEMA
        )
    )
    candidate_runs = candidates.select("doc_id", inline("pieces")).drop("anchor")
    return (
        candidate_runs.withColumn("count", lit(1))
        .unionByName(first_occurrences.withColumn("count", lit(-1)))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_windows", "count")).alias("marks"))
    )


def _pieces_with_shared_anchors(
    texts: DataFrame, window: int, anchor: int
) -> DataFrame:
    """Return the locations of each document's `pieces` that may contain a duplicate window."""
    locations = texts.mapInArrow(
        partial(_locate_pieces, window, anchor),
        f"anchor bigint, {_RUNS_SCHEMA}, salt bigint",
    )
    # A nonzero salt already implies a shared anchor. Other rows check for a neighbour via lag/lead.
    by_anchor = Window.partitionBy("anchor", greatest("salt", lit(0))).orderBy("doc_id")
    has_neighbor = coalesce(
        lag("salt").over(by_anchor), lead("salt").over(by_anchor)
    ).isNotNull()
    return (
        locations.withColumn("is_shared", (col("salt") != 0) | has_neighbor)
        .filter("is_shared")
        .groupBy("doc_id")
        .agg(collect_list(struct("anchor", "start", "n_windows")).alias("pieces"))
    )


def _locate_pieces(window: int, anchor: int, batches: Batches) -> Batches:
    """Yield the anchor, location and salt of each piece.

    An anchor's first piece in a batch gets salt 0, or -1 if the anchor repeats within the batch.
    The others get a positive salt, so that a hot anchor is spread evenly across partitions.
    """
    for batch in split_batches(batches, "text"):
        pieces = Pieces.cut(*to_bytes(batch["text"]), window, anchor)
        doc_ids = batch["doc_id"].to_numpy()[pieces.rows]
        _, first_idx, counts = np.unique(
            pieces.anchors, return_index=True, return_counts=True
        )
        salts = 1 + (doc_ids + pieces.starts) % 1_000_003
        salts[first_idx] = np.where((counts > 1) | pieces.recurs[first_idx], -1, 0)
        yield pa.record_batch(
            [pieces.anchors, doc_ids, pieces.starts, pieces.n_windows, salts],
            ["anchor", "doc_id", "start", "n_windows", "salt"],
        )


def _read_pieces(window: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        data, offsets = to_bytes(batch["text"])
        rows = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
        anchors, starts, n_windows = map(
            np.asarray, batch["pieces"].flatten().flatten()
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        content = _slice_bytes(data, offsets[rows] + starts, n_windows + window - 1)
        yield _build_piece_batch(anchors, doc_ids, starts, content)


def _refine_pieces(window: int, anchor: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "bytes"):
        data, offsets = to_bytes(batch["bytes"])
        refined = Pieces.cut(data, offsets, window, anchor)
        doc_ids, starts = (
            batch[name].to_numpy()[refined.rows] for name in ("doc_id", "start")
        )
        content = _slice_bytes(
            data, offsets[refined.rows] + refined.starts, refined.n_windows + window - 1
        )
        yield _build_piece_batch(
            refined.anchors, doc_ids, starts + refined.starts, content
        )


def _build_piece_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["anchor", "doc_id", "start", "bytes"])


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([buffer[start:stop] for start, stop in bounds], pa.binary())


def _deal_to_shards(pieces: DataFrame, window: int, anchor: int) -> DataFrame:
    """Deduplicate pieces, keeping the earliest copy, and assign each to a `shard`."""
    finalized, total_bytes = [], 0
    while True:
        distinct, metrics = materialize_with_metrics(
            pieces.groupBy("anchor", "bytes")
            .agg(F.min(struct("doc_id", "start")).alias("place"))
            .select("anchor", "place.*", "bytes"),
            size=F.sum(length("bytes")),
        )
        size = metrics["size"] or 0
        total_bytes += size
        if anchor == window or size <= SHARD_BYTES:
            break
        loads = distinct.groupBy("anchor").agg(F.sum(length("bytes")).alias("load"))
        hot_anchors, n_hot = materialize_with_count(
            loads.filter(f"load > {SHARD_BYTES}").drop("load")
        )
        if not n_hot:
            break
        finalized.append(skew_join(distinct, hot_anchors, "anchor", "left_anti"))
        anchor = window - (window - anchor) // (_REFINEMENT_FACTOR + 1)
        pieces = skew_join(distinct, hot_anchors, "anchor", "left_semi").mapInArrow(
            partial(_refine_pieces, window, anchor), _PIECES_SCHEMA
        )
    shard = pmod(xxhash64("anchor"), lit(total_bytes // SHARD_BYTES + 1))
    return union_all([*finalized, distinct]).withColumn("shard", shard)


def _first_occurrences(shard: pa.Table, window: int, anchor: int) -> pa.Table:
    """Return the first occurrence of each distinct window in the shard, grouped into runs."""
    data, offsets = to_bytes(shard["bytes"].combine_chunks())
    _, anchor_idx, counts = np.unique(
        shard["anchor"], return_inverse=True, return_counts=True
    )
    subpieces = Pieces.cut(data, offsets, window, anchor)
    is_candidate = (counts[anchor_idx] > 1) | (
        np.bincount(subpieces.rows, 1 + subpieces.recurs) > 1
    )
    n_windows = pa.array(np.diff(offsets) - window + 1)
    runs = [
        shard.select(["doc_id", "start"])
        .append_column("n_windows", n_windows)
        .filter(~is_candidate)
    ]
    if is_candidate.any():
        runs.append(
            _first_occurrences_among_candidates(shard.filter(is_candidate), window)
        )
    return pa.concat_tables(runs, promote_options="default")


def _first_occurrences_among_candidates(shard: pa.Table, window: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = to_bytes(shard["bytes"].combine_chunks())
    sa = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, sa)[sa] < window)

    # Suffixes starting with the same window are adjacent. Keep the earliest that fits in a piece.
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    earliest = np.minimum.reduceat(
        np.where(is_window_start[sa], sa, len(data)), group_starts
    )
    first_pos = np.sort(earliest[earliest < len(data)])

    piece_idx = np.searchsorted(offsets, first_pos, "right") - 1
    runs = run_starts(first_pos + piece_idx - np.arange(len(first_pos)))
    piece_idx = piece_idx[runs]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(piece_idx),
            "start": shard["start"].to_numpy()[piece_idx]
            + first_pos[runs]
            - offsets[piece_idx],
            "n_windows": np.diff(runs, append=len(first_pos)),
        }
    )


def _remove_marked_spans(window: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        data, offsets = to_bytes(batch["text"])
        rows, starts, ends = _removed_spans(batch["marks"], offsets, window)
        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": from_bytes(kept_bytes, kept_offsets, pa.binary()),
            }
        )


def _removed_spans(
    marks: pa.Array, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each maximal byte range covered by duplicate windows."""
    # Leave a one-byte gap between texts so that spans never merge across documents.
    doc_starts = offsets[:-1] + np.arange(len(marks))
    starts, n_windows, counts = map(np.asarray, marks.flatten().flatten())
    starts = starts + np.repeat(doc_starts, marks.value_lengths().fill_null(0))
    positions, event_idx = np.unique(
        np.concatenate([starts, starts + n_windows]), return_inverse=True
    )
    repeats = np.flatnonzero(
        np.cumsum(np.bincount(event_idx, np.concatenate([counts, -counts])))
    )
    starts = positions[repeats]
    ends = positions[repeats + 1] + window - 1
    merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)
    rows = np.searchsorted(doc_starts, starts, "right") - 1
    return rows, starts - doc_starts[rows], ends - doc_starts[rows]
