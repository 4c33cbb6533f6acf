"""Replay chat event logs into their final messages, and render those for training.

An event has a `conv_id`, the `turn` and `message_id` of the message it changes, its `seq` number,
a `kind`, and optionally a `role` and a `text`:

| kind | effect on the message |
| --- | --- |
| `message`, `edit` | overwrites the content with `text` |
| `regenerate` | discards the previous attempt and restarts from `text`, or empty |
| `delta` | appends `text`, unless the message is deleted |
| `delete` | removes the message, unless a later event sets it again |

Logs are partitioned by conversation and turn range, sorted, and replayed as a stream. A long
conversation is therefore spread across tasks, each holding only a few messages in memory at a time.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from reelmine.llm.chat.template import ChatTemplate
from reelmine.llm.frames import map_rows

TURNS_PER_PART = 64

_PARTS_SCHEMA = (
    "conv_id bigint, part bigint, piece bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


class _Event(NamedTuple):
    conv_id: int | None
    part: int
    turn: int | None
    message_id: object
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the final state of every conversation.

    Returns `conv_id`, `part`, `piece`, `text` and `loss_spans` (the `start` and exclusive `end` of
    each assistant message, as code point offsets into `text`). Each row is a standalone training
    example, and most conversations fit in one row. A part spans `turns_per_part` turn numbers. If
    it has more messages than that, e.g. with duplicate or null turn numbers, it is split into
    pieces numbered from 0. Messages are never split.

    Messages are ordered by `turn`, then `message_id`, and events by `seq`, then kind, role and
    text, with nulls last. Identical events are treated as redeliveries and deduplicated. A null
    text is treated as empty and a null kind as `message`. An unknown kind leaves the text
    unchanged, and a message's role defaults to the empty string. Events with a null `conv_id` form
    one conversation. Other columns are ignored, and an empty log produces no rows.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part needs at least 1 turn, not {turns_per_part}")
    part_expr = f"coalesce(bigint(turn) div {turns_per_part}, {2**63 - 1}) AS part"
    sorted_events = (
        events.selectExpr("bigint(conv_id) AS conv_id", part_expr, *_Event._fields[2:])
        .repartition("conv_id", "part")
        .sortWithinPartitions(*map(asc_nulls_last, _Event._fields))
    )
    return map_rows(
        sorted_events, partial(_render_parts, template, turns_per_part), _PARTS_SCHEMA
    )


def _render_parts(
    template: ChatTemplate, piece_size: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    events = (_Event(*row) for row, _ in groupby(rows))
    for (conv_id, part), part_events in groupby(events, attrgetter("conv_id", "part")):
        replayed = (
            _replay_events(group)
            for _, group in groupby(part_events, attrgetter("turn", "message_id"))
        )
        messages = filter(None, replayed)
        for piece in count():
            turns = list(islice(messages, piece_size))
            if piece and not turns:
                break
            yield conv_id, part, piece, *template.render(turns)


def _replay_events(events: Iterable[_Event]) -> tuple[str, str] | None:
    """Return a message's final (role, text), or None if it was deleted or never created."""
    role, chunks, is_deleted = "", [], False
    for event in events:
        role = event.role or role
        if event.kind in (None, "message", "edit", "regenerate"):
            chunks, is_deleted = [event.text or ""], False
        elif event.kind == "delta" and not is_deleted:
            chunks.append(event.text or "")
        elif event.kind == "delete":
            chunks, is_deleted = [], True
    return (role, "".join(chunks)) if chunks else None


def transcripts_to_events(transcripts: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to a log with one event per row.

    Rows that share a turn number are all kept, including duplicates, and ordered by role and text.
    """
    window_spec = (
        "PARTITION BY conv_id, turn ORDER BY coalesce(role, ''), coalesce(text, '')"
    )
    return transcripts.selectExpr(
        "conv_id",
        "turn",
        f"row_number() OVER ({window_spec}) AS message_id",
        "0L AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and checksums of the training data.

    Returns per conversation `n_turns`, `turns_sha256` (of role, newline, text, newline for each
    turn), `loss_chars` and `loss_sha256` (of the unescaped text in the loss spans) and
    `formatted_chars`. SHA-256 is sequential, so a single task streams through each conversation,
    one row at a time.
    """
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_rows(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        partial(_audit_conversations, template),
        _AUDIT_SCHEMA,
    )


def _audit_conversations(
    template: ChatTemplate, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, rendered, spans in parts:
            formatted_chars += len(rendered)
            for role, text in template.parse(rendered):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = template.unescape(rendered[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
