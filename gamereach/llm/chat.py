"""Rebuild conversations from their event logs, and render them with a loss mask.

A log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. It is
partitioned by conversation and sorted by turn and sequence number, and each turn's events are
replayed to produce its final message:

==============  ===========================================================================
``message``     Starts a message with this role and text.
``delta``       Appends a streamed chunk of text.
``edit``        Replaces the text.
``regenerate``  Replaces the current response with this text and any subsequent deltas.
``delete``      Removes the message, unless it is edited or regenerated later.
==============  ===========================================================================

Events affect only their own turn, so long conversations are partitioned into blocks of turns, and a
task holds only one message and one output segment in memory at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, struct

from gamereach.llm.chat_template import ASSISTANT, parse_turns, render_turn, unescape
from gamereach.llm.documents import id_as_long, valid_utf8_text
from gamereach.operators.lookup import join_lookup
from gamereach.workers import Batches, map_to_rows, iter_rows

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
EVENT_COLUMNS = ("conv_id", "turn", "seq", "kind", "role", "text")
BLOCK_TURNS = 256
SEGMENT_CHARS = 1_000_000

SEGMENTS_SCHEMA = (
    "conv_id long, block long, part int, n_turns long, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)
DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


class Event(NamedTuple):
    conv_id: int | None
    block: int | None
    turn: int | None
    seq: int | None
    kind: str
    role: str
    text: str


def messages_as_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages to an event log. Each row is a message, even if turns repeat."""
    return messages.select(
        "conv_id",
        "turn",
        lit(None).cast("long").alias("seq"),
        lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def resolve_turn_events(events: Iterable[Event]) -> Iterator[tuple[str, str]]:
    """Replay one turn's events and yield the final role and text of each resulting message."""
    role = ""
    chunks = []
    is_active = False
    started = False
    last_seq = None
    for event in events:
        if event.seq is not None and event.seq == last_seq:
            continue
        last_seq = event.seq
        if event.kind == MESSAGE or not started:
            if is_active:
                yield role, "".join(chunks)
            role = event.role
            chunks = []
            is_active = True
            started = True
        if event.kind in (EDIT, REGENERATE, DELETE):
            chunks, is_active = [], event.kind != DELETE
        chunks.append(event.text)
    if is_active:
        yield role, "".join(chunks)


def _render_segments(
    messages: Iterable[tuple[str, str]],
) -> Iterator[tuple[int, str, list]]:
    """Render whole turns into segments, flushing each when it reaches ``SEGMENT_CHARS``."""
    turns, spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = render_turn(role, text)
        if role == ASSISTANT:
            spans.append((length + len(prefix), length + len(prefix) + len(body)))
        turns.append(prefix + body + suffix)
        length += len(turns[-1])
        if length >= SEGMENT_CHARS:
            yield len(turns), "".join(turns), spans
            turns, spans, length = [], [], 0
    if turns:
        yield len(turns), "".join(turns), spans


def _format_partition(batches: Batches) -> Iterator[tuple]:
    events = map(Event._make, iter_rows(batches))
    for key, block in groupby(events, key=lambda event: (event.conv_id, event.block)):
        turns = groupby(block, key=lambda event: event.turn)
        messages = (
            message for _, turn in turns for message in resolve_turn_events(turn)
        )
        for part, segment in enumerate(_render_segments(messages)):
            yield *key, part, *segment


def _block_id() -> Column:
    return expr(f"CAST(turn AS long) DIV {BLOCK_TURNS}")


def format_conversations(events: DataFrame) -> DataFrame:
    """Render conversations as segments of whole turns. Most conversations fit in one segment.

    A null role or text is treated as an empty string. Null turns sort last and null ``seq`` values
    first, with ties broken by kind, role and text. Events in a turn are deduplicated by ``seq``,
    keeping the first, so duplicate delivery is safe. Events of unknown kind are ignored, and a turn
    with no ``message`` event starts from an empty message. Null IDs are grouped into one
    conversation. An empty log returns an empty result, and extra columns are ignored.

    Returns:
        ``conv_id``; ``block`` (nulls last) and ``part``, which order a conversation's segments;
        ``n_turns``; ``text``; and ``loss_spans``, the code point offsets of each assistant message,
        from ``start`` (inclusive) to ``end`` (exclusive).
    """
    sort_cols = ["conv_id", asc_nulls_last("turn"), "seq", "kind", "role", "text"]
    event_log = events.filter(
        col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        id_as_long("conv_id").alias("conv_id"),
        _block_id().alias("block"),
        *(id_as_long(name).alias(name) for name in ("turn", "seq")),
        *(valid_utf8_text(name).alias(name) for name in ("kind", "role", "text")),
    )
    sorted_events = event_log.repartition("conv_id", "block").sortWithinPartitions(
        *sort_cols
    )
    return map_to_rows(sorted_events, _format_partition, SEGMENTS_SCHEMA)


def _digest_partition(batches: Batches) -> Iterator[tuple]:
    for conv_id, segments in groupby(
        iter_rows(batches), key=lambda segment: segment[0]
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, formatted, spans in segments:
            formatted_chars += len(formatted)
            for role, text in parse_turns(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def audit_formatting(events: DataFrame) -> DataFrame:
    """Format an event log, parse the output back, and summarize the training data per conversation.

    Single-block conversations are parsed in the task that rendered them. Only multi-block ones need
    a second shuffle, because their segments must be hashed in order. Segments are streamed through
    the hash one at a time.

    Returns:
        ``conv_id``; ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and
        text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
        ``formatted_chars``.
    """
    event_log = events.select(struct("conv_id").alias("key"), *EVENT_COLUMNS)
    block = struct(_block_id())
    multi_block_flags = event_log.groupBy("key").agg(
        (F.min(block) != F.max(block)).alias("is_long")
    )
    event_log = join_lookup(
        event_log, multi_block_flags.filter("is_long"), ["key"], "left", "turn"
    )
    single_block_segments = format_conversations(event_log.filter("is_long IS NULL"))
    multi_block_segments = (
        format_conversations(event_log.filter("is_long"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("block"), "part")
    )
    single_block_digests, multi_block_digests = (
        map_to_rows(segments, _digest_partition, DIGESTS_SCHEMA)
        for segments in (single_block_segments, multi_block_segments)
    )
    return single_block_digests.unionByName(multi_block_digests)
