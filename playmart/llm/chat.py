"""Rebuild conversations from a chat service's event log and render them for training.

Each event has a `conv_id`, the `turn` and `message_id` of its target message, a sequence number
`seq`, a `kind`, a `role` and a `text`. The kinds are:

    message     creates the message with this text
    delta       appends this streamed text to the message
    edit        replaces the message text with the author's edit
    regenerate  discards the text generated so far and starts a new attempt with this text
    delete      deletes the message; deltas are ignored until it is written again

The log is partitioned by conversation, sorted, and replayed in a single pass that holds one message
in memory at a time. Long conversations are split into parts by turn and replayed in separate tasks.
"""

from __future__ import annotations

import hashlib
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.chat_template import parse_turns, render_turn, unescape
from playmart.llm.documents import null_safe_key, pack_rows, unpack_rows, sanitise_text
from playmart.llm.sharing import limit_arrow_batches
from playmart.sources.scratch import materialise_with_metrics

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TRAINED_ROLE = "assistant"

CHUNK_SCHEMA = (
    "conv_id bigint, part bigint, piece bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)

_PART_TURN_BITS = 8
_PIECE_CHARS = 1 << 20
_CHARS_AT_ONCE = 4 << 20


def format_chats(events: DataFrame) -> DataFrame:
    """Render the final messages of each conversation as `CHUNK_SCHEMA` rows.

    A conversation is one row unless it exceeds turn 255 or a million characters, in which case it
    is split into rows sequenced by `part` and `piece`. `loss_spans` are the code point ranges of
    the assistant's text in `formatted`.

    Messages are ordered by turn (nulls last), then by ID. A message's events are ordered by `seq`
    (nulls first), then by kind, role and text; duplicate events are applied once. Null text is
    treated as empty. The role is the first one set by any event, or empty if there is none. Extra
    columns and events with an unknown or null kind are ignored. Events with a null `conv_id` form
    their own conversation. A conversation with no remaining messages produces no rows.
    """
    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    sorted_events = (
        events.where(F.col("kind").isin(*EVENT_KINDS))
        .select(
            F.col("conv_id").cast("bigint"),
            _part_key().alias("part"),
            "turn",
            "message_id",
            "seq",
            "kind",
            sanitise_text("role").alias("role"),
            sanitise_text("text").alias("text"),
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", "turn", "message_id", "seq", kind_order, "role", "text"
        )
    )
    return _map_rows(sorted_events, _render_parts, CHUNK_SCHEMA)


def compute_chat_digests(events: DataFrame) -> DataFrame:
    """Render and re-parse each conversation, returning a `DIGEST_SCHEMA` row for verification.

    `turns_sha256` hashes role, LF, text, LF for each turn. The loss columns cover the unescaped
    text under the loss mask. A digest must be computed sequentially, so the rendered parts of a
    long conversation stream through one task. All others are parsed without a further shuffle.
    """
    chats = pack_rows(events, chat=null_safe_key("conv_id"), part=_part_key())
    length_flags = chats.groupBy("chat").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    long_chats, metrics = materialise_with_metrics(
        length_flags.where("is_long"), chats=F.count("*")
    )

    chunks = format_chats(
        unpack_rows(bloom_filtered_join(chats, long_chats, ["chat"], "left_anti"))
    )
    digests = _map_rows(chunks, _digest_chunks, DIGEST_SCHEMA)
    if metrics["chats"]:
        chunks = format_chats(
            unpack_rows(bloom_filtered_join(chats, long_chats, ["chat"], "left_semi"))
        )
        sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part", "piece"
        )
        digests = digests.unionByName(
            _map_rows(sorted_chunks, _digest_chunks, DIGEST_SCHEMA)
        )
    return digests


def replay_message_events(events: Iterable) -> tuple[str, str] | None:
    """Replay a message's sorted events and return its final role and text, or None if deleted."""
    role, fragments = "", []
    for event, _ in groupby(events):
        role = role or event.role
        if event.kind == "delete":
            fragments = None
        elif event.kind != "delta":
            fragments = [event.text]
        elif fragments is not None:
            fragments.append(event.text)
    return None if fragments is None else (role, "".join(fragments))


def _part_key() -> Column:
    return F.coalesce(
        F.shiftright(F.col("turn").cast("bigint"), _PART_TURN_BITS), F.lit(2**63 - 1)
    )


def _render_parts(events: Iterator) -> Iterator[tuple]:
    for (conv_id, part), part_events in groupby(events, attrgetter("conv_id", "part")):
        by_message = groupby(part_events, attrgetter("turn", "message_id"))
        messages = filter(
            None, (replay_message_events(group) for _, group in by_message)
        )
        for chunk_idx, (formatted, loss_spans) in enumerate(_render_chunks(messages)):
            yield conv_id, part, chunk_idx, formatted, loss_spans


def _render_chunks(messages: Iterable[tuple[str, str]]) -> Iterator[tuple[str, list]]:
    fragments, loss_spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = render_turn(role, text)
        start = length + len(prefix)
        if role == TRAINED_ROLE:
            loss_spans.append((start, start + len(body)))
        fragments += [prefix, body, suffix]
        length = start + len(body) + len(suffix)
        if length >= _PIECE_CHARS:
            yield "".join(fragments), loss_spans
            fragments, loss_spans, length = [], [], 0
    if fragments:
        yield "".join(fragments), loss_spans


def _digest_chunks(pieces: Iterator) -> Iterator[tuple]:
    for conv_id, conv_chunks in groupby(pieces, attrgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for chunk in conv_chunks:
            formatted_chars += len(chunk.formatted)
            for role, text in parse_turns(chunk.formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in chunk.loss_spans:
                loss_text = unescape(chunk.formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterator], ddl: str
) -> DataFrame:
    """Stream each partition through `func` as named tuples, in batches of bounded size."""
    columns = df.columns
    output_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", columns)._make
        inputs = (
            make_row(row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        outputs, n_chars = [], 0
        for output in func(inputs):
            outputs.append(output)
            n_chars += sum(len(value) for value in output if isinstance(value, str))
            if n_chars >= _CHARS_AT_ONCE:
                yield pa.RecordBatch.from_struct_array(pa.array(outputs, output_type))
                outputs, n_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(outputs, output_type))

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(map_partition, ddl)
