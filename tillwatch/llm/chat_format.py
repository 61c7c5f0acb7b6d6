"""Format conversations as training text with a loss mask, assembled column-wise into one Arrow buffer.

Each turn has five segments: the start token, the role, a newline, the text and the end token. Cumulative offsets are
computed from their lengths, and each column of segments is scattered to its offsets in one step.

Special tokens inside a message are escaped with a backslash between their first two characters, ``<\\|``. If there are
already backslashes in that position, one more is added, so escaping is reversible. Other backslashes are unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.frames import (
    group_offsets,
    iter_text_chunks,
    text_or_empty,
    rebatch_by_group,
)
from tillwatch.llm.kernels.ragged import (
    CHUNK_BYTES,
    Ragged,
    chunk_slices,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)

FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

_PART_KEYS = ("conv_id", "part")
_TEXT_SEGMENT = 3


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that delimit a turn, both of the form ``<|name|>``, and the roles included in the loss."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"<\|\w+\|>\s*", token)
            for token in (self.opening, self.closing)
        ):
            raise ValueError("Only marks of the form <|name|> can be escaped.")


def _escape_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Escape roles and percent-encode embedded newlines, since a newline terminates the role."""
    return pc.replace_substring(
        pc.replace_substring(_escape_texts(roles), "%", "%25"), "\n", "%0A"
    )


def unescape(text: str) -> str:
    """Undo special token escaping to restore the original message."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(
    formatted_text: str, template: ChatTemplate = ChatTemplate()
) -> Iterator[tuple[str, str]]:
    """Yield the original role and text of each turn in a formatted conversation."""
    for turn in formatted_text.split(template.closing)[:-1]:
        role, _, text = turn.removeprefix(template.opening).partition("\n")
        yield unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)


def _segment_offsets(lengths: Iterable[pa.Array]) -> np.ndarray:
    """Return segment start offsets in turn order, given the lengths of each column of segments."""
    return lengths_to_offsets(np.column_stack(list(lengths)).ravel())


def _format_turns(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Format a batch of sorted turns. The batch must contain only complete parts."""
    start_tokens, newlines, end_tokens = (
        pa.repeat(delimiter, len(turns))
        for delimiter in (template.opening, "\n", template.closing)
    )
    segments = [
        start_tokens,
        _escape_roles(turns["role"]),
        newlines,
        _escape_texts(turns["text"]),
        end_tokens,
    ]
    segments_per_turn = len(segments)
    part_offsets = group_offsets(turns, _PART_KEYS)

    byte_offsets = _segment_offsets(map(pc.binary_length, segments))
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for segment_index, column in enumerate(map(from_binary, segments)):
        output[
            concat_ranges(
                byte_offsets[segment_index:-1:segments_per_turn], column.lengths
            )
        ] = column.values
    texts = (
        Ragged(output, byte_offsets[part_offsets * segments_per_turn])
        .to_binary()
        .view(pa.string())
    )

    char_offsets = _segment_offsets(map(pc.utf8_length, segments))
    is_trained_role = pc.is_in(
        turns["role"], pa.array(template.trained_roles, pa.string())
    )
    loss_segments = Ragged(
        np.arange(len(turns)) * segments_per_turn + _TEXT_SEGMENT, part_offsets
    ).where(np.asarray(is_trained_role))
    base_offsets = char_offsets[
        part_offsets[loss_segments.owners()] * segments_per_turn
    ]
    bounds = [
        char_offsets[loss_segments.values] - base_offsets,
        char_offsets[loss_segments.values + 1] - base_offsets,
    ]
    spans = pa.ListArray.from_arrays(
        loss_segments.offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    return (
        turns.select(_PART_KEYS)
        .take(part_offsets[:-1])
        .append_column("text", texts)
        .append_column("loss_spans", spans)
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into rows of ``FORMATTED_SCHEMA``.

    Each conversation produces one row. If its turn numbers reach ``turns_per_part``, it is split into parts that are
    formatted in parallel; concatenate them in ``part`` order to get the full text. ``loss_spans`` holds the
    end-exclusive code point ranges of the trained roles' messages within the row's text.

    Null roles and texts are treated as empty, and text is never truncated. Null turns sort first, ties are broken by
    role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored. Empty input produces empty output.
    """

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PART_KEYS):
            part_offsets = group_offsets(batch, _PART_KEYS)
            for chunk in chunk_slices(
                np.diff(from_binary(batch["text"]).offsets[part_offsets]), CHUNK_BYTES
            ):
                yield _format_turns(
                    batch[part_offsets[chunk.start] : part_offsets[chunk.stop]],
                    template,
                )

    part_col = F.expr(f"greatest(turn DIV {turns_per_part}, 0) AS part")
    keyed_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        part_col,
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    return (
        keyed_df.repartition(*_PART_KEYS)
        .sortWithinPartitions(*keyed_df.columns)
        .mapInArrow(format_partition, FORMATTED_SCHEMA)
    )


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    """Compute a conversation's ``AUDIT_SCHEMA`` row, holding only one part in memory at a time."""
    turn_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = [
            f"{role}\n{text}\n" for role, text in parse_turns(part["text"], template)
        ]
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turn_digest.update("".join(turns).encode())
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turn_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation into an ``AUDIT_SCHEMA`` row for reconciliation against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. Hashing is sequential, so each conversation
    is streamed through a single task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for chunk in iter_text_chunks(batches) for part in chunk.to_pylist()
        )
        audit_rows = (
            _audit_conversation(conv_id, conv_parts, template)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(audit_rows, 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    partitioned_df = formatted_df.select(*_PART_KEYS, "text", "loss_spans").repartition(
        "conv_id"
    )
    return partitioned_df.sortWithinPartitions(*_PART_KEYS).mapInArrow(
        audit_partition, AUDIT_SCHEMA
    )
