"""Format conversations as ChatML training text with loss masks.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped to prevent marker
injection: wherever ``<`` is followed by zero or more backslashes and ``|``, one backslash is added,
and parsing removes it. Roles are percent-encoded, which leaves ordinary names unchanged.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    to_binary_array,
)
from lineflow.llm.layouts import LAYOUTS, Layout, normalize_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def collect_messages(df: DataFrame) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into ``messages`` per ``conv_id``.

    Every row becomes a message, including duplicates. Messages are sorted by turn (nulls last),
    then by role and text, which default to empty strings if null. Rows with a null id form one
    conversation. Each conversation is one training example, so it must fit in a single row. Other
    columns are ignored.
    """
    message = F.expr(
        "struct(turn IS NULL, turn, nvl(role, '') AS role, nvl(text, '') AS text)"
    )
    sorted_messages = F.sort_array(F.collect_list(message))
    messages = F.transform(
        sorted_messages,
        lambda msg: F.struct(msg.role.alias("role"), msg.text.alias("content")),
    )
    return df.groupBy("conv_id").agg(messages.alias("messages"))


def format_chats(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Apply ``normalize_turns`` to each JSON ``record``, then add ``formatted`` and ``loss_spans``.

    Each span (``start``, ``end``) covers the text of one turn from ``trained_roles``, as a
    zero-based, half-open range of code points in the formatted text. An empty text has an empty
    span. Both columns are null if the record is null, invalid or matches no known layout. Nothing
    is truncated or dropped, rows are independent, and existing columns with the same names as the
    added ones are replaced.
    """

    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n")).alias(
                "head"
            ),
            F.regexp_replace(turn.text, r"<(\\*+\|)", r"<\\$1").alias("body"),
        )

    rendered_turns = F.transform("turns", render_turn)
    turn_texts = F.transform(
        rendered_turns, lambda turn: F.concat(turn["head"], turn.body, F.lit(TURN_END))
    )
    spans = F.arrow_udf(_compute_loss_spans, "array<struct<start: long, end: long>>")(
        F.transform(rendered_turns, lambda turn: F.length(turn["head"])),
        F.transform(rendered_turns, lambda turn: F.length(turn.body)),
        F.transform("turns", lambda turn: turn.role.isin(*trained_roles)),
    )
    return normalize_turns(records_df, layouts).withColumns(
        {"formatted": F.array_join(turn_texts, ""), "loss_spans": spans}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns (``role``, ``text``)."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return F.struct(F.url_decode(role).alias("role"), _unescape(body).alias("text"))

    turns = F.split(formatted, rf"\Q{TURN_START}\E")
    return F.transform(F.slice(turns, 2, F.size(turns)), parse_turn)


def extract_loss_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""
    slice_udf = F.arrow_udf(_slice_texts, "array<string>")
    spans = F.when(formatted.isNotNull(), spans)
    return F.transform(slice_udf(formatted, spans.start, spans.end), _unescape)


def _compute_loss_spans(
    heads: pa.Array, bodies: pa.Array, trained: pa.Array
) -> pa.Array:
    """Compute spans from cumulative turn lengths. SQL would copy the array at every turn."""
    offsets = _get_list_offsets(heads)
    head_lengths, body_lengths, is_trained = (
        _flatten_to_numpy(list_array) for list_array in (heads, bodies, trained)
    )
    turn_offsets = sizes_to_offsets(head_lengths + body_lengths + len(TURN_END))
    starts = (
        turn_offsets[:-1]
        - turn_offsets[offsets[offsets_to_row_indices(offsets)]]
        + head_lengths
    )
    spans = pa.StructArray.from_arrays(
        [starts, starts + body_lengths], ["start", "end"]
    )
    return _to_nullable_list_array(
        spans.filter(is_trained > 0),
        sizes_to_offsets(is_trained)[offsets],
        heads.is_null(),
    )


def _slice_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Extract each span's substring. SQL ``substr`` would rescan from the start for every span."""
    data, text_offsets = from_binary_array(texts, np.uint8)
    # A character's byte offset is its index plus the number of preceding UTF-8 continuation bytes.
    continuation_positions = np.flatnonzero(data >> 6 == 2)
    chars_before_continuation = continuation_positions - np.arange(
        len(continuation_positions)
    )
    char_offsets = text_offsets - np.searchsorted(continuation_positions, text_offsets)
    row_indices = offsets_to_row_indices(_get_list_offsets(starts))
    span_bounds = (
        np.column_stack([_flatten_to_numpy(starts), _flatten_to_numpy(ends)])
        + char_offsets[row_indices, None]
    )
    span_bounds = np.maximum.accumulate(
        span_bounds.clip(
            char_offsets[row_indices, None], char_offsets[row_indices + 1, None]
        ),
        1,
    )
    span_bounds += np.searchsorted(chars_before_continuation, span_bounds, "right")
    span_bytes = np.concatenate(
        [data[:0], *(data[start:end] for start, end in span_bounds.tolist())]
    )
    substrings = to_binary_array(
        span_bytes, sizes_to_offsets(span_bounds[:, 1] - span_bounds[:, 0])
    ).cast(pa.string())
    return _to_nullable_list_array(
        substrings, _get_list_offsets(starts), starts.is_null()
    )


def _get_list_offsets(list_array: pa.Array) -> np.ndarray:
    return sizes_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())


def _flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().cast(pa.int64()).to_numpy()


def _to_nullable_list_array(
    values: pa.Array, offsets: np.ndarray, null_mask: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def _unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"<\\(\\*+\|)", "<$1")
