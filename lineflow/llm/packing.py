"""Pack tokenised documents into training sequences with minimal splitting (Ding et al., 2024).

A sequence holds at most two pieces longer than a third of its capacity, so those are paired
greedily. Shorter pieces are then placed by best-fit decreasing. Pieces of equal length are
interchangeable, so the whole corpus is planned at once from a length histogram, whose size depends
only on the capacity. Each piece is mapped to its placement by its row number among pieces of the
same length.
"""

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineflow.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
)
from lineflow.llm.segments import TOKEN_LIST_TYPE, Encoder, build_text_encoder
from lineflow.operators.ordering import with_row_numbers
from lineflow.session import materialize, create_small_df

# Byte-level vocabularies map space and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class Placement(NamedTuple):
    """Assigns ``count`` pieces of one length, starting at index ``first_piece``, to consecutive
    sequences from ``first_sequence``. Each gets ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first_piece: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split only documents exceeding ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length``, and ``token_bytes``, the token
    ids as little-endian 32-bit integers. Every piece of a document except the first has exactly
    ``capacity`` tokens. A null or empty text yields only ``end_id``, and special token strings are
    treated as ordinary text. Every row is a separate document, even with a null or duplicate
    ``doc_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    is_plain = _is_plain_byte_level(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(Tokenizer.from_str(tokenizer_json), is_plain)
        for batch in batches:
            yield _pieces(batch["doc_id"], encode(batch["text"]), capacity, end_id)

    return documents.selectExpr("bigint(doc_id) AS doc_id", "text AS text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_bytes binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Sequences are numbered from 0. Pieces of equal length are ordered by row hash, so the result
    does not depend on partitioning, and duplicate rows are placed separately. Existing columns
    with the output names are replaced, and empty input gives empty output. Raises ``ValueError``
    if any length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(pieces.selectExpr("struct(*) AS row", "length AS length"))
    if not rows.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    plan = plan_sequences(dict(rows.groupBy("length").count().collect()), capacity)
    plan = create_small_df(
        rows.sparkSession, plan, ", ".join(f"{f} long" for f in Placement._fields)
    )
    packed_pieces = (
        with_row_numbers(rows, ["length"], [F.xxhash64("row")])
        .join(F.broadcast(plan), "length")
        .withColumn("number", F.expr("row_number - 1 - first_piece"))
        .filter("number >= 0 AND number < count")
    )
    return packed_pieces.selectExpr(
        "row.*",
        "first_sequence + number DIV per_sequence AS sequence_id",
        "offset + number % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``token_bytes``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_bytes"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_bytes, X'', (all, part) -> concat(all, part)) AS token_bytes",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for ``histogram[length]`` pieces of each length.

    Running time does not scale with the piece counts.
    """
    remaining = dict(histogram)
    plan = []
    next_sequence = 0
    # Runs of consecutive sequences with equal free space: (free space, first sequence, run length).
    free_runs: list[tuple[int, int, int]] = []

    def add_placement(
        length: int,
        per_sequence: int,
        free_space: int,
        first_sequence: int,
        num_sequences: int,
    ) -> int:
        count = per_sequence * num_sequences
        first_piece = histogram[length] - remaining[length]
        plan.append(
            Placement(
                length,
                first_piece,
                count,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
        )
        remaining[length] -= count
        return free_space - per_sequence * length

    while large_lengths := sorted(
        size for size, num_left in remaining.items() if num_left and 3 * size > capacity
    ):
        pair, num_sequences = [large_lengths[-1]], remaining[large_lengths[-1]]
        partners = large_lengths if num_sequences > 1 else large_lengths[:-1]
        if num_fitting := bisect_right(partners, capacity - large_lengths[-1]):
            pair.append(partner := partners[num_fitting - 1])
            num_sequences = (
                num_sequences // 2
                if partner == large_lengths[-1]
                else min(num_sequences, remaining[partner])
            )
        free_space = capacity
        for length in pair:
            free_space = add_placement(
                length, 1, free_space, next_sequence, num_sequences
            )
        insort(free_runs, (free_space, next_sequence, num_sequences))
        next_sequence += num_sequences

    for length in sorted(remaining, reverse=True):
        while num_left := remaining[length]:
            if (best_fit := bisect_left(free_runs, (length,))) < len(free_runs):
                free_space, first_sequence, available = free_runs.pop(best_fit)
            else:
                free_space, first_sequence, available = (
                    capacity,
                    next_sequence,
                    max(num_left // (capacity // length), 1),
                )
                next_sequence += available
            per_sequence = min(free_space // length, num_left)
            used = min(available, num_left // per_sequence)
            insort(
                free_runs,
                (
                    add_placement(
                        length, per_sequence, free_space, first_sequence, used
                    ),
                    first_sequence,
                    used,
                ),
            )
            if used < available:
                insort(free_runs, (free_space, first_sequence + used, available - used))
    return plan


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer's only preprocessing is the standard byte-level regex split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _build_encoder(tokenizer: Tokenizer, is_plain: bool) -> Encoder:
    """Build an encoder: per distinct word for plain byte-level tokenizers, otherwise per text."""
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize

    def encode_words(words: pa.Array) -> pa.Array:
        byte_level_words = (
            word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for word in words.to_pylist()
        )
        return pa.array(
            [[token.id for token in tokenize(word)] for word in byte_level_words],
            TOKEN_LIST_TYPE,
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_LIST_TYPE)

    return build_text_encoder(encode_words) if is_plain else encode_texts


def _pieces(
    doc_ids: pa.Array, token_lists: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    sizes = token_lists.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        token_lists.flatten().to_numpy().astype("<u4"),
        sizes_to_offsets(sizes)[1:],
        end_id,
    )
    full_piece_counts, remainders = np.divmod(sizes, capacity)
    piece_offsets = sizes_to_offsets(full_piece_counts + 1)
    doc_indices = offsets_to_row_indices(piece_offsets)
    piece_numbers = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    token_offsets = sizes_to_offsets(
        np.where(piece_numbers == 0, remainders[doc_indices] + 1, capacity)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_numbers.astype(np.int32),
            "start": token_offsets[:-1] - token_offsets[piece_offsets[doc_indices]],
            "length": np.diff(token_offsets),
            "token_bytes": to_binary_array(token_ids, token_offsets),
        }
    )
