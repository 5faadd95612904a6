"""Byte-level BPE encoding and decoding using a token rank file.

Pre-tokenized pieces of similar length are batched as the rows of a padded matrix. In each pass,
every row merges its leftmost lowest-ranked pair, looked up in a hash table of id pairs. The matrix
then shrinks by one column, and rows with no remaining merges are dropped.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    mix,
    offsets_to_row_indices,
    sum_rows,
    to_binary_array,
    to_list_array,
)
from lineflow.llm.segments import SPLIT_PATTERN, build_text_encoder

# Matrix merging is quadratic in the width, so longer pieces are merged with a heap instead.
_PADDED_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
_MAX_MATRIX_CELLS = 1 << 18
_NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank (also their id) and a merge table of id pairs."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._fill_table(*np.array(merges, np.int64).reshape(-1, 3).T)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair; the int32 maximum if there is no merge."""
        keys = (left_ids.astype(np.int64) << 32 | right_ids).ravel()
        slots = self._home(left_ids, right_ids).ravel()
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left_ids.shape)

    def _home(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return mix(left_ids, right_ids).view(np.int64) & (len(self._keys) - 1)

    def _fill_table(
        self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Build a linear-probing hash table with a load factor below 0.5."""
        capacity = 2 << len(ranks).bit_length()
        self._keys, self._ranks = np.full(capacity, -1, np.int64), np.full(
            capacity, _NO_RANK, np.int32
        )
        keys = left_ids << 32 | right_ids
        slots = self._home(left_ids, right_ids)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = ranks[is_inserted]
            keys = keys[~is_inserted]
            ranks = ranks[~is_inserted]
            slots = (slots[~is_inserted] + 1) % capacity


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full into ``token_ids``, replacing that column if it exists.

    No special tokens are used. Null and empty texts produce no ids, and invalid UTF-8 bytes are
    treated as replacement characters. Rows are encoded independently, so duplicates get the same
    ids and empty input gives empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_pieces = partial(_encode_pieces, vocabulary=vocabulary)
        yield from map(build_text_encoder(encode_pieces, vocabulary.pattern), batches)

    # Mark the UDF nondeterministic so the optimizer does not re-run it for each use of the ids.
    return df.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing that column if it exists.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """
    tokens = pa.concat_arrays([vocabulary.tokens, pa.array([b""])]).fill_null(b"")

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
        data, offsets = from_binary_array(tokens.take(ids), np.uint8)
        return to_binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )

    return df.withColumn("decoded", decode_udf("token_ids"))


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each piece by overwriting its byte ids in place, then dropping unused positions."""
    data, offsets = from_binary_array(pieces, np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = np.append(vocabulary.byte_ids[data], np.int32(_NO_RANK))

    # A piece that exactly matches a token encodes as that token, even if merging would not reach it.
    exact_match_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    is_token = exact_match_ids >= 0
    ids[:-1][is_token[offsets_to_row_indices(offsets)]] = _NO_RANK
    ids[starts[is_token]] = exact_match_ids[is_token]

    buckets = np.where(is_token, -1, np.searchsorted(_PADDED_WIDTHS, lengths))
    for bucket, width in enumerate(_PADDED_WIDTHS):
        piece_indices = np.flatnonzero(buckets == bucket)
        columns = np.arange(width)
        for batch_start in range(0, len(piece_indices), _MAX_MATRIX_CELLS // width):
            rows = piece_indices[
                batch_start : batch_start + _MAX_MATRIX_CELLS // width, None
            ]
            positions = np.where(columns < lengths[rows], starts[rows] + columns, -1)
            ids[positions] = _merge_matrix(ids[positions], vocabulary)

    if len(long_piece_indices := np.flatnonzero(buckets == len(_PADDED_WIDTHS))):
        ranks = {
            token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())
        }
        for index in long_piece_indices:
            ids[offsets[index] : offsets[index + 1]] = _merge_long_piece(
                pieces[index].as_py(), ranks
            )

    is_used = ids[:-1] != _NO_RANK
    return to_list_array(
        ids[:-1][is_used], sizes_to_offsets(sum_rows(is_used, offsets))
    )


def _merge_matrix(matrix: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each padded row of ids until none remain."""
    result = np.full_like(matrix, _NO_RANK)
    # Pad both sides with a sentinel so that every id has two neighbors.
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
    ranks, rows = vocabulary.merged(ids[:, :-1], ids[:, 1:]), np.arange(len(matrix))
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), merge_pos]
        can_merge = min_ranks != _NO_RANK
        result[rows[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
        ids, ranks, rows, merge_pos, min_ranks = (
            values[can_merge] for values in (ids, ranks, rows, merge_pos, min_ranks)
        )

        row_idx = np.arange(len(rows))
        shift_mask = np.arange(ranks.shape[1]) > merge_pos[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ids[row_idx, merge_pos] = min_ranks
        ranks[row_idx, merge_pos - 1] = vocabulary.merged(
            ids[row_idx, merge_pos - 1], min_ranks
        )
        ranks[row_idx, merge_pos] = vocabulary.merged(
            min_ranks, ids[row_idx, merge_pos + 1]
        )
    return result


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges with a heap in O(n log n). Each id is placed at its token's first byte."""
    size = len(piece)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [
        ranks[piece[start:end]] if end else _NO_RANK for start, end in enumerate(ends)
    ]
