"""NumPy helpers for ragged arrays, stored as flat ``values`` and row ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 multipliers (Steele, Lea and Flood, 2014).
_GAMMA, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers."""
    state = first.astype(np.uint64, copy=False) * _GAMMA
    state += second.astype(np.uint64, copy=False)
    state ^= state >> 30
    state *= _MIX_1
    state ^= state >> 27
    state *= _MIX_2
    state ^= state >> 31
    return state


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), sums.dtype)
    result[is_nonempty] = sums
    return result


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into a binary value, which Spark transfers without per-element overhead."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. Nulls become empty rows."""
    binary_array = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = binary_array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def iter_slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes to limit memory use. Texts are not split."""
    estimated_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + 256
    starts = find_run_starts(np.cumsum(estimated_bytes) // size).tolist() or [0]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
