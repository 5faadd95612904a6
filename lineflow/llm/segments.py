"""Text tokenization that caches the token ids of each distinct word.

A tokenizer pre-tokenizes text into *pieces* with a regex and encodes each piece independently. The
standard pattern always starts a new piece at the last whitespace character before a word. Texts can
therefore be split there into *segments* without running the regex, and most are cache hits.
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    iter_slices,
    to_binary_array,
)

# The standard byte-level BPE split pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_LIST_TYPE = pa.list_(pa.int32())

_SLICE_BYTES = 6 << 20
_MAX_CACHE_BYTES = 24 << 20

# True if a character starting with this byte cannot be whitespace. The four excluded bytes are the
# UTF-8 lead bytes of the no-break, Ogham, typographic and ideographic spaces.
_IS_VISIBLE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# Maps a string or binary array to one list of token ids per element.
Encoder = Callable[[pa.Array], pa.Array]


def build_text_encoder(encode_pieces: Encoder, pattern: str = SPLIT_PATTERN) -> Encoder:
    """Build a text encoder from an encoder of ``pattern`` matches. Nulls are treated as empty."""
    pre_tokenize = regex.compile(pattern).findall
    piece_encoder = _CachedEncoder(encode_pieces)

    def encode_segments(segments: pa.Array) -> pa.Array:
        pieces = [
            pre_tokenize(segment.decode(errors="replace"))
            for segment in segments.to_pylist()
        ]
        token_ids = piece_encoder.of(
            pa.array(list(chain.from_iterable(pieces)), pa.binary())
        )
        return _concat_lists(
            token_ids, sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
        )

    segment_encoder = _CachedEncoder(encode_segments)

    def encode_slice(texts: pa.Array) -> pa.Array:
        data, offsets = from_binary_array(texts, np.uint8)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if pattern == SPLIT_PATTERN
            else np.unique(offsets)
        )
        return _concat_lists(
            segment_encoder.of(to_binary_array(data, boundaries)),
            np.searchsorted(boundaries, offsets),
        )

    return lambda texts: pa.concat_arrays(
        list(map(encode_slice, iter_slices(texts, _SLICE_BYTES)))
    )


class _CachedEncoder:
    """Calls the wrapped encoder only on cache misses, and clears the whole cache when full."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._forget()

    def of(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._keys)
        dict_array = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        if len(dict_array.dictionary) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(dict_array.dictionary[n_cached:])]
            )
            self._keys = dict_array.dictionary
        return self._ids.take(dict_array.indices[n_cached:])

    def _forget(self) -> None:
        self._keys, self._ids = pa.array([], pa.binary()), pa.array([], TOKEN_LIST_TYPE)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    separators = separators[_IS_VISIBLE_BYTE[data[separators + 1]]]
    is_boundary[offsets] = is_boundary[separators] = True
    # Unlike a space, a newline is not attached to the following word.
    is_boundary[separators[data[separators] == 0x0A] + 1] = True
    return np.flatnonzero(is_boundary)


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
