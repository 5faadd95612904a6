"""Vectorised tokenisation of texts into 64-bit word and word n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    mix,
    offsets_to_row_indices,
)

WHITESPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words:
    """The words of a batch of texts, in order, split on ASCII whitespace. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has the
    words from ``bounds[t]`` to ``bounds[t + 1]``, and begins at ``data[offsets[t]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        # Space padding separates the texts and makes an 8-byte read safe from anywhere in a word.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), " " * 8, ""
        )
        self.data, self.offsets = from_binary_array(padded, np.uint8)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.owners = offsets_to_row_indices(self.bounds)
        self.hashes = self._hash_words()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words, and each text's offsets into them."""
        ngram_offsets = sizes_to_offsets(
            np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        return (
            widen_windows(self.hashes, 1, width)[self.window_starts(width)],
            ngram_offsets,
        )

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``width`` words that repeats in its text."""
        starts = self.window_starts(width)
        ngram_keys = mix(
            self.owners[starts], widen_windows(self.hashes, 1, width)[starts]
        )
        order = np.argsort(ngram_keys)
        duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
        duplicate_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
        covered = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            covered[duplicate_starts + offset] = True
        return covered

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its distance from the end."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix(
                remaining,
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        chunk_offsets = sizes_to_offsets((lengths[long_words] - 1) // 8)
        row_indices = offsets_to_row_indices(chunk_offsets)
        word_indices = long_words[row_indices]
        byte_offsets = 8 * (
            np.arange(len(row_indices)) - chunk_offsets[row_indices] + 1
        )
        tail_hashes = hash_chunks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, chunk_offsets[:-1])
        return hashes


def widen_windows(
    values: np.ndarray, width: int, target_width: int, combine=mix
) -> np.ndarray:
    """Combine the values of sliding windows of ``width`` items into windows of ``target_width``.

    Each pass merges two adjacent or overlapping windows, up to doubling the width.
    """
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
