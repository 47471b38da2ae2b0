"""Split a batch of texts into words, stored as flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    lengths_to_row_indices,
    concat_ranges,
)


class Words:
    """Texts split on ASCII whitespace (space and 0x09-0x0D). Null texts have no words.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated UTF-8 ``content``, and
    ``owners`` is its text index. ``counts`` and ``bounds`` give each text's word count and range.
    """

    def __init__(self, texts: pa.Array):
        self.content, byte_lengths = from_binary_array(texts)
        self.text_bounds = lengths_to_offsets(byte_lengths)
        self.in_word = (self.content != 0x20) & (self.content - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(self.content) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = lengths_to_row_indices(self.counts)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        return to_binary_array(
            self.content[self.in_word], self.ends - self.starts
        ).view(pa.string())

    def distinct(self) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Return the distinct words, their 64-bit hashes and each word's dictionary index."""
        encoded = pc.dictionary_encode(self.strings())
        word_bytes = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return encoded.dictionary, hashes.view(np.int64), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        _, hashes, word_indices = self.distinct()
        return hashes[word_indices]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def covered(
        self, window_starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted windows into maximal word intervals and return their starts and exclusive ends."""
        is_boundary = np.ones(len(window_starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(window_starts) > width) | (
            np.diff(self.owners[window_starts]) > 0
        )
        return window_starts[is_boundary[:-1]], window_starts[is_boundary[1:]] + width

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_bounds))
