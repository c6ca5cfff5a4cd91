"""Vectorized word splitting and hashing for batches of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.arrays import (
    Column,
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

WHITESPACE = string.whitespace.encode()
HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts split into words on ASCII `separators`. Words are indexed consecutively across all texts."""

    def __init__(self, texts: Column, separators: bytes = WHITESPACE):
        self._data, offsets = to_byte_buffer(texts)
        is_word_byte = np.frombuffer(
            self._data.tobytes().translate(
                bytes(b not in separators for b in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def lengths(self) -> np.ndarray:
        return self._ends - self._starts

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self._data, self._starts, self.lengths)

    @cached_property
    def spellings(self) -> pa.Array:
        offsets = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        return from_byte_buffer(self._data, offsets).take(
            np.arange(0, 2 * len(self), 2)
        )

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` words after each word, or 0 past the end of its text (like SQL `lead`)."""
        shifted = np.roll(values, -offset)
        tail_lengths = np.minimum(self.counts, offset)
        shifted[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = 0
        return shifted

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= HASH_BASE
            ngram_hashes += self.ahead(self.hashes, offset)
        return mix64(ngram_hashes)

    def phrases(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `indices` with single spaces, producing one string per word count in `counts`."""
        return pc.binary_join(
            to_list_array(self.spellings.take(indices).cast(pa.binary()), counts), b" "
        ).view(pa.string())


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in `data`, reading eight bytes at a time."""
    unaligned = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return unaligned[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

    hashes = mix64(read_chunks(starts, lengths)) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunk_hashes = mix64(
        read_chunks(starts[range_idx] + offsets, lengths[range_idx] - offsets)
        ^ mix64(offsets)
    )
    hashes[long_idx] += np.add.reduceat(
        chunk_hashes, counts_to_offsets(extra_chunks)[:-1]
    )
    return mix64(hashes)
