"""Vectorised extraction and hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm._arrays import (
    GOLDEN,
    to_binary_array,
    sliding_uint64,
    extract_byte_ranges,
    flatten_bytes,
    hash64,
    lengths_to_row_indices,
    concat_ranges,
    translate,
)

PIECE_BYTES = 1 << 21

_LOWER_CASE = bytes(range(256)).lower()
_FIRST_BYTES = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


class Words:
    """The words in a batch of texts, in order, with ASCII letters lowercased.

    A word is a maximal run of bytes with the same non-zero entry in ``class_table``.
    """

    def __init__(self, texts: pa.Array, class_table: bytes):
        self.original, offsets = flatten_bytes(texts)
        self.data = translate(self.original, _LOWER_CASE)
        byte_classes = translate(self.data, class_table)
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        self.starts = boundaries[word_runs]
        self.lengths = boundaries[word_runs + 1] - self.starts
        text_offsets = np.searchsorted(self.starts, offsets)
        self.first_of_text = text_offsets[:-1]
        self.per_text = np.diff(text_offsets)

    @classmethod
    def in_pieces(
        cls, texts: pa.Array, class_table: bytes, context: int
    ) -> Iterator[tuple[Words, slice]]:
        """Yield the words of ``texts``, splitting a single long text into overlapping chunks to bound memory usage.

        Each chunk is paired with a slice selecting the words assigned to it. Those words have ``context`` words
        on either side, except where the text starts or ends.
        """
        data = flatten_bytes(texts)[0]
        start = 0
        chunk_size = PIECE_BYTES
        skip = 0
        while len(texts) == 1 and start + chunk_size < len(data):
            words = cls(
                to_binary_array(data, np.array([start, start + chunk_size])),
                class_table,
            )
            # The last word may be truncated.
            end = len(words.starts) - 1 - context
            if end <= context:
                chunk_size *= 2
            else:
                yield words, slice(skip, end)
                start = start + words.starts[end - context]
                chunk_size = PIECE_BYTES
                skip = context
        yield cls(
            to_binary_array(data, np.array([start, len(data)])) if start else texts,
            class_table,
        ), slice(skip, None)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_row_indices(self.per_text)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first_of_text + self.per_text, self.per_text) - np.arange(
            len(self.starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        hashes = hash64(blocks[self.starts] & _FIRST_BYTES[np.minimum(self.lengths, 8)])
        long_words = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & _FIRST_BYTES[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, hash64(tails ^ hash64(offsets)))
        return hash64(hashes + self.lengths.view(np.uint64))

    def ngrams(self, size: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text.

        Pass ``hashes`` to override the default word hashes, for example with word-shape hashes.
        """
        hashes = self.hashes if hashes is None else hashes
        combined = hashes.copy()
        for offset in range(1, size):
            extended = combined[:-offset] * GOLDEN + hashes[offset:]
            np.copyto(
                combined[:-offset], extended, where=self.remaining[:-offset] > offset
            )
        return hash64(combined)

    def strings(self, words: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a string array."""
        return extract_byte_ranges(
            self.data, self.starts[words], self.lengths[words]
        ).cast(pa.string())
