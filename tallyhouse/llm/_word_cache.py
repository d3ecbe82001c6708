"""Cache token IDs per distinct word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa

from tallyhouse.llm._arrays import (
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    mix_pair,
    lengths_to_offsets,
)

PIECE_BYTES = 1 << 19

# A slot stores a key (the word, with its length in the last byte) and token IDs. Words that do not fit are not cached.
_KEY_BYTES, _SLOT_IDS = 32, 16
_SLOTS_PER_BUCKET = 8
_NO_ID = -1
_FIRST_BYTES = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


class WordCache:
    """A hash table of ``capacity`` slots with least-frequently-used (LFU) eviction within each bucket.

    ``encode_words`` is called on cache misses and returns their 32-bit token IDs and offsets.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        capacity: int,
    ):
        self._encode_words = encode_words
        self._tags, self._uses = np.zeros(
            (2, math.ceil(capacity / _SLOTS_PER_BUCKET), _SLOTS_PER_BUCKET), np.uint32
        )
        self._slots = np.zeros(
            self._tags.size,
            [("key", "<u8", _KEY_BYTES // 8), ("ids", np.int32, _SLOT_IDS)],
        )

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        find_splits: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. ``find_splits`` returns a mask of word boundaries between bytes.

        A single long text is processed in word-aligned chunks to bound memory usage.
        """
        if len(offsets) > 2 or len(data) <= PIECE_BYTES:
            return self._encode(data, offsets, find_splits(data))
        id_chunks, chunk_size = [], PIECE_BYTES
        while len(data):
            split_mask = find_splits(data[:chunk_size])
            if end := (
                len(data)
                if len(data) <= chunk_size
                else np.flatnonzero(split_mask).max(initial=-1) + 1
            ):
                id_chunks.append(
                    self._encode(data[:end], np.array([0, end]), split_mask[: end - 1])[
                        0
                    ].copy()
                )
            data = data[end:]
            chunk_size = PIECE_BYTES if end else 2 * chunk_size
        return np.concatenate(id_chunks), np.array([0, sum(map(len, id_chunks))])

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(distinct_words)
        keys = _keys(data, offsets)
        slot_indices, tags = self._places(keys)
        slots = self._slots.take(slot_indices)
        is_hit = reduce(np.logical_and, (slots["key"] == keys).T)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        self._uses.put(slot_indices[hits], self._uses.take(slot_indices[hits]) + 1)
        padded_ids = slots["ids"][hits]
        is_id = padded_ids != _NO_ID
        encoded = [
            to_binary_array(
                padded_ids[is_id], lengths_to_offsets(np.count_nonzero(is_id, axis=1))
            )
        ]
        if len(misses):
            ids, id_offsets = self._encode_words(
                distinct_words.take(misses).cast(pa.large_string())
            )
            encoded.append(to_binary_array(ids, id_offsets))
            counts = np.diff(id_offsets)
            is_cacheable = (np.diff(offsets)[misses] < _KEY_BYTES) & (
                counts <= _SLOT_IDS
            )
            entries = np.empty(np.count_nonzero(is_cacheable), self._slots.dtype)
            entries["key"], entries["ids"] = keys[misses[is_cacheable]], _NO_ID
            entries["ids"][np.arange(_SLOT_IDS) < counts[is_cacheable, None]] = ids[
                np.repeat(is_cacheable, counts)
            ]
            for table, values in (
                (self._slots, entries),
                (self._tags, tags[misses[is_cacheable]]),
                (self._uses, 1),
            ):
                table.put(slot_indices[misses[is_cacheable]], values)
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot index and tag, falling back to the bucket's LFU slot if no tag matches."""
        hashes = reduce(mix_pair, keys.T)
        buckets = ((hashes >> 32) % len(self._tags)).astype(np.intp)
        tags = hashes.astype(np.uint32)
        is_mismatch = self._tags.take(buckets, axis=0) != tags[:, None]
        return (
            buckets * _SLOTS_PER_BUCKET
            + ((self._uses.take(buckets, axis=0) + 1) * is_mismatch).argmin(axis=1),
            tags,
        )


def _keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word into a row of integers as its cache key. Only words too long for a slot can collide."""
    lengths = np.diff(offsets)
    block_offsets = np.arange(0, _KEY_BYTES, 8)
    keys = sliding_uint64(data, _KEY_BYTES)[offsets[:-1, None] + block_offsets]
    keys &= _FIRST_BYTES.take(lengths[:, None] - block_offsets, mode="clip")
    keys.view(np.uint8)[:, -1] = np.minimum(lengths, _KEY_BYTES)
    return keys
