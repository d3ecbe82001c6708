"""A count-min sketch (Cormode and Muthukrishnan, 2005) for identifying hashes that occur exactly once.

The sketch never underestimates, so an estimate of one is exact. That is the only supported query, and it is valid
only for inserted hashes. Each final counter is therefore stored as a single bit: whether it exceeds one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm._arrays import flatten_bytes, hash64
from tallyhouse.llm._records import PACKED_SCHEMA, Buckets
from tallyhouse.llm._tasks import map_slices

DEPTH = 4
# Per sketch row. With all rows combined, about 1 in 40 unique hashes is falsely reported as a duplicate.
COUNTERS_PER_HASH = 2
MAX_BYTES = 64 << 20

_HASH_MASK = (1 << 48) - 1


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``bits`` indexed by shard, row and counter. A hash maps to one counter per row of one shard."""

    bits: np.ndarray

    @classmethod
    def of(
        cls, hashes: DataFrame, n_hashes: int, max_bytes: int = MAX_BYTES
    ) -> CountMinSketch:
        """Build a sketch from a DataFrame with one long column and ``n_hashes`` rows, using one task per shard.

        The sketch uses one byte per value, up to ``max_bytes``. Past that limit it identifies fewer unique hashes,
        but never reports a duplicate as unique.
        """
        n_bytes = max(DEPTH, min(n_hashes * COUNTERS_PER_HASH * DEPTH // 8, max_bytes))
        shards = Buckets.holding(hashes.sparkSession, n_hashes)
        width = 8 * math.ceil(n_bytes / DEPTH / shards.count)
        packed = map_slices(
            hashes,
            PACKED_SCHEMA,
            lambda batches: shards.pack_all(
                _cap_occurrences_at_two(batch[0]) for batch in batches
            ),
        )
        shard_bits = shards.map(
            packed, "shard int, bits binary", partial(_count_shard, shards.count, width)
        ).toArrow()
        bits = np.zeros((shards.count, DEPTH, width // 8), np.uint8)
        bits[shard_bits["shard"].to_numpy()] = flatten_bytes(shard_bits["bits"])[
            0
        ].reshape(-1, *bits.shape[1:])
        return cls(bits)

    def is_once(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash has an estimated count of one. Only valid for inserted hashes."""
        n_shards, _, row_bytes = self.bits.shape
        hashes = hashes & _HASH_MASK
        indices = _counter_indices(hashes, 8 * row_bytes)
        above_one = (
            self.bits[hashes % n_shards, np.arange(DEPTH)[:, None], indices >> 3]
            >> (indices & 7)
            & 1
        )
        return above_one.min(axis=0) == 0


def _counter_indices(hashes: np.ndarray, width: int) -> np.ndarray:
    return (hash64(hashes * DEPTH + np.arange(DEPTH)[:, None]) % width).astype(np.int64)


def _cap_occurrences_at_two(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two copies of each hash in a slice. More would skew a shard without changing the result."""
    distinct, counts = np.unique(np.asarray(hashes) & _HASH_MASK, return_counts=True)
    capped = np.repeat(distinct, np.minimum(counts, 2))
    return capped, capped


def _count_shard(shards: int, width: int, hashes: np.ndarray) -> list:
    above_one = [
        np.bincount(row, minlength=width) > 1 for row in _counter_indices(hashes, width)
    ]
    return [[hashes[0] % shards], [np.packbits(above_one, bitorder="little").tobytes()]]
