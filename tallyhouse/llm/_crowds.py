"""Detect heavy hitters: hashes that occur too often in a corpus to be shuffled to a single task.

The number of heavy hitters grows with the corpus, but the summary sent to tasks is bounded in size. The most frequent
hashes are stored in a top-k list, and the rest share the cells of a sketch, which allows false positives but no false
negatives. Counts are estimated from a sample, so they may guide load balancing but must never affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm._arrays import find_sorted, flatten_bytes
from tallyhouse.llm._tasks import map_groups, map_slices

MAX_CROWDED_HASHES = 1 << 18
MIN_CROWD = 16

_ALWAYS_SAMPLED_BYTES = 1 << 20
# Each cell is one byte, so the sketch takes 64 MB.
_CELLS_PER_LISTED_HASH = 256
_PAGE_BITS = 16
# Each hash maps to one cell per shift. Both shifts clear the sign bit and also work for 48-bit hashes.
_CELL_SHIFTS = (1, 22)


@dataclass(frozen=True)
class HeavyHitters:
    """The sorted top-k ``hashes`` and their ``counts``, plus a sketch (``levels``) of the remaining heavy hitters.

    Each cell of ``levels`` stores the log2 of the largest count mapped to it, rounded up. The sketch is empty if
    the top-k list is complete.
    """

    hashes: np.ndarray
    counts: np.ndarray
    levels: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the heavy hitters in ``hashes``, and the estimated count of each heavy hitter."""
        indices, is_top_k = find_sorted(self.hashes, hashes)
        if not len(self.levels):
            return is_top_k, self.counts[indices[is_top_k]]
        levels = np.minimum.reduce(
            [
                self.levels[(hashes >> shift) % len(self.levels)]
                for shift in _CELL_SHIFTS
            ]
        )
        is_heavy_hitter = is_top_k | (levels > 0)
        counts = np.ldexp(
            1.0, levels[is_heavy_hitter].astype(np.int32), dtype=np.float64
        )
        counts[is_top_k[is_heavy_hitter]] = self.counts[indices[is_top_k]]
        return is_heavy_hitter, counts


def find_heavy_hitters(
    texts_df: DataFrame,
    hash_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    crowd: int,
) -> HeavyHitters:
    """Find the hashes estimated to occur at least ``max(crowd, MIN_CROWD)`` times in ``texts_df.text``.

    ``hash_fn`` returns the row index and hash of every occurrence.
    """
    crowd = max(crowd, MIN_CROWD)
    length_prob = F.least(F.octet_length("text") / _ALWAYS_SAMPLED_BYTES, F.lit(1.0))
    sample_prob = F.greatest(length_prob, F.lit(MIN_CROWD / crowd))
    uniform_draw = F.pmod(
        F.xxhash64(*texts_df.drop("text").columns), F.lit(1 << 30)
    ) / (1 << 30)

    def emit_weighted_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            row_indices, hashes = hash_fn(batch["text"])
            yield hashes.view(np.int64), batch["weight"].to_numpy()[row_indices]

    sample_df = texts_df.filter(uniform_draw < sample_prob).select(
        "text", (1 / sample_prob).alias("weight")
    )
    counts = (
        map_slices(sample_df, "hash long, count double", emit_weighted_hashes)
        .groupBy("hash")
        .agg(F.sum("count").alias("n"))
    )
    heavy_hitters_df = counts.filter(F.col("n") >= crowd)
    top_k = heavy_hitters_df.orderBy(F.desc("n")).limit(MAX_CROWDED_HASHES).toArrow()
    hashes = top_k["hash"].to_numpy().view(np.uint64)
    counts = top_k["n"].to_numpy()
    levels = np.zeros(0, np.uint8)
    if len(top_k) == MAX_CROWDED_HASHES:
        # The +1 margin allows for floating-point sums that round differently when recomputed.
        remaining_df = heavy_hitters_df.filter(F.col("n") < float(counts.min()) + 1)
        levels = _build_sketch(
            remaining_df, MAX_CROWDED_HASHES * _CELLS_PER_LISTED_HASH
        )
    order = np.argsort(hashes)
    return HeavyHitters(hashes[order], counts[order], levels)


def _build_sketch(counts_df: DataFrame, cells: int) -> np.ndarray:
    """Build a log2-count sketch of size ``cells``. Executors assemble it in pages, and only the pages are collected."""
    cell_exprs = ", ".join(
        f"pmod(shiftrightunsigned(hash, {shift}), {cells})" for shift in _CELL_SHIFTS
    )
    exploded_df = counts_df.selectExpr(
        f"explode(array({cell_exprs})) AS cell", "ceil(log2(n)) AS level"
    )
    cells_df = exploded_df.groupBy(
        F.shiftright("cell", _PAGE_BITS).alias("page"), "cell"
    ).agg(F.max("level").alias("level"))
    pages = map_groups(
        cells_df, ["page"], "page long, levels binary", _fill_page
    ).toArrow()
    levels = np.zeros((-(-cells >> _PAGE_BITS), 1 << _PAGE_BITS), np.uint8)
    levels[pages["page"].to_numpy()] = flatten_bytes(pages["levels"])[0].reshape(
        -1, 1 << _PAGE_BITS
    )
    return levels.ravel()[:cells]


def _fill_page(cells: pa.Table) -> list:
    levels = np.zeros(1 << _PAGE_BITS, np.uint8)
    levels[cells["cell"].to_numpy() % len(levels)] = cells["level"].to_numpy()
    return [[cells["page"][0].as_py()], [levels.tobytes()]]
