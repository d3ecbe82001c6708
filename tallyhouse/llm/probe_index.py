"""LSH with p-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007)."""

from __future__ import annotations

import heapq
import math
from functools import cache

import numpy as np

from tallyhouse.llm._arrays import find_sorted, mix_pair, concat_ranges, find_runs

PROBES_PER_TABLE = 96

_KEY_LENGTHS = (4, 6, 8, 12, 16, 24)
# A probe takes about as long as scoring this many candidates.
_PROBE_COST = 100


class ProbeHashes:
    """LSH functions for ``tables`` tables, each using ``hashes`` Gaussian projections with slots of size ``width``."""

    def __init__(self, dimensions: int, tables: int, hashes: int, width: float):
        rng = np.random.default_rng(0)
        self.tables = tables
        self._directions = rng.standard_normal((dimensions, tables * hashes)) / width
        self._shifts = rng.random(tables * hashes)
        # Keys are linear in the slot indices, so a perturbation is just an addition. key % tables is the table index.
        self._strides = rng.integers(1, 1 << 40, (tables, hashes)) * tables

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in each table."""
        return self._keys(self._project(points))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the keys of each query's own and neighbouring buckets across all tables, most promising first.

        A bucket's hit probability decreases with the squared distances to the slot boundaries crossed to reach it.
        """
        projections = self._project(queries)
        boundary_dists = np.concatenate([projections % 1, 1 - projections % 1], axis=2)
        nearest = np.argsort(boundary_dists, axis=2)
        key_deltas = np.take_along_axis(
            np.concatenate([-self._strides, self._strides], axis=1)[None],
            nearest,
            axis=2,
        )
        perturbations = _perturbations(projections.shape[2])
        costs = (
            np.take_along_axis(boundary_dists, nearest, axis=2) ** 2 @ perturbations
        ).reshape(len(queries), -1)
        keys = self._keys(projections)[:, :, None] + (
            key_deltas.astype(np.float64) @ perturbations
        ).astype(np.int64)
        # Positive floats sort like their bit patterns, and sorting with the index in the low bits is faster than argsort.
        order = (
            np.sort(
                costs.view(np.int64) >> 24 << 24 | np.arange(costs.shape[1]), axis=1
            )
            & 0xFFFFFF
        )
        return np.take_along_axis(keys.reshape(len(queries), -1), order, axis=1)

    def _project(self, points: np.ndarray) -> np.ndarray:
        return (points @ self._directions + self._shifts).reshape(
            len(points), *self._strides.shape
        )

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self._strides).sum(
            axis=2
        ) + np.arange(len(self._strides))


class ProbeIndex(ProbeHashes):
    """In-memory LSH index over ``points``."""

    def __init__(self, points: np.ndarray, tables: int, hashes: int, width: float):
        super().__init__(points.shape[1], tables, hashes, width)
        keys = self.keys(points).ravel()
        order = np.argsort(keys)
        self._members = order // tables
        self._starts, self._sizes = find_runs(keys[order])
        self._bucket_keys = keys[order[self._starts]]

    def candidates(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the probed buckets. A point appears once per matching bucket."""
        buckets, exists = find_sorted(self._bucket_keys, probe_keys.ravel())
        return self._members[
            concat_ranges(self._starts[buckets[exists]], self._sizes[buckets[exists]])
        ]


def choose_hashes(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    query_indices: np.ndarray,
    n_points: int,
    tables: int,
    recall: float,
) -> tuple[ProbeHashes, int]:
    """Return the hash functions and probe count that reach the target ``recall`` at the lowest estimated cost.

    ``neighbours`` are the ground-truth nearest neighbours, and ``query_indices`` maps each to its row in ``queries``.
    ``sample`` is a subset of the full dataset of ``n_points`` points.
    """
    radius = max(
        np.quantile(
            np.linalg.norm(neighbours - queries[query_indices], axis=1), recall
        ),
        1e-6,
    )
    configs = []
    for hashes in _KEY_LENGTHS:
        width, best_cost = radius, math.inf
        while True:
            index = ProbeIndex(sample, tables, hashes, width)
            sequences = index.probe_sequences(queries)
            probe_counts = np.sort(
                _probes_needed(sequences, index.keys(neighbours), query_indices)
            )
            n_probes = probe_counts[math.ceil(recall * len(probe_counts)) - 1]
            if n_probes < math.inf:
                n_probes = max(int(n_probes), tables)
                selectivity = (
                    len(index.candidates(sequences[:, :n_probes]))
                    / len(queries)
                    / len(sample)
                )
                if (
                    cost := _PROBE_COST * n_probes + selectivity * n_points
                ) >= best_cost:
                    break
                configs.append((best_cost := cost, hashes, width, n_probes))
            width *= 1.25
    _, hashes, width, n_probes = min(configs)
    return ProbeHashes(queries.shape[1], tables, hashes, width), n_probes


def _probes_needed(
    sequences: np.ndarray, keys: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Return how many probes each point's query needs to hit one of the point's ``keys``, or inf if none is hit."""
    probe_hashes = mix_pair(np.arange(len(sequences))[:, None], sequences).ravel()
    order = np.argsort(probe_hashes)
    positions, is_probed = find_sorted(
        probe_hashes[order], mix_pair(query_indices[:, None], keys)
    )
    return np.where(is_probed, order[positions] % sequences.shape[1] + 1, np.inf).min(
        axis=1
    )


@cache
def _perturbations(hashes: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as 0/1 columns over the boundaries, nearest first."""
    n_boundaries = 2 * hashes
    expected_costs = [(rank + 1) * (rank + 2) for rank in range(n_boundaries)]
    selected, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(selected) < PROBES_PER_TABLE:
        _, perturbation = heapq.heappop(heap)
        # The i-th nearest and i-th farthest boundaries belong to the same slot, so only one of them can be crossed.
        if not any(n_boundaries - 1 - rank in perturbation for rank in perturbation):
            selected.append(perturbation)
        if (next_rank := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_rank),
                (*perturbation, next_rank),
            ):
                heapq.heappush(
                    heap, (sum(expected_costs[rank] for rank in successor), successor)
                )
    return np.array(
        [
            [rank in perturbation for perturbation in selected]
            for rank in range(n_boundaries)
        ],
        np.float64,
    )
