"""Weighted finite-state transducer from characters to piece ids, with a batched shortest-path search.

The transducer is the composition of two machines over the tropical semiring:

- The *lexicon* is a trie that matches each piece and emits its id, with the negated score as the cost.
  A character that is not a piece takes a high-cost byte-fallback arc that emits the ids of its UTF-8 bytes.
- For a BPE model, the *merge filter* tracks the previous piece and assigns infinite weight to any piece
  that cannot follow it under BPE. Only the BPE segmentation keeps a finite weight (Berglund,
  Martens and van der Merwe, 2024), which scores alone cannot achieve.

Composition is lazy: only the arcs reachable from the input are built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm._arrays import (
    GOLDEN,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)

_NO_ARC = -1
_NO_PIECE = -1
_NO_MERGE = np.iinfo(np.int32).max
_FALLBACK_PENALTY = 10
# Few words are longer than this, so positions beyond it are relaxed in a scalar loop.
_VECTORISED_DEPTH = 64


class _ArcTable:
    """Linear-probing hash table that maps (state, label) to an integer, with vectorised lookups."""

    def __init__(self, arcs: Mapping[tuple[int, int], int]):
        self._bits = (4 * len(arcs) + 4).bit_length()
        self._keys = np.full(1 << self._bits, _NO_ARC, np.int64)
        self._values = np.full(1 << self._bits, _NO_ARC, np.int32)
        keys, slots = self._hash(*np.array(list(arcs), np.int64).reshape(-1, 2).T)
        values = np.array(list(arcs.values()))
        while len(keys):
            is_free = self._keys[slots] == _NO_ARC
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = slots[~inserted] - 1

    def follow(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(states, labels)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != _NO_ARC))
        while len(collisions):
            slots[collisions] -= 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != _NO_ARC)
            ]
        return self._values[slots]

    def _hash(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << 24 | labels
        return keys, (keys.view(np.uint64) * GOLDEN >> 64 - self._bits).view(np.int64)


class _MergeFilter:
    """Checks whether two pieces can be adjacent in a BPE segmentation by replaying the merges that form them."""

    def __init__(self, ids: Mapping[str, int], costs: np.ndarray):
        ranks = np.unique(costs, return_inverse=True)[1].tolist()
        self._ranks = {text: ranks[piece] for text, piece in ids.items()}
        self._texts = {piece: text for text, piece in ids.items()}
        splits = (
            (text[:pos], text[pos:]) for text in ids for pos in range(1, len(text))
        )
        self._merges = _ArcTable(
            {
                (ids[a], ids[b]): self._ranks[a + b]
                for a, b in splits
                if a in ids and b in ids
            }
        )
        self._first_step = np.zeros(len(costs), np.int64)
        self.reachable, steps = {}, []
        for text, piece in ids.items():
            self._first_step[piece] = len(steps)
            steps += [
                (rank, ids[symbols[0]], ids[symbols[-1]])
                for symbols, rank in self._replay(text)
            ]
            if steps[-1][1] == piece:
                self.reachable[text] = piece
        self._next_rank, self._left_end, self._right_end = np.array(
            steps, np.int32
        ).T.copy()

    def forbids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of pairs where BPE would merge across the boundary before merging within the pieces."""
        pairs = np.flatnonzero((left != _NO_PIECE) & (right != _NO_PIECE))
        left = self._first_step[left[pairs]]
        right = self._first_step[right[pairs]]
        forbidden = [pairs[:0]]
        while len(pairs):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_rank = self._merges.follow(
                self._right_end[left], self._left_end[right]
            )
            crosses_boundary = (
                (boundary_rank != _NO_ARC)
                & (boundary_rank < left_rank)
                & (boundary_rank <= right_rank)
            )
            forbidden.append(pairs[crosses_boundary])
            active = np.flatnonzero(
                ~crosses_boundary & (np.minimum(left_rank, right_rank) != _NO_MERGE)
            )
            left_first = left_rank <= right_rank
            pairs = pairs[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return np.concatenate(forbidden)

    def allows(self, left: int, right: int) -> bool:
        """Return whether two pieces can be adjacent. Scalar complement of :meth:`forbids`."""
        if _NO_PIECE in (left, right):
            return True
        pair = [self._texts[left], self._texts[right]]
        return list(self._replay("".join(pair)))[-1][0] == pair

    def _replay(self, text: str) -> Iterator[tuple[list[str], int]]:
        """Yield the symbols of ``text`` and the merge rank before each merge, then the final symbols."""
        symbols, rank = list(text), None
        while rank != _NO_MERGE:
            merges = (
                (self._ranks.get(a + b, _NO_MERGE), pos)
                for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
            )
            rank, pos = min(merges, default=(_NO_MERGE, 0))
            yield symbols, rank
            symbols = [
                *symbols[:pos],
                "".join(symbols[pos : pos + 2]),
                *symbols[pos + 2 :],
            ]


class PieceTransducer:
    """Transducer compiled from a piece-to-id mapping ``ids``, ``scores`` indexed by id, and the 256 byte ids."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        is_bpe: bool,
    ):
        self._byte_ids = byte_ids
        self._costs = np.append(-scores, _FALLBACK_PENALTY - scores.min())
        self._filter = _MergeFilter(ids, self._costs) if is_bpe else None
        arcs, outputs = {}, {}
        for text, piece in (self._filter.reachable if is_bpe else ids).items():
            state = 0
            for character in text:
                state = arcs.setdefault((state, ord(character)), len(arcs) + 1)
            outputs[state] = piece
        self._lexicon = _ArcTable(arcs)
        self._outputs = np.full(len(arcs) + 2, _NO_PIECE, np.int32)
        self._outputs[list(outputs)] = list(outputs.values())

    def shortest_paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids on each non-empty word's shortest path, and their offsets. Ties favour longer last pieces."""
        data, _ = flatten_bytes(words)
        lengths = pc.utf8_length(words).to_numpy()
        word_offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        depths = concat_ranges(1, lengths)
        pieces, spans = self._relax(
            depths, *self._compose(code_points, np.repeat(word_offsets[1:], lengths))
        )

        on_path = np.zeros(len(code_points), bool)
        positions = word_offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = (positions - spans[positions])[
                spans[positions] < depths[positions]
            ]
        path = np.flatnonzero(on_path)

        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        counts = np.where(
            pieces[path] == _NO_PIECE, byte_offsets[path + 1] - byte_offsets[path], 1
        )
        ids = pieces[path][lengths_to_row_indices(counts)]
        ids = np.where(
            ids == _NO_PIECE,
            self._byte_ids[data[concat_ranges(byte_offsets[path], counts)]],
            ids,
        )
        return (
            ids.astype(np.int32),
            lengths_to_offsets(counts)[np.searchsorted(path, word_offsets)],
        )

    def _compose(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return the end position, length and piece id of every lattice arc, shortest arcs first."""
        positions = np.arange(len(code_points))
        states = self._lexicon.follow(np.zeros_like(positions), code_points)
        arcs = [(positions, np.ones(len(positions), np.int16), self._outputs[states])]
        while len(
            active := np.flatnonzero(
                (states != _NO_ARC) & (positions + 1 < word_ends[positions])
            )
        ):
            positions = positions[active] + 1
            states = self._lexicon.follow(states[active], code_points[positions])
            pieces = self._outputs[states]
            matched = np.flatnonzero(pieces != _NO_PIECE)
            arcs.append(
                (
                    positions[matched],
                    np.full(len(matched), len(arcs) + 1, np.int16),
                    pieces[matched],
                )
            )
        return map(np.concatenate, zip(*arcs))

    def _relax(
        self, depths: np.ndarray, *arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id and length of the last arc on the shortest path ending at each character.

        Each prefix has a unique BPE segmentation, so the filter needs only one state per character.
        """
        levels = np.minimum(depths[arcs[0]], _VECTORISED_DEPTH + 1).astype(np.uint8)
        order = np.argsort(levels, kind="stable")
        n_vectorised = np.count_nonzero(levels <= _VECTORISED_DEPTH)
        order[n_vectorised:] = order[n_vectorised:][
            np.argsort(arcs[0][order[n_vectorised:]], kind="stable")
        ]
        ends, spans, pieces = (column[order] for column in arcs)
        # Every word starts from the sentinel state at index -1.
        sources = np.where(spans < depths[ends], ends - spans, -1)
        costs = np.append(np.full(len(depths), np.inf), 0)
        last_piece = np.full(len(costs), _NO_PIECE, np.int32)
        last_span = np.zeros(len(costs), np.int16)

        for start, count in zip(*find_runs(levels[order[:n_vectorised]])):
            source, end, span, piece = (
                column[start : start + count]
                for column in (sources, ends, spans, pieces)
            )
            candidate_costs = costs[source] + self._costs[piece]
            if self._filter:
                candidate_costs[self._filter.forbids(last_piece[source], piece)] = (
                    math.inf
                )
            np.minimum.at(costs, end, candidate_costs)
            best = np.flatnonzero(candidate_costs == costs[end])
            last_piece[end[best]], last_span[end[best]] = piece[best], span[best]

        allows = (
            cache(self._filter.allows) if self._filter else lambda left, right: True
        )
        piece_costs, path_costs, best_piece, best_span = map(
            memoryview, (self._costs, costs, last_piece, last_span)
        )
        for source, end, span, piece in zip(
            *(memoryview(c[n_vectorised:]) for c in (sources, ends, spans, pieces))
        ):
            candidate_cost = path_costs[source] + piece_costs[piece]
            if candidate_cost <= path_costs[end] and allows(best_piece[source], piece):
                path_costs[end], best_piece[end], best_span[end] = (
                    candidate_cost,
                    piece,
                    span,
                )
        return last_piece, last_span
