"""Apply SentencePiece normalisation rules, such as NFKC, using a deterministic byte-level transducer.

A model stores the rules as a double-array trie (Aoe, 1989), followed by the replacement strings emitted by its
final states. Matching is vectorised across all character positions in a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm._arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Bit fields of a 32-bit unit in the serialised trie.
_LABEL = 0x800000FF
_IS_FINAL = 0x100
_IS_FAR = 0x200
_OUTPUT = 0x7FFFFFFF
_JUMP_SHIFT, _FAR_SHIFT = 10, 8


class CharacterMap:
    """A text normaliser compiled from a model's serialised character map."""

    def __init__(self, charmap_bytes: bytes):
        trie_size = int.from_bytes(charmap_bytes[:4], "little")
        units = np.frombuffer(charmap_bytes, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & _LABEL
        self._is_final = units & _IS_FINAL > 0
        self._outputs = units & _OUTPUT
        self._targets = np.arange(len(units)) ^ (
            units >> _JUMP_SHIFT << np.where(units & _IS_FAR, _FAR_SHIFT, 0)
        )
        self._replacements = np.frombuffer(
            charmap_bytes, np.uint8, offset=4 + trie_size
        )
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise each text from left to right, always applying the longest matching rule."""
        data, offsets = flatten_bytes(texts)
        starts, ends, outputs = self._longest_matches(data, offsets)
        is_selected = _select_leftmost_matches(starts, ends)
        starts = starts[is_selected]
        ends = ends[is_selected]
        outputs = outputs[is_selected]
        lengths = (
            self._replacement_ends[np.searchsorted(self._replacement_ends, outputs)]
            - outputs
        )

        gap_starts = np.append(0, ends)
        insert_indices = np.arange(len(starts)) + 1
        segment_starts = np.insert(gap_starts, insert_indices, len(data) + outputs)
        segment_lengths = np.insert(
            np.append(starts, len(data)) - gap_starts, insert_indices, lengths
        )
        normalized = np.concatenate([data, self._replacements])[
            concat_ranges(segment_starts, segment_lengths)
        ]
        offset_shifts = lengths_to_offsets(lengths - (ends - starts))[
            np.searchsorted(starts, offsets)
        ]
        return to_binary_array(normalized, offsets + offset_shifts).cast(texts.type)

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement offset of the longest match at each matching position."""
        ends, outputs = np.zeros((2, len(data)), np.int64)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        states = np.full(len(starts), self._targets[0])
        depth = 0
        while len(starts):
            labels, depth = data[starts + depth], depth + 1
            arcs = states ^ labels
            has_arc = self._labels[arcs] == labels
            starts = starts[has_arc]
            states = self._targets[arcs[has_arc]]
            is_final = self._is_final[arcs[has_arc]]
            match_starts = starts[is_final]
            ends[match_starts], outputs[match_starts] = (
                match_starts + depth,
                self._outputs[states[is_final]],
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping matches. Only overlaps are resolved sequentially."""
    is_selected = starts >= np.maximum.accumulate(np.append(0, ends))[:-1]
    last_selected_end = ends.copy()
    for i in np.flatnonzero(~is_selected).tolist():
        is_selected[i] = starts[i] >= last_selected_end[i - 1]
        if not is_selected[i]:
            last_selected_end[i] = last_selected_end[i - 1]
    return is_selected
