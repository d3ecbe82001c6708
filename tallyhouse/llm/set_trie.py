"""A trie of ordered sets for threshold-based Jaccard similarity search.

Each set is a bitmask whose highest bit is the first element in the global order. An edge stores all the
elements common to the sets in its subtree, so its overlap with a probe set is computed once for all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

# After this many searches with no match, assume the sets overlap but fall below the threshold (e.g. templated text).
_PATIENCE = 8
_MIN_PROBES_AT_ONCE = 32


@dataclass(eq=False, slots=True)
class _Node:
    parent: _Node | None
    edge: int
    later_elements: int
    smallest_size: int
    longest_remainder: int
    members: set[int] = field(default_factory=set)
    children: set[_Node] = field(default_factory=set)


class SetTrie:
    """A trie of sets identified by index. Elements unique to a set may count toward its size but be left out of its mask."""

    def __init__(self, masks: Sequence[int], sizes: Sequence[int]):
        self._masks, self._sizes = masks, sizes
        self._ends: dict[int, _Node] = {}
        self._top = _Node(None, 0, 0, 0, 0)
        stack = [
            (self._top, sorted((mask, set_id) for set_id, mask in enumerate(masks)))
        ]
        while stack:
            parent, entries = stack.pop()
            suffix_mask = (1 << (entries[0][0] ^ entries[-1][0]).bit_length()) - 1
            suffixes = [(mask & suffix_mask, set_id) for mask, set_id in entries]
            min_size = min(sizes[set_id] for _, set_id in entries)
            max_suffix_size = max(mask.bit_count() for mask, _ in suffixes)
            node = _Node(
                parent,
                entries[0][0] & ~suffix_mask,
                suffix_mask,
                min_size,
                max_suffix_size,
            )
            parent.children.add(node)
            for next_element, group in groupby(
                suffixes, lambda entry: entry[0].bit_length()
            ):
                if next_element:
                    stack.append((node, list(group)))
                else:
                    node.members.update(set_id for _, set_id in group)
                    self._ends.update(dict.fromkeys(node.members, node))

    def similar(self, probe: int, threshold: Fraction) -> list[int]:
        """Return the ids of remaining sets whose Jaccard similarity with set ``probe`` is at least ``threshold``."""
        mask = self._masks[probe]
        size = self._sizes[probe]
        sizes = self._sizes
        # overlap / (a + b - overlap) >= threshold, rearranged for integer arithmetic.
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator
        matches, stack = [], [(self._top, 0)]
        while stack:
            parent, parent_overlap = stack.pop()
            for node in parent.children:
                overlap = parent_overlap + (mask & node.edge).bit_count()
                max_overlap = overlap + min(
                    (mask & node.later_elements).bit_count(), node.longest_remainder
                )
                if overlap_weight * max_overlap >= size_weight * (
                    size + node.smallest_size
                ):
                    max_size = overlap_weight * overlap // size_weight - size
                    matches += [
                        member for member in node.members if sizes[member] <= max_size
                    ]
                    stack.append((node, overlap))
        return matches

    def similar_to_each(
        self, masks: Sequence[int], sizes: Sequence[int], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Run a vectorised :meth:`similar` search for a batch of external probe sets in one traversal.

        Yields the id of each matching set in the trie with the indices of the probes similar to it. Each node
        receives arrays of the probes not pruned at its parent and their accumulated overlaps.
        """
        n_words = max(map(int.bit_length, [*masks, *self._masks])) // 64 + 1

        def to_words(mask: int) -> np.ndarray:
            return np.frombuffer(mask.to_bytes(8 * n_words, "little"), "<u8")

        probe_words = np.column_stack(list(map(to_words, masks)))
        weighted_sizes = threshold.numerator * np.array(sizes)
        lower_popcounts = np.cumsum(
            np.bitwise_count(probe_words), axis=0, dtype=np.int32
        ) - np.bitwise_count(probe_words)
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator
        stack = [(self._top, np.arange(len(masks)), 0)]
        while stack:
            parent, probes, parent_overlap = stack.pop()
            size_terms = weighted_sizes[probes]
            columns = probes if len(probes) < len(masks) else slice(None)
            for node in parent.children:
                word_indices = np.flatnonzero(edge := to_words(node.edge))
                word_overlaps = np.bitwise_count(
                    probe_words[word_indices][:, columns] & edge[word_indices, None]
                )
                overlap = parent_overlap + word_overlaps.sum(axis=0, dtype=np.int64)
                for member in node.members:
                    if len(
                        matches := probes[
                            overlap_weight * overlap
                            >= size_terms + size_weight * self._sizes[member]
                        ]
                    ):
                        yield member, matches
                if node.children:
                    word, bit = divmod(node.later_elements.bit_length(), 64)
                    suffix_sizes = lower_popcounts[word, columns] + np.bitwise_count(
                        probe_words[word, columns] & (1 << bit) - 1
                    )
                    max_overlap = overlap + np.minimum(
                        suffix_sizes, node.longest_remainder
                    )
                    if (
                        is_candidate := overlap_weight * max_overlap
                        >= size_terms + size_weight * node.smallest_size
                    ).any():
                        stack.append(
                            (node, probes[is_candidate], overlap[is_candidate])
                        )

    def remove(self, set_id: int) -> None:
        """Remove a set and prune any branches left empty."""
        node = self._ends.pop(set_id)
        node.members.remove(set_id)
        while node.parent and not node.members and not node.children:
            node.parent.children.remove(node)
            node = node.parent


@dataclass(frozen=True)
class Tile:
    """A block of sets and their ``labels``. If there are two ``sides``, only cross-side pairs need to be compared."""

    masks: Sequence[int]
    sizes: Sequence[int]
    labels: Sequence[int]
    sides: Sequence[bool]


def all_links(tile: Tile, threshold: Fraction) -> Iterator[tuple[int, int, float]]:
    """Yield (smaller label, larger label, Jaccard similarity) for every pair that meets ``threshold``."""
    masks = tile.masks
    sizes = tile.sizes
    labels = tile.labels
    trie = SetTrie(masks, sizes)
    for probe, label in enumerate(labels):
        trie.remove(probe)
        for other in trie.similar(probe, threshold):
            overlap = (masks[probe] & masks[other]).bit_count()
            yield *sorted([label, labels[other]]), overlap / (
                sizes[probe] + sizes[other] - overlap
            )


def spanning_links(tile: Tile, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield label pairs that span the connected components of the similarity graph.

    Sets with the same label are already connected. A set is removed from the trie as soon as it is visited,
    so a cluster of near-duplicates costs about one search. After repeated searches with no match, the
    remaining searches are batched into a single traversal.
    """
    unvisited = defaultdict(list)
    for set_id, label in enumerate(tile.labels):
        unvisited[label].append(set_id)
    trie = SetTrie(tile.masks, tile.sizes)
    miss_count = 0

    def visit(label: int) -> list[int]:
        for set_id in unvisited[label]:
            trie.remove(set_id)
        return unvisited.pop(label)

    for root_label in sorted(unvisited):
        probes = visit(root_label) if root_label in unvisited else []
        while probes and unvisited:
            if miss_count >= _PATIENCE and len(unvisited) >= _MIN_PROBES_AT_ONCE:
                remaining = [
                    *probes,
                    *(set_id for group in unvisited.values() for set_id in group),
                ]
                yield from _find_links_single_pass(tile, remaining, threshold)
                return
            matched_labels = {
                tile.labels[set_id] for set_id in trie.similar(probes.pop(), threshold)
            }
            miss_count += not matched_labels
            for label in matched_labels:
                probes += visit(label)
                yield root_label, label


def _find_links_single_pass(
    tile: Tile, set_ids: list[int], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    members = [set_id for set_id in set_ids if not tile.sides[set_id]]
    probes = (
        [set_id for set_id in set_ids if tile.sides[set_id]]
        if any(tile.sides)
        else members
    )
    if not members or not probes:
        return

    def get_masks_and_sizes(ids: list[int]) -> tuple[list[int], list[int]]:
        return [tile.masks[set_id] for set_id in ids], [
            tile.sizes[set_id] for set_id in ids
        ]

    matches = SetTrie(*get_masks_and_sizes(members)).similar_to_each(
        *get_masks_and_sizes(probes), threshold
    )
    components = np.array(tile.labels)
    probes = np.array(probes)
    for member, probe_indices in matches:
        component = components[members[member]].item()
        for other_component in set(components[probes[probe_indices]].tolist()) - {
            component
        }:
            components[components == other_component] = component
            yield component, other_component
