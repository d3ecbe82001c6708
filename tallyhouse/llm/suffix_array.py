"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm._arrays import sliding_uint64, concat_ranges, find_runs

_COMPARE_BATCH_SIZE = 1 << 19


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of byte array ``data``, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the remaining
    L-type suffixes is induced from their successors in one pass over the first-byte buckets. The data is
    treated as zero-padded at the end.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    run_starts, run_lengths = find_runs(data)
    is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    s_suffixes = _radix_sort_suffixes(
        data, np.flatnonzero(np.repeat(is_s_type, run_lengths)), depth
    )
    bucket_bounds = np.searchsorted(data[s_suffixes], np.arange(257))
    run_length_by_end = np.zeros(len(data), np.int32)
    run_length_by_end[run_starts + run_lengths - 1] = run_lengths

    buckets = []
    queues = defaultdict(list, {int(data[-1]): [np.array([len(data) - 1])]})
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        # The queue holds the last positions of L-type runs. Second-to-last positions follow in the same order, etc.
        run_ends = np.concatenate([s_suffixes[:0], *queues.pop(byte, [])])
        lengths = run_length_by_end[run_ends]
        offsets_from_end = concat_ranges(0, lengths)
        induced = (np.repeat(run_ends, lengths) - offsets_from_end)[
            np.argsort(offsets_from_end, kind="stable")
        ]
        buckets.append(
            np.concatenate(
                [induced, s_suffixes[bucket_bounds[byte] : bucket_bounds[byte + 1]]]
            )
        )
        predecessors = buckets[-1] - 1
        predecessors = predecessors[(data[predecessors] > byte) & (predecessors >= 0)]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        starts, counts = find_runs(data[predecessors])
        for larger_byte, start, count in zip(
            data[predecessors[starts]].tolist(), starts.tolist(), counts.tolist()
        ):
            queues[larger_byte].append(predecessors[start : start + count])
    return np.concatenate(buckets)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous one, capped at ``depth`` bytes."""
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth + 1, np.uint8)]), depth + 1
    )
    lcp = np.zeros(len(suffixes), np.int32)
    batch_size = max(1, _COMPARE_BATCH_SIZE // depth)
    for batch_start in range(0, len(suffixes) - 1, batch_size):
        starts = suffixes[batch_start : batch_start + batch_size + 1]
        batch = prefixes[starts]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        max_lengths = len(data) - np.maximum(starts[1:], starts[:-1])
        lcp[batch_start + 1 : batch_start + len(starts)] = np.minimum(
            mismatches.argmax(axis=1), max_lengths
        )
    return lcp


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort ``suffixes`` eight bytes at a time, skipping groups that are already sorted."""
    digits = sliding_uint64(data, depth, ">").astype(np.uint64)
    is_group_start = np.zeros(len(suffixes), bool)
    for offset in range(0, depth, 8):
        digit = digits[offset:][suffixes]
        descents = np.flatnonzero((digit[1:] < digit[:-1]) & ~is_group_start[1:])
        if len(descents):
            group_ids = np.cumsum(is_group_start)
            is_unsorted = np.zeros(group_ids[-1] + 1, bool)
            is_unsorted[group_ids[descents]] = True
            positions = np.flatnonzero(is_unsorted[group_ids])
            digit_order = positions[np.argsort(digit[positions])]
            order = digit_order[
                np.sort(group_ids[digit_order] << 32 | np.arange(len(positions)))
                & 0xFFFFFFFF
            ]
            suffixes[positions], digit[positions] = suffixes[order], digit[order]
        is_group_start[1:] |= digit[1:] != digit[:-1]
    return suffixes
