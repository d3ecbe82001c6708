"""Exact substring deduplication using suffix arrays over corpus shards, keeping each passage's first occurrence.

A *window* is a substring of the minimum match length, starting at any byte of any text. Identical windows
must be co-located in one suffix array, so the corpus is sharded by content:

1. Each window is represented by its *anchor* (a minimizer): the half-window starting at the smallest hash.
   Adjacent windows usually share an anchor. Windows whose anchor occurs only once are unique.
2. The remaining windows are sharded by the position of their anchor's first occurrence. This keeps a
   duplicated passage contiguous and in the same shard as its source.
3. Each shard is suffix-sorted (:mod:`suffix_array`). Among adjacent suffixes with a long enough common
   prefix, all but the earliest are duplicates.
4. Heavy hitters (anchors too frequent for one shard) are salted across many shards. Their remaining windows
   repeat these steps with the whole window as the anchor, until no heavy hitters remain.

Hashes are used only for partitioning. Duplicates are identified by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._corpus import Corpus
from tallyhouse.llm._crowds import MIN_CROWD, HeavyHitters, find_heavy_hitters
from tallyhouse.llm._records import PACKED_SCHEMA, Buckets
from tallyhouse.llm._tasks import (
    annotate,
    as_bytes,
    map_groups,
    map_slices,
    unique_column_name,
)
from tallyhouse.llm.suffix_array import common_prefix_lengths, suffix_array
from tallyhouse.operators.materialize import store
from tallyhouse.session import parallelism

SHARD_BYTES = 1 << 20

_HASH_BATCH_SIZE = 1 << 15
_FINGERPRINT_BITS = 48
# All copies of a source segment total about 2 ** _HOME_BITS bytes, so segments with more copies are shorter.
_HOME_BITS = 18
_PLAIN, _PERIODIC, _CROWDED = range(3)


class _Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``owners`` holds each run's source row index."""

    owners: np.ndarray
    fingerprints: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    kinds: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = 1 << 13,
) -> DataFrame:
    """Add ``removed`` (merged duplicate byte spans, as ``start`` and ``end``) and ``kept`` (the remaining bytes).

    A byte of UTF-8 text is removed if it falls in a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller id, or starts earlier in the same document. A span may split a character,
    so ``kept`` is binary. Null text is treated as empty, and null ids sort last. Rows with the same id are
    ordered deterministically, so one copy of a duplicated row keeps its text. ``crowd`` only affects
    partitioning: it is the occurrence count at which an anchor is salted across shards.

    Invalid UTF-8 is compared as raw bytes. Texts are read in full regardless of length, empty input
    produces empty output, and existing columns with the same names as the added ones are replaced.
    """
    marked_df = _mark_repeats(
        Corpus.of(docs, id_col, text_col), min_bytes, crowd, "removed"
    )
    text_and_spans = F.struct(as_bytes(text_col).alias("text"), "removed")
    return annotate(
        marked_df,
        text_and_spans,
        "removed array<struct<start: int, end: int>>, kept binary",
        _remove_spans,
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = 1 << 13,
) -> DataFrame:
    """Remove the spans found by :func:`remove_repeated_passages` from ``text_col``, keeping all rows and columns.

    Characters that are only partly inside a duplicate span are preserved. Null text stays null.
    """
    spans_col = unique_column_name("spans")
    kept_col = unique_column_name("kept")
    marked_df = _mark_repeats(
        Corpus.of(docs, id_col, text_col), min_bytes, crowd, spans_col
    )
    text_and_spans = F.struct(as_bytes(text_col).alias("text"), spans_col)
    deduplicated_df = annotate(
        marked_df,
        text_and_spans,
        f"{kept_col} binary",
        lambda rows: _remove_spans(rows, whole_characters=True)[1:],
    )
    return deduplicated_df.withColumn(
        text_col, F.when(F.col(text_col).isNotNull(), F.col(kept_col).cast("string"))
    ).drop(spans_col, kept_col)


def _mark_repeats(
    corpus: Corpus, min_bytes: int, crowd: int, spans_col: str
) -> DataFrame:
    """Add each document's duplicate spans as ``spans_col``, or null if it has none. Spans may overlap."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    passages_df = corpus.rows.select(
        F.col(corpus.key).alias("key"),
        F.lit(0).alias("origin"),
        as_bytes(corpus.text_col).alias("text"),
    )
    pending_bytes = corpus.text_bytes
    anchor_bytes = max(8, min_bytes // 2)
    duplicate_dfs = []
    while pending_bytes or not duplicate_dfs:
        classified = store(
            _classify_windows(
                passages_df, pending_bytes, min_bytes, anchor_bytes, crowd
            ),
            size=F.sum(F.length("text")),
        )
        duplicate_dfs.append(classified.frame.filter("text IS NULL"))
        passages_df = classified.frame.filter("text IS NOT NULL").selectExpr(
            "key", "start AS origin", "text"
        )
        pending_bytes = classified.metrics["size"]
        anchor_bytes = min_bytes

    spans_df = (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias(spans_col))
    )
    # Avoid a broadcast join: the spans grow with the corpus, but compress so well that Spark underestimates their size.
    return corpus.with_results(spans_df.hint("shuffle_hash"))


def _classify_windows(
    passages_df: DataFrame, size: int, width: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return duplicate spans (null ``text``) and unresolved heavy-hitter spans (with their ``text``)."""
    spark = passages_df.sparkSession
    buckets = Buckets.holding(spark, 2 * size / (width - anchor_bytes + 2))
    num_shards = max(parallelism(spark), math.ceil(size / SHARD_BYTES))
    find_anchors = partial(_find_anchors, width=width, anchor_bytes=anchor_bytes)
    heavy_hitters = spark.sparkContext.broadcast(
        find_heavy_hitters(passages_df, lambda texts: find_anchors(texts)[:2], crowd)
    )
    emit_postings = partial(_emit_postings, find_anchors, max(crowd, MIN_CROWD))

    anchors_df = map_slices(
        passages_df,
        PACKED_SCHEMA,
        lambda batches: buckets.pack_all(emit_postings(heavy_hitters.value, batches)),
    )
    assignments_df = buckets.map(
        anchors_df, PACKED_SCHEMA, partial(_assign_shards, buckets, num_shards)
    )
    route_schema = "key long, origin int, runs array<struct<start: int, windows: int, shard: int, crowded: boolean>>"
    routes_df = buckets.map(assignments_df, route_schema, _merge_adjacent_runs)
    piece_schema = "shard int, key long, start int, crowded boolean, text binary"
    pieces_df = map_slices(
        passages_df.join(routes_df, ["key", "origin"]),
        piece_schema,
        partial(_split_passages, width),
    )
    return map_groups(
        pieces_df,
        ["shard"],
        "key long, start int, end int, text binary",
        partial(_sort_shard, width),
    )


def _find_anchors(texts: pa.Array, width: int, anchor_bytes: int) -> _Anchors:
    data, offsets = arrays.flatten_bytes(texts)
    chunks = arrays.sliding_uint64(data, width)
    blocks = [
        _find_block_anchors(
            chunks,
            offsets,
            block_start,
            min(block_start + _HASH_BATCH_SIZE, len(data)),
            width,
            anchor_bytes,
        )
        for block_start in range(0, max(len(data), 1), _HASH_BATCH_SIZE)
    ]
    return _Anchors(*map(np.concatenate, zip(*blocks)))


def _find_block_anchors(
    chunks: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    block_end: int,
    width: int,
    anchor_bytes: int,
) -> _Anchors:
    """Return the anchors of the windows that start in ``[block_start, block_end)``."""
    num_candidates = width - anchor_bytes + 1
    # Pack the position into the low 32 bits so that the minimum hash also carries its offset.
    min_hashes = (
        chunks[block_start : block_end + num_candidates - 1] * arrays.GOLDEN >> 32 << 32
    )
    min_hashes |= np.arange(block_start, block_start + len(min_hashes), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    text_starts = offsets[slice(*np.searchsorted(offsets, [block_start, block_end]))]
    starts = np.sort(
        np.concatenate([block_start + arrays.find_runs(min_hashes)[0], text_starts])
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], block_end), offsets[row_indices + 1] - width + 1
        )
        - starts
    )
    starts, row_indices, window_counts = (
        column[window_counts > 0] for column in (starts, row_indices, window_counts)
    )
    anchor_offsets = (min_hashes[starts - block_start] & 0xFFFFFFFF).view(np.int64)
    fingerprints = np.zeros(len(anchor_offsets), np.uint64)
    for chunk_offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        fingerprints = arrays.hash64(
            fingerprints ^ chunks[anchor_offsets + chunk_offset]
        )
    fingerprints >>= 64 - _FINGERPRINT_BITS

    # Periodic text repeats the same anchor, so one record per 128 windows is enough.
    group_starts, counts = arrays.find_runs(fingerprints, row_indices, starts >> 7)
    row_indices, window_counts = row_indices[group_starts], np.add.reduceat(
        window_counts, group_starts
    )
    kinds = np.where(counts > 1, _PERIODIC, _PLAIN)
    return _Anchors(
        row_indices,
        fingerprints[group_starts],
        starts[group_starts] - offsets[row_indices],
        window_counts,
        kinds,
    )


def _emit_postings(
    find_anchors: partial,
    crowd: int,
    crowds: HeavyHitters,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Emit one posting per run of windows, salting heavy-hitter anchors by their position in the corpus."""
    for batch in batches:
        row_indices, fingerprints, starts, window_counts, kinds = find_anchors(
            batch["text"]
        )
        keys = batch["key"].to_numpy()[row_indices]
        origins = batch["origin"].to_numpy()[row_indices]
        is_heavy_hitter, counts = crowds.find(fingerprints)
        num_salts = (2.0 ** np.frexp(counts / crowd)[1]).astype(np.uint64)
        fingerprints[is_heavy_hitter] ^= (
            arrays.mix_pair(
                keys[is_heavy_hitter], (origins + starts)[is_heavy_hitter] >> 16
            )
            % num_salts
        )
        kinds[is_heavy_hitter] = _CROWDED
        yield fingerprints, fingerprints, keys, origins, starts, window_counts, kinds


def _assign_shards(
    buckets: Buckets, shards: int, fingerprints: np.ndarray, *fields: np.ndarray
) -> list:
    """Assign runs with a repeated anchor to the shard of its first occurrence, and rebucket them by passage."""
    order = np.argsort(fingerprints)
    counts = arrays.find_runs(fingerprints[order])[1]
    order = order[np.repeat(counts > 1, counts) | (fields[-1][order] != _PLAIN)]
    keys, origins, starts, window_counts, kinds = (field[order] for field in fields)
    group_starts, counts = arrays.find_runs(fingerprints[order])
    first_key = np.minimum.reduceat(keys, group_starts)
    first_doc_offsets = np.where(
        keys == np.repeat(first_key, counts), origins + starts, np.iinfo(np.int64).max
    )
    segment_bits = np.maximum(_HOME_BITS - np.frexp(counts)[1], 0)
    segment_starts = (
        np.minimum.reduceat(first_doc_offsets, group_starts)
        >> segment_bits
        << segment_bits
    )
    shard_ids = np.repeat(arrays.mix_pair(first_key, segment_starts) % shards, counts)
    return buckets.pack(
        arrays.mix_pair(keys, origins),
        keys,
        origins,
        starts,
        window_counts,
        shard_ids,
        kinds == _CROWDED,
    )


def _merge_adjacent_runs(*fields: np.ndarray) -> list:
    """Merge adjacent runs assigned to the same shard and return one row per passage."""
    order = np.lexsort(fields[2::-1])
    keys, origins, starts, window_counts, shard_ids, is_heavy_hitter = (
        field[order] for field in fields
    )
    group_starts = arrays.find_runs(
        keys,
        origins,
        shard_ids,
        is_heavy_hitter,
        starts - arrays.lengths_to_offsets(window_counts)[:-1],
    )[0]
    columns = (
        starts[group_starts],
        np.add.reduceat(window_counts, group_starts),
        shard_ids[group_starts],
        is_heavy_hitter[group_starts] > 0,
    )
    merged_runs = pa.StructArray.from_arrays(
        columns, ["start", "windows", "shard", "crowded"]
    )
    passage_starts, counts = arrays.find_runs(keys[group_starts], origins[group_starts])
    return [
        keys[group_starts[passage_starts]],
        origins[group_starts[passage_starts]],
        arrays.to_list_array(merged_runs, counts),
    ]


def _split_passages(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        row_indices = arrays.lengths_to_row_indices(
            batch["runs"].value_lengths().to_numpy()
        )
        starts, window_counts, shard_ids, is_heavy_hitter = (
            batch["runs"].flatten().flatten()
        )
        texts = arrays.extract_byte_ranges(
            data,
            offsets[row_indices] + starts.to_numpy(),
            window_counts.to_numpy() + (width - 1),
        )
        yield [
            shard_ids,
            batch["key"].take(row_indices),
            pc.add(batch["origin"].take(row_indices), starts),
            is_heavy_hitter,
            texts,
        ]


def _sort_shard(width: int, pieces: pa.Table) -> list:
    # Sort into corpus order so that a window's first occurrence has the smallest offset.
    pieces = pieces.sort_by([("key", "ascending"), ("start", "ascending")])
    data, offsets = arrays.flatten_bytes(pieces["text"])
    is_window_start = np.ones(len(data), bool)
    is_window_start[
        arrays.concat_ranges(offsets[1:] - (width - 1), np.full(len(pieces), width - 1))
    ] = False

    suffixes = suffix_array(data, width)
    suffixes = suffixes[is_window_start[suffixes]]
    first_occurrences = np.minimum.reduceat(
        suffixes, np.flatnonzero(common_prefix_lengths(data, suffixes, width) < width)
    )
    is_duplicate = is_window_start.copy()
    is_duplicate[first_occurrences] = False

    should_emit = is_duplicate | is_window_start & np.repeat(
        pieces["crowded"].to_numpy(), np.diff(offsets)
    )
    starts, window_counts = arrays.find_runs(should_emit, is_duplicate)
    starts, lengths = starts[should_emit[starts]], window_counts[
        should_emit[starts]
    ] + (width - 1)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_offsets = (
        pieces["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    is_unresolved = ~is_duplicate[starts]
    texts = pc.if_else(
        is_unresolved,
        arrays.extract_byte_ranges(data, starts, lengths * is_unresolved),
        None,
    )
    return [
        pieces["key"].to_numpy()[row_indices],
        doc_offsets,
        doc_offsets + lengths,
        texts,
    ]


def _remove_spans(rows: pa.StructArray, whole_characters: bool = False) -> list:
    """Merge adjacent or overlapping spans in each text and remove the bytes they cover."""
    texts, spans = rows.flatten()
    data, offsets = arrays.flatten_bytes(texts)
    row_indices = arrays.lengths_to_row_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(offsets[row_indices] + column.to_numpy())
        for column in spans.flatten().flatten()
    )
    group_starts, counts = arrays.find_runs(
        row_indices, np.cumsum(starts > np.roll(ends, 1))
    )
    row_indices, starts, ends = (
        row_indices[group_starts],
        starts[group_starts],
        ends[group_starts + counts - 1],
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    remaining_bytes = data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    spans_per_text = np.bincount(row_indices, minlength=len(rows))
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        arrays.lengths_to_offsets(spans_per_text)
    ]
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return [
        arrays.to_list_array(merged_spans, spans_per_text),
        arrays.to_binary_array(remaining_bytes, offsets - cumulative_removed),
    ]
