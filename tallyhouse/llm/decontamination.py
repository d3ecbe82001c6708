"""Detect benchmark contamination in a corpus with a prefix-filtered join of shingle sets.

Each window of a benchmark item is a set of word shingles, and a document can only contain the window
if it contains all of them. With shingles ordered by ascending corpus frequency, the prefix that a
matching document must share is therefore the window's single rarest shingle.

1. Length filter: one scan keeps the spans of each document that are long enough to hold a window and
   whose shingles all pass a fixed-size bitset filter built from the benchmark.
2. Prefix filter: the shingles in these spans are counted and joined to each window's prefix.
3. Positional filter: a pair is kept if the window, aligned on that shingle, fits inside the span.
4. Verification: the words are compared directly, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm._arrays import (
    to_list_array,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm._corpus import Corpus
from tallyhouse.llm._tasks import annotate, map_slices, as_text
from tallyhouse.llm._words import Words, build_byte_class_table
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, materialize, measure, store

SHINGLE_WORDS = 3
MAX_FILTER_BITS = 1 << 28

_WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_FILTER_BITS_PER_WINDOW = 256
# Longer spans are split into overlapping spans to keep joined rows small.
_STARTS_PER_SPAN = 16


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted zero-based positions) and ``items`` (ids as sorted strings).

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. A document word is a hit if it falls inside a window match.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text has
    no words. An item with a null id produces hits but is not listed, and a duplicate item is listed once.
    Each row is evaluated independently, regardless of its id.

    An empty benchmark produces no hits. Text is never truncated, empty input returns an empty result, and
    existing columns with the same names as the output columns are overwritten.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    windows = _build_benchmark_windows(benchmark, window_words)
    scanned = _scan_corpus(corpus, windows, window_words)
    items = measure(windows.frame.select("window", "item"))
    per_window = (
        _find_window_matches(scanned, windows)
        .groupBy("key", "window")
        .agg(F.collect_set("first").alias("firsts"))
    )
    hits_by_doc = lookup(materialize(per_window).frame, items, ["window"]).groupBy(
        "key"
    )
    positions_expr = "flatten(transform(firsts, first -> sequence(first, first + size(split(window, ' ')) - 1)))"
    hits = hits_by_doc.agg(
        F.expr(
            f"sort_array(array_distinct(flatten(collect_set({positions_expr})))) AS hit_words"
        ),
        F.expr("sort_array(collect_set(item)) AS items"),
    )
    results = scanned.select("key", "n_words").join(hits, "key", "left")
    return corpus.with_results(
        results.withColumns(
            {name: F.coalesce(name, F.array()) for name in hits.columns[1:]}
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows in which :func:`mark_contamination` finds no hits."""
    corpus = Corpus.of(docs, id_col, text_col)
    windows = _build_benchmark_windows(benchmark, window_words)
    return corpus.without(
        _find_window_matches(_scan_corpus(corpus, windows, window_words), windows)
        .select("key")
        .distinct()
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> SizedFrame:
    if window_words < 1:
        raise ValueError("a window needs a word")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), as_text("text").alias("text")
    )
    schema = "item string, words array<string>, shingles array<long>"
    extracted = map_slices(items, schema, partial(_extract_windows, window_words))
    windows = extracted.selectExpr(
        "item", "array_join(words, ' ') AS window", "size(words) AS length", "shingles"
    )
    return materialize(windows, lengths=F.collect_set("length"))


def _extract_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    shingle_words = min(SHINGLE_WORDS, window_words)
    for batch in batches:
        words = Words(batch["text"], _WORD_BYTES)
        window_counts = np.maximum(
            words.per_text - window_words + 1, words.per_text > 0
        )
        item_indices = lengths_to_row_indices(window_counts)
        starts = concat_ranges(words.first_of_text, window_counts)
        lengths = np.minimum(words.per_text[item_indices], window_words)
        shingle_counts = np.maximum(lengths - shingle_words + 1, 1)
        shingles = words.ngrams(shingle_words).view(np.int64)[
            concat_ranges(starts, shingle_counts)
        ]
        word_lists = to_list_array(
            words.strings(concat_ranges(starts, lengths)), lengths
        )
        yield [
            batch["item"].take(item_indices),
            word_lists,
            to_list_array(shingles, shingle_counts),
        ]


def _scan_corpus(corpus: Corpus, windows: SizedFrame, window_words: int) -> DataFrame:
    """Return each document's ``n_words`` and the candidate spans (``stretches``) that may contain a window."""
    min_lengths = {
        min(length, SHINGLE_WORDS): length
        for length in sorted(windows.metrics["lengths"], reverse=True)
    }
    shingle_filter = corpus.rows.sparkSession.sparkContext.broadcast(
        _build_shingle_filter(windows)
    )
    schema = "n_words long, stretches array<struct<start: int, words: array<string>, shingles: array<long>>>"
    kernel = partial(
        _find_candidate_spans, shingle_filter, min_lengths or {1: 1}, window_words
    )
    return store(
        annotate(corpus.texts, F.col("text"), schema, kernel).drop("text")
    ).frame


def _build_shingle_filter(windows: SizedFrame) -> np.ndarray:
    """Build a bitset of the benchmark's shingles. Reaching the size limit only raises the false positive rate."""
    n_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * (windows.rows + 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    positions = windows.frame.select(F.explode("shingles")).selectExpr(
        f"int(col & {n_bits - 1}) AS place"
    )
    masks = positions.groupBy(F.expr("place div 64 AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, place % 64)) AS bits")
    )
    mask_table = masks.toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[mask_table["cell"].to_numpy()] = mask_table["bits"].to_numpy()
    return bitset.view(np.uint8)


def _find_candidate_spans(
    known: Broadcast, shortest: Mapping[int, int], window_words: int, texts: pa.Array
) -> list:
    """Return each text's word count and candidate spans.

    ``known`` is the broadcast shingle filter. ``shortest`` maps each shingle size in use to its minimum window length.
    """
    words = Words(texts, _WORD_BYTES)
    bitset = known.value
    spans, text_indices = [], []
    for size, min_length in shortest.items():
        shingles = words.ngrams(size).view(np.int64)
        in_filter = (
            bitset[shingles >> 3 & len(bitset) - 1] >> (shingles & 7).astype(np.uint8)
            & 1
        )
        positions = np.flatnonzero(in_filter.view(bool) & (words.remaining >= size))
        run_starts, counts = find_runs(
            positions - np.arange(len(positions)), words.owners[positions]
        )
        spans_per_run = np.maximum(
            (counts + size - 1 - min_length) // _STARTS_PER_SPAN + 1, 0
        )
        offsets = _STARTS_PER_SPAN * concat_ranges(0, spans_per_run)
        starts = np.repeat(positions[run_starts], spans_per_run) + offsets
        counts = np.minimum(
            np.repeat(counts, spans_per_run) - offsets,
            _STARTS_PER_SPAN + window_words - size,
        )
        text_indices.append(words.owners[starts])
        columns = {
            "start": starts - words.first_of_text[text_indices[-1]],
            "words": to_list_array(
                words.strings(concat_ranges(starts, counts + size - 1)),
                counts + size - 1,
            ),
            "shingles": to_list_array(shingles[concat_ranges(starts, counts)], counts),
        }
        spans.append(pa.record_batch(columns).to_struct_array())
    all_text_indices = np.concatenate(text_indices)
    sorted_spans = pa.concat_arrays(spans).take(
        np.argsort(all_text_indices, kind="stable")
    )
    return [
        words.per_text,
        to_list_array(
            sorted_spans, np.bincount(all_text_indices, minlength=len(texts))
        ),
    ]


def _find_window_matches(scanned: DataFrame, windows: SizedFrame) -> DataFrame:
    """Return the document ``key`` and ``first`` word position of each ``window`` match. May contain duplicates."""
    spans = scanned.select("key", F.inline("stretches"))
    postings = spans.select(
        "key", "start", "words", F.posexplode("shingles").alias("at", "shingle")
    )
    frequencies = materialize(postings.groupBy("shingle").count())

    window_shingles = windows.frame.select(
        "window", "length", F.posexplode("shingles").alias("offset", "shingle")
    )
    frequency_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    with_counts = lookup(window_shingles, frequencies, ["shingle"], "left")
    rarest = with_counts.groupBy("window", "length").agg(
        F.min(frequency_key).alias("prefix")
    )
    prefixes = rarest.filter("prefix.count > 0").select(
        "window", "length", "prefix.shingle", "prefix.offset"
    )

    pairs = lookup(postings, materialize(prefixes), ["shingle"])
    in_bounds = "at >= offset AND at - offset + length <= size(words)"
    matches = pairs.filter(
        f"if({in_bounds}, array_join(slice(words, at - offset + 1, length), ' ') = window, false)"
    )
    return matches.selectExpr("key", "window", "start + at - offset AS first")
