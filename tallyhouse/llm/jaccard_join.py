"""Near-duplicate detection using an exact Jaccard self-join of word shingle sets, backed by prefix trees.

1. Count shingles across the corpus and order them by ascending frequency. Shingles that occur in exactly
   the same documents are merged into one weighted token. Those unique to a document only add to its set size.
2. Apply prefix filtering: two similar sets must share a token in their prefixes. Each prefix token assigns
   its sets to one *candidate group* (the ``home`` column), identified by the first of those sets, so a
   cluster of near duplicates is shuffled roughly once.
3. Index the sets of each candidate group in a prefix tree and probe it with the same sets (:mod:`set_trie`).
4. If a candidate group is too large for one task, first find links within overlapping blocks, then search
   only the block pairs that can still connect components. Large groups with mostly the same sets are merged
   so that their pairs are compared once. No link is lost, and no component is expanded into all of its pairs.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._corpus import Corpus
from tallyhouse.llm._crowds import find_heavy_hitters
from tallyhouse.llm._records import PACKED_SCHEMA, RECORDS_PER_BUCKET, Buckets
from tallyhouse.llm._tasks import annotate, map_slices, map_small_groups
from tallyhouse.llm._words import PIECE_BYTES, Words, build_byte_class_table
from tallyhouse.llm.set_trie import Tile, all_links, spanning_links
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize, store

_NOT_BLANK = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_BYTES_PER_WORD = 6

# A token packs a frequency level above a 57-bit hash, so sorting tokens puts the rarest first.
_LEVEL_SHIFT = 57
_TOP_LEVEL = 63
_SIZE_TOKEN = 0

# Each set counts as at least this many shingles, which bounds the number of sets per block.
_MIN_SET_COST = 256


@dataclass(frozen=True)
class Settings:
    """Join settings. Documents match at a similarity of at least ``threshold`` on ``shingle_words``-word shingles.

    The other two only affect partitioning: a block holds about ``block_shingles`` shingles, and a shingle
    found in ``crowd`` documents is a heavy hitter, whose records are not shuffled to a single task.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    block_shingles: int = 1 << 18
    crowd: int = 1 << 15

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def blocks(self, among: str = "true") -> Column:
        """Return an aggregate for the number of blocks needed by the sets matching the predicate ``among``."""
        return F.expr(
            f"int(ceil(sum(if({among}, greatest(size, {_MIN_SET_COST}), 0)) / {self.block_shingles}))"
        )


def find_near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in each connected component of similar documents.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle
    size yields one shingle. A null or blank text yields none and matches nothing. Each row is a separate
    document, even if its id is duplicated; ``component_id`` is null only if every id in the group is null.
    See :class:`Settings` for the available ``settings``.

    The threshold is inclusive and texts are never truncated. Empty input gives empty output, and existing
    columns with the same names as the output columns are overwritten.
    """
    config = Settings(**settings)
    corpus = Corpus.of(docs, id_col, text_col)
    groups = _group_keys(corpus, config).selectExpr(
        "key", "size AS n_shingles", "label AS component_id"
    )
    return corpus.with_results(corpus.keys_to_ids(groups, "component_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per :func:`find_near_duplicate_groups` group."""
    config = Settings(**settings)
    corpus = Corpus.of(docs, id_col, text_col)
    return corpus.without(_group_keys(corpus, config).filter("key <> label"))


def find_similar_pairs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float
) -> DataFrame:
    """Return the pairs behind :func:`find_near_duplicate_groups` as ``first_id``, ``second_id`` and ``similarity``.

    Documents with identical sets are represented by the first one, and the rest are paired only with it.
    The output can still be quadratic in the number of distinct near duplicates; prefer groups where they suffice.
    """
    config = Settings(**settings)
    corpus = Corpus.of(docs, id_col, text_col)
    sets = store(_build_ordered_sets(corpus, config)).frame
    with_shared_counts = annotate(
        sets.filter("length(tokens) > 0"),
        F.col("weights"),
        "shared long",
        _count_shared_shingles,
    )
    fingerprint = F.expr("if(shared = size, sha2(tokens, 256), string(key)) AS content")
    fingerprinted = checkpoint(
        with_shared_counts.select("key", "size", "prefix", fingerprint)
    )
    labelled = lookup(
        fingerprinted,
        materialize(fingerprinted.groupBy("content").agg(F.min("key").alias("label"))),
        ["content"],
    )
    prefixes = labelled.filter("key = label").select(
        "key", "size", "label", F.explode("prefix").alias("token")
    )
    tiles = _build_remaining_tiles(
        checkpoint(_assign_candidate_groups(prefixes)), config
    )
    schema = "first_id long, second_id long, similarity double"
    links = _search(
        tiles, sets, schema, partial(all_links, threshold=config.fraction)
    ).distinct()
    pairs = links.union(
        labelled.filter("key <> label").selectExpr("label", "key", "1D")
    )
    return corpus.keys_to_ids(corpus.keys_to_ids(pairs, "first_id"), "second_id")


def _group_keys(corpus: Corpus, config: Settings) -> DataFrame:
    """Return each ``key`` with its set ``size`` and, as ``label``, the smallest key in its component."""
    sets = store(_build_ordered_sets(corpus, config)).frame
    prefixes = sets.select("key", "size", F.explode("prefix").alias("token"))

    members = checkpoint(
        _assign_candidate_groups(prefixes.withColumn("label", F.col("key")))
    )
    large_groups = materialize(
        members.groupBy("home")
        .agg(config.blocks().alias("blocks"))
        .filter("blocks > 1")
    )
    members = lookup(members, large_groups, ["home"], "left")
    label_mapping = _merge_components(_build_overlapping_tiles(members), sets, config)
    components = _relabel(
        sets.select("key", "size", F.col("key").alias("label")), label_mapping
    )
    if not large_groups.rows:
        return components

    pending = _relabel(
        members.filter("blocks > 1").select("key", "label").distinct(), label_mapping
    )
    members = checkpoint(
        _assign_candidate_groups(checkpoint(prefixes.join(pending, "key")))
    )
    return _relabel(
        components,
        _merge_components(
            _build_remaining_tiles(_merge_candidate_groups(members, config), config),
            sets,
            config,
        ),
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every distinct shingle in each text."""
    if len(texts) == 1 and texts.nbytes > PIECE_BYTES:
        hashes = np.concatenate(
            [
                _whole_shingles(*chunk, size)
                for chunk in Words.in_pieces(texts, _NOT_BLANK, size)
            ]
        )
        hashes.sort()
        hashes = hashes[np.append(hashes[:-1] != hashes[1:], True)[: len(hashes)]]
        return np.broadcast_to(0, len(hashes)), hashes
    words = Words(texts, _NOT_BLANK)
    counts = np.maximum(words.per_text - size + 1, words.per_text > 0)
    doc_indices = arrays.lengths_to_row_indices(counts)
    hashes = words.ngrams(size)[arrays.concat_ranges(words.first_of_text, counts)]
    dedup_keys = hashes + doc_indices.view(np.uint64)
    order = np.argsort(dedup_keys)
    distinct = np.sort(order[arrays.find_runs(dedup_keys[order])[0]])
    return doc_indices[distinct], hashes[distinct]


def _whole_shingles(words: Words, own: slice, size: int) -> np.ndarray:
    return words.ngrams(size)[: max(len(words.starts) - size + 1, 1)][own]


def _build_ordered_sets(corpus: Corpus, config: Settings) -> DataFrame:
    spark = corpus.rows.sparkSession
    buckets = Buckets.holding(spark, corpus.text_bytes / _BYTES_PER_WORD)
    extract_shingles = partial(shingle_sets, size=config.shingle_words)
    heavy_hitters = spark.sparkContext.broadcast(
        find_heavy_hitters(corpus.texts, extract_shingles, config.crowd)
    )
    postings = map_slices(
        corpus.texts,
        PACKED_SCHEMA,
        partial(_emit_shingle_records, config.shingle_words, heavy_hitters, buckets),
    )
    tokens = buckets.map(postings, PACKED_SCHEMA, partial(_count_shingles, buckets))
    schema = "key long, size long, tokens binary, weights binary, prefix array<long>"
    return buckets.map(tokens, schema, partial(_assemble_token_sets, config.fraction))


def _emit_shingle_records(
    size: int, crowded: Broadcast, buckets: Buckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield packed (key, value, weight) records.

    A zero weight marks the value as a shingle still to be counted. Otherwise it is a finalized token: either
    the size token, whose total weight is the set size plus one, or a heavy-hitter shingle, which sorts last
    and is partitioned by document to avoid skew.
    """
    token_records = []

    def iter_chunks() -> Iterator[tuple]:
        for batch in batches:
            doc_indices, shingles = shingle_sets(batch["text"], size)
            for start in range(0, max(len(shingles), 1), RECORDS_PER_BUCKET):
                chunk = slice(start, start + RECORDS_PER_BUCKET)
                yield batch["key"].to_numpy(), doc_indices[chunk], shingles[
                    chunk
                ], start == 0

    def iter_postings() -> Iterator[Sequence[np.ndarray]]:
        for keys, doc_indices, shingles, is_first in iter_chunks():
            is_heavy_hitter = crowded.value.find(shingles)[0]
            doc_keys = np.concatenate([keys, keys[doc_indices[is_heavy_hitter]]])
            tokens = np.concatenate(
                [
                    np.full(len(keys), _SIZE_TOKEN),
                    _encode_token(_TOP_LEVEL, shingles[is_heavy_hitter]),
                ]
            )
            weights = np.ones(len(doc_keys), np.int64)
            weights[: len(keys)] = is_first + np.bincount(
                doc_indices, minlength=len(keys)
            )
            token_records.append(
                buckets.pack(arrays.hash64(doc_keys), doc_keys, tokens, weights)
            )
            shingles = shingles[~is_heavy_hitter]
            yield shingles, keys[doc_indices[~is_heavy_hitter]], shingles.view(
                np.int64
            ), np.zeros(len(shingles), np.int8)

    for packed in buckets.pack_all(iter_postings()):
        yield packed
        yield from token_records
        token_records.clear()


def _encode_token(level: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _LEVEL_SHIFT)).view(np.int64) | np.int64(
        level
    ) << _LEVEL_SHIFT


def _count_shingles(
    buckets: Buckets, keys: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> list:
    """Emit a token per document and shared shingle, derived from the keys of the documents that contain it."""
    finalized = np.flatnonzero(weights)
    order = np.flatnonzero(weights == 0)
    order = order[np.argsort(values[order])]
    starts, counts = arrays.find_runs(values[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    doc_keys = keys[order[arrays.concat_ranges(starts, counts)]]
    posting_hashes = np.add.reduceat(
        arrays.hash64(doc_keys), arrays.lengths_to_offsets(counts)[:-1]
    )
    shared_tokens = np.repeat(
        _encode_token(np.frexp(counts)[1], posting_hashes), counts
    )
    keys, tokens, weights = _sum_weights(
        np.concatenate([doc_keys, keys[finalized]]),
        np.concatenate([shared_tokens, values[finalized]]),
        np.concatenate([np.ones_like(shared_tokens), weights[finalized]]),
    )
    return buckets.pack(arrays.hash64(keys), keys, tokens, weights)


def _sum_weights(
    keys: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.argsort(tokens)
    order = order[np.argsort(keys[order], kind="stable")]
    starts = arrays.find_runs(keys[order], tokens[order])[0]
    return (
        keys[order[starts]],
        tokens[order[starts]],
        np.add.reduceat(weights[order], starts),
    )


def _assemble_token_sets(
    threshold: Fraction, keys: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> list:
    """Build one row per document, omitting its tokens if it shares too few shingles to reach the threshold."""
    keys, tokens, weights = _sum_weights(keys, tokens, weights)
    is_size = tokens == _SIZE_TOKEN
    doc_keys = keys[is_size]
    sizes = weights[is_size] - 1
    # A token has the same weight in every document, so the weight can be mixed in to reduce hash collisions.
    tokens ^= _encode_token(0, arrays.hash64(weights))
    doc_indices, tokens, weights = _sum_weights(
        (np.cumsum(is_size) - 1)[~is_size], tokens[~is_size], weights[~is_size]
    )
    counts = np.bincount(doc_indices, minlength=len(sizes))
    weight_offsets = arrays.lengths_to_offsets(weights)
    suffix_weights = (
        weight_offsets[np.cumsum(counts)][doc_indices] - weight_offsets[:-1]
    )
    in_prefix = (
        suffix_weights * threshold.denominator
        >= sizes[doc_indices] * threshold.numerator
    )
    prefix_lengths = np.bincount(doc_indices[in_prefix], minlength=len(sizes))
    has_prefix = prefix_lengths[doc_indices] > 0
    offsets = arrays.lengths_to_offsets(counts * (prefix_lengths > 0))
    binary_columns = (
        arrays.to_binary_array(column, offsets)
        for column in (tokens[has_prefix], weights[has_prefix].astype(np.int32))
    )
    return [
        doc_keys,
        sizes,
        *binary_columns,
        arrays.to_list_array(tokens[in_prefix], prefix_lengths),
    ]


def _count_shared_shingles(weights: pa.Array) -> list:
    weight_bytes, offsets = arrays.flatten_bytes(weights)
    return [
        np.diff(arrays.lengths_to_offsets(weight_bytes.view(np.int32))[offsets // 4])
    ]


def _assign_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Assign sets to candidate groups. Tokens whose sets all share a label cannot merge components and are skipped."""
    label_ranges = prefixes.groupBy("token").agg(
        F.min("label").alias("home"), F.max("label").alias("last")
    )
    token_groups = materialize(label_ranges.filter("home < last").drop("last"))
    return (
        lookup(prefixes, token_groups, ["token"])
        .select("home", "key", "size", "label")
        .distinct()
    )


def _merge_candidate_groups(members: DataFrame, config: Settings) -> DataFrame:
    """Merge each cluster (``family``) of large, overlapping candidate groups if that yields fewer block pairs."""
    large_groups = materialize(
        members.groupBy("home")
        .agg(config.blocks().alias("blocks"))
        .filter("blocks > 1")
    )
    if large_groups.rows < 2:
        return members
    large_members = lookup(members, large_groups, ["home"])
    first_groups = large_members.groupBy("key").agg(F.min("home").alias("family"))
    clusters = materialize(
        large_members.join(first_groups, "key")
        .groupBy("home", "blocks")
        .agg(F.min("family").alias("family"))
    )
    unmerged_costs = clusters.frame.groupBy("family").agg(
        F.expr("sum(bigint(blocks) * blocks) AS apart")
    )
    sets = (
        lookup(members, clusters, ["home"]).select("family", "key", "size").distinct()
    )
    costs = (
        sets.groupBy("family")
        .agg(config.blocks().alias("blocks"))
        .join(unmerged_costs, "family")
    )
    groups_to_merge = clusters.frame.join(
        costs.filter("bigint(blocks) * blocks < apart"), "family", "left_semi"
    )
    reassigned = lookup(
        members, materialize(groups_to_merge), ["home"], "left"
    ).withColumn("home", F.coalesce("family", "home"))
    return checkpoint(reassigned.select(members.columns).distinct())


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small candidate group. In its first large group, a set goes to two adjacent tiles of a ring."""
    small_tiles = members.filter("blocks IS NULL").selectExpr(
        "xxhash64(home) AS tile", "key", "label"
    )
    first_groups = (
        members.filter("blocks > 1")
        .groupBy("key", "label")
        .agg(F.min(F.struct("home", "blocks")).alias("first"))
    )
    replicated = first_groups.selectExpr(
        "key", "label", "first.*", "explode(array(0L, 1L)) AS step"
    )
    tiles = small_tiles.union(
        replicated.selectExpr(
            "xxhash64(home, pmod(hash(key) + step, blocks))", "key", "label"
        )
    )
    return tiles.withColumn("side", F.lit(False))


def _build_remaining_tiles(members: DataFrame, config: Settings) -> DataFrame:
    """Build one tile per block pair in a candidate group, unless both blocks belong to its largest component.

    Sets outside that component are assigned to the group's first ``loose`` blocks.
    """
    component_sizes = members.groupBy("home", "label").count()
    largest = materialize(
        component_sizes.groupBy("home").agg(
            F.max(F.struct("count", "label"))["label"].alias("largest")
        )
    )
    members = lookup(members, largest, ["home"])
    block_counts = config.blocks("label <> largest").alias("loose"), config.blocks(
        "label = largest"
    ).alias("joined")
    block_pairs = lookup(
        members, materialize(members.groupBy("home").agg(*block_counts)), ["home"]
    ).selectExpr(
        "home",
        "key",
        "label",
        "if(label = largest, loose + pmod(hash(key), joined), pmod(hash(key), loose)) AS own",
        "explode(sequence(0, if(label = largest, loose, loose + joined) - 1)) AS other",
    )
    tile_expr = "xxhash64(home, least(own, other), greatest(own, other)) AS tile"
    return block_pairs.selectExpr(tile_expr, "key", "label", "own > other AS side")


def _merge_components(
    tiles: DataFrame, sets: DataFrame, config: Settings
) -> SizedFrame | None:
    """Search all tiles and map each linked ``label`` to the ``smallest`` in its component (None if no links)."""
    links = store(
        _search(
            tiles,
            sets,
            "src long, dst long",
            partial(spanning_links, threshold=config.fraction),
        )
    )
    if not links.rows:
        return None
    components = checkpoint(connected_components(links.frame))
    min_labels = materialize(
        components.groupBy("label").agg(F.min("node").alias("smallest"))
    )
    return store(
        lookup(components, min_labels, ["label"]).selectExpr(
            "node AS label", "smallest"
        )
    )


def _relabel(rows: DataFrame, label_mapping: SizedFrame | None) -> DataFrame:
    if label_mapping is None:
        return rows
    joined = lookup(rows, label_mapping, ["label"], "left")
    return joined.withColumn("label", F.coalesce("smallest", "label")).drop("smallest")


def _search(
    tiles: DataFrame, sets: DataFrame, schema: str, find_links: Callable
) -> DataFrame:
    tile_sets = tiles.join(
        sets.drop("prefix").filter("length(tokens) > 0"), "key"
    ).drop("key")
    empty_columns = [[] for _ in schema.split(",")]
    return map_small_groups(
        tile_sets,
        "tile",
        schema,
        lambda rows: [*zip(*_search_tiles(find_links, rows))] or empty_columns,
    )


def _search_tiles(find_links: Callable, rows: pa.Table) -> Iterator[tuple]:
    token_bytes, byte_offsets = arrays.flatten_bytes(rows["tokens"])
    tokens = token_bytes.view(np.int64)
    offsets = byte_offsets // 8
    weights = arrays.flatten_bytes(rows["weights"])[0].view(np.int32)
    sizes, labels, sides = (
        rows[name].to_pylist() for name in ("size", "label", "side")
    )
    for start, count in zip(*arrays.find_runs(rows["tile"].to_numpy())):
        row_slice = slice(start, start + count)
        bounds = offsets[start : start + count + 1]
        token_slice = slice(bounds[0], bounds[-1])
        masks = _build_bit_masks(
            tokens[token_slice], weights[token_slice], bounds - bounds[0]
        )
        yield from find_links(
            Tile(masks, sizes[row_slice], labels[row_slice], sides[row_slice])
        )


def _build_bit_masks(
    tokens: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> list[int]:
    """Encode each set as a bit mask with one bit per shingle shared within the tile, rarest in the highest bits."""
    _, first_indices, token_ids, doc_counts = np.unique(
        tokens, return_index=True, return_inverse=True, return_counts=True
    )
    widths = weights[first_indices] * (doc_counts > 1)
    bit_offsets = arrays.lengths_to_offsets(widths)
    masks = []
    for set_token_ids in np.split(token_ids, offsets[1:-1]):
        bits = np.zeros(bit_offsets[-1], bool)
        bits[
            arrays.concat_ranges(bit_offsets[set_token_ids], widths[set_token_ids])
        ] = True
        masks.append(int.from_bytes(np.packbits(bits).tobytes(), "big"))
    return masks
