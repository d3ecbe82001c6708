"""Build a prefix trie of conversations to find shared opening turns and measure the duplicated text.

1. Text is read once and never shuffled. Each turn becomes a *prefix row* with a 128-bit digest of its prefix.
2. A count-min sketch (:mod:`count_min`) counts the digests. An estimate of one guarantees that a prefix is unique
   to one conversation, so its node is emitted without a shuffle. This covers the unshared tails, which are most rows.
3. Only the remaining rows are grouped by digest, which gives the exact set of shared nodes.
4. A node's *owner* is its conversation with the smallest id, which also owns every later node on its path. Subtree
   totals are therefore sums of per-conversation statistics at the subtree's root and need no trie traversal.

All aggregations use partial aggregation and all joins split hot keys, so every conversation may share one prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm._tasks import annotate, map_slices, as_text
from tallyhouse.llm.count_min import MAX_BYTES, CountMinSketch
from tallyhouse.operators.joins import lookup, lookup_each
from tallyhouse.operators.materialize import SizedFrame, materialize, store
from tallyhouse.operators.ordering import number_sorted, running_sums

LONG_CONVERSATION = 1 << 16

_ORDER = ("turn", "content", "second_content")
# Running sums per conversation. A prefix is identified by two sums of hashes of each turn and its depth.
_SUMMANDS = {
    "first_sum": "CAST(xxhash64(content, second_content, depth) AS decimal(20))",
    "second_sum": "CAST(xxhash64(depth, second_content, content) AS decimal(20))",
    "prefix_length": "length",
}
_NODE_COLUMNS = (
    *("node", "parent", "depth", "content", "length", "conv_id", "parent_conv_id"),
    *("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"),
)
_IDS_PER_RUN_BITS = 14


@dataclass(frozen=True)
class Trie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has a digest (``node``), a ``parent`` digest and a ``depth``. ``content`` is the hash of its last turn
    and ``length`` is that turn's text length in code points. ``conv_id`` and ``parent_conv_id`` are the smallest
    conversation ids at the node and at its parent. ``n_convs`` conversations reach the node, ``n_ends`` of them end
    there, and it has ``n_children`` children. Over its subtree, including itself, ``n_leaves`` counts the leaves and
    ``saved_tokens`` counts the code points saved by processing each node only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    sketch_bytes: int = MAX_BYTES,
    long_conversation: int = LONG_CONVERSATION,
) -> Trie:
    """Build the trie of all conversation prefixes, comparing turns by role and text. The root has depth 0.

    ``turns`` has one row per turn. Ids found only in ``conversations`` have no turns and end at the root. Null turn
    numbers sort first, and ties are broken by a hash of role and text. A null role or text is treated as empty,
    duplicate rows count as separate turns, and rows with a null id are dropped. Texts and conversations may be
    of any length. Empty input produces no nodes, not even the root. Other columns are ignored.

    The last two parameters only affect performance: ``sketch_bytes`` caps the size of the broadcast sketch, and
    conversations with more than ``long_conversation`` turns are split across tasks.
    """
    role, text = as_text(role_col), as_text(text_col)
    columns = (
        F.col(id_col),
        F.col(turn_col),
        F.xxhash64(role, text),
        F.xxhash64(F.lit(1), text, role),
        F.length(text),
    )
    hashed = store(
        turns.select(*columns)
        .toDF("conv_id", *_ORDER, "length")
        .dropna(subset="conv_id")
    )
    conv_ids = (
        hashed.frame.select("conv_id")
        if conversations is None
        else conversations.select(id_col).toDF("conv_id")
    )
    prefixes = store(_build_prefix_rows(hashed.frame, conv_ids, long_conversation))
    flagged = store(_flag_unique_nodes(prefixes, sketch_bytes)).frame
    hashed.release()
    prefixes.release()

    shared_nodes = _shared_nodes(flagged.filter("NOT is_alone"))
    heads = store(
        _with_owners(flagged.filter("NOT parent_is_alone"), shared_nodes)
    ).frame
    tails = flagged.filter("parent_is_alone").withColumn(
        "parent_conv_id", F.col("conv_id")
    )
    unique_prefixes = tails.unionByName(
        heads.filter("owner IS NULL").select(tails.columns)
    )
    nodes = _build_unique_nodes(unique_prefixes).union(
        _aggregate_shared_nodes(heads.filter("owner IS NOT NULL"))
    )
    return Trie(nodes, flagged.filter("is_last").select("conv_id", "node"))


def with_last_turns(
    trie: Trie,
    turns: DataFrame,
    id_col: str = "conv_id",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, from the ``turns`` used to build the trie.

    The result stores each prefix once: a conversation is the path from the root, where both columns are null, to
    its terminal node. A null role or text in ``turns`` is returned as an empty string.
    """
    role, text = as_text(role_col), as_text(text_col)
    texts = turns.select(F.col(id_col), F.xxhash64(role, text), role, text).toDF(
        "conv_id", "content", "role", "text"
    )
    return lookup(
        trie.nodes, materialize(texts.distinct()), ["conv_id", "content"], "left"
    )


def drop_contained_conversations(
    turns: DataFrame, id_col: str = "conv_id", **settings: str | int
) -> DataFrame:
    """Return the turns of the smallest set of conversations that covers every node, with columns unchanged.

    A conversation is dropped if it is a strict prefix of another, or a duplicate of one with a smaller id. Turns
    are compared as in :func:`build_prefix_trie`, which receives ``settings``. Rows with a null id are kept, and
    empty input returns an empty result.
    """
    trie = build_prefix_trie(turns, id_col=id_col, **settings)
    shared_ends = trie.nodes.filter("n_convs > 1 AND n_ends > 0").selectExpr(
        "node", "conv_id AS owner", "n_children"
    )
    contained = lookup(trie.ends, materialize(shared_ends), ["node"]).filter(
        "n_children > 0 OR conv_id <> owner"
    )
    wrapped = turns.select(F.struct("*").alias("row"), F.col(id_col).alias("conv_id"))
    return lookup(
        wrapped, materialize(contained.select("conv_id")), ["conv_id"], "left_anti"
    ).select("row.*")


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the integer ids ending there, ascending and comma-separated.

    Each hash must be computed sequentially in one task, so the ids are preformatted and streamed in bounded chunks.
    """
    shared_ends = materialize(
        trie.nodes.filter("n_convs > 1 AND n_ends > 0").select("node")
    )
    ends = lookup(trie.ends, shared_ends, ["node"], "left_semi")
    chunks = ends.groupBy(
        "node",
        F.shiftright(F.col("conv_id").cast("long"), _IDS_PER_RUN_BITS).alias("run"),
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
    )
    sorted_chunks = (
        chunks.repartition("node").sortWithinPartitions("node", "run").drop("run")
    )
    digests = materialize(
        map_slices(sorted_chunks, "node binary, digest string", _hash_runs)
    )
    fallback_digest = F.expr("sha2(if(n_ends > 0, string(conv_id), ''), 256)")
    joined = lookup(trie.nodes, digests, ["node"], "left", hot=())
    return joined.withColumn("ends_sha256", F.coalesce("digest", fallback_digest)).drop(
        "digest"
    )


def _build_prefix_rows(
    hashed_turns: DataFrame, conv_ids: DataFrame, long_conversation: int
) -> DataFrame:
    """Return one row per conversation and depth, starting at 0, with ``node``, ``parent`` and ``is_last``."""
    counts = hashed_turns.selectExpr("conv_id", "1L AS turns").union(
        conv_ids.dropna().selectExpr("conv_id", "0L")
    )
    sizes = materialize(
        counts.groupBy("conv_id").agg(F.sum("turns").alias("turns")),
        most=F.max("turns"),
    )
    root_columns = ("depth", "length", "content", "second_content", *_SUMMANDS)
    parts = [sizes.frame.selectExpr("*", *(f"0L AS {name}" for name in root_columns))]
    if (sizes.metrics["most"] or 0) > long_conversation:
        long_convs = materialize(sizes.frame.filter(F.col("turns") > long_conversation))
        parts.append(
            _prefix_sum_distributed(lookup(hashed_turns, long_convs, ["conv_id"]))
        )
        hashed_turns = lookup(hashed_turns, long_convs, ["conv_id"], "left_anti")
    prefixes = _prefix_sum_local(hashed_turns).select(parts[0].columns)
    for part in parts:
        prefixes = prefixes.union(part.select(prefixes.columns))

    def digest(sums: Mapping[str, str]) -> str:
        return f"unhex(md5(concat_ws(',', {sums['first_sum']}, {sums['second_sum']})))"

    return prefixes.selectExpr(
        *(
            "conv_id",
            "depth",
            "content",
            "length",
            "prefix_length",
            "depth = turns AS is_last",
        ),
        f"{digest({name: name for name in _SUMMANDS})} AS node",
        f"if(depth > 0, {digest({name: f'{name} - {expr}' for name, expr in _SUMMANDS.items()})}, NULL) AS parent",
    )


def _prefix_sum_local(hashed_turns: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy(*_ORDER)
    running, unbounded = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    numbered = hashed_turns.withColumns(
        {"depth": F.count("*").over(running), "turns": F.count("*").over(unbounded)}
    )
    sums = {
        name: F.sum(F.expr(expr)).over(running.orderBy("depth"))
        for name, expr in _SUMMANDS.items()
    }
    return numbered.withColumns(sums)


def _prefix_sum_distributed(hashed_turns: DataFrame) -> DataFrame:
    # Add the partition id to the sort key so that heavily duplicated turns are spread across range partitions.
    with_partition_id = hashed_turns.withColumn("part", F.spark_partition_id())
    indexed = number_sorted(
        with_partition_id, ["conv_id", *_ORDER, "part"], "place"
    ).frame
    starts = materialize(indexed.groupBy("conv_id").agg(F.min("place").alias("start")))
    numbered = lookup(indexed, starts, ["conv_id"]).withColumn(
        "depth", F.expr("place - start + 1")
    )
    sums = running_sums(
        numbered,
        "depth",
        {name: F.sum(F.expr(expr)) for name, expr in _SUMMANDS.items()},
        ["conv_id"],
    )
    return numbered.join(sums, ["conv_id", "depth"])


def _flag_unique_nodes(prefixes: SizedFrame, sketch_bytes: int) -> DataFrame:
    """Add ``is_alone`` and ``parent_is_alone``, true when the sketch proves the node or its parent is unique."""
    keys = F.struct(
        F.xxhash64("node").alias("node"), F.xxhash64("parent").alias("parent")
    )
    sketch = CountMinSketch.of(
        prefixes.frame.select(F.xxhash64("node")), prefixes.rows, sketch_bytes
    )
    broadcast_sketch = prefixes.frame.sparkSession.sparkContext.broadcast(sketch)

    def probe_sketch(pairs: pa.StructArray) -> list:
        return [
            broadcast_sketch.value.is_once(hashes.to_numpy())
            for hashes in pairs.flatten()
        ]

    flagged = annotate(
        prefixes.frame, keys, "is_alone boolean, parent_is_alone boolean", probe_sketch
    )
    parent_is_unique = F.expr("parent_is_alone AND depth > 0")
    return flagged.withColumns(
        {
            "is_alone": F.col("is_alone") | parent_is_unique,
            "parent_is_alone": parent_is_unique,
        }
    )


def _shared_nodes(candidates: DataFrame) -> SizedFrame:
    agg_exprs = (
        "count(*) AS n_convs",
        "count_if(is_last) AS n_ends",
        "min(conv_id) AS owner",
    )
    return materialize(
        candidates.groupBy("node").agg(*map(F.expr, agg_exprs)).filter("n_convs > 1")
    )


def _with_owners(prefixes: DataFrame, shared_nodes: SizedFrame) -> DataFrame:
    """Left join ``shared_nodes`` on ``node`` and add ``parent_conv_id``."""
    parents = shared_nodes.derive(
        shared_nodes.frame.selectExpr("node AS parent", "owner AS parent_owner")
    )
    joined = lookup_each(
        prefixes, [(shared_nodes, ["node"]), (parents, ["parent"])], "left"
    )
    return joined.withColumn(
        "parent_conv_id", F.expr("if(depth > 0, coalesce(parent_owner, conv_id), NULL)")
    )


def _build_unique_nodes(prefixes: DataFrame) -> DataFrame:
    count_exprs = "1L", "bigint(is_last)", "bigint(NOT is_last)", "1L", "0L"
    return prefixes.selectExpr(*_NODE_COLUMNS[: -len(count_exprs)], *count_exprs).toDF(
        *_NODE_COLUMNS
    )


def _aggregate_shared_nodes(prefixes: DataFrame) -> DataFrame:
    """Aggregate shared prefix rows into one row per node.

    Up to depth ``followed``, a conversation shares its prefix with one that has a smaller id; ``repeats`` is the
    text length of that prefix. It owns all its deeper nodes. The last is a leaf unless another conversation extends it.
    """
    conv_aggs = [
        "max(if(owner <> conv_id, depth, 0)) AS followed",
        "max(if(owner <> conv_id, prefix_length, 0)) AS repeats",
        "NOT any(is_last AND (owner <> conv_id OR n_ends < n_convs)) AS owns_leaf",
    ]
    with_stats = lookup(
        prefixes,
        materialize(prefixes.groupBy("conv_id").agg(*map(F.expr, conv_aggs))),
        ["conv_id"],
    )
    node_aggs = [
        "count_if(NOT is_last AND followed <= depth) AS n_children",
        "count_if(owns_leaf) AS n_leaves",
        "sum(greatest(repeats - (prefix_length - length), 0)) AS saved_tokens",
    ]
    by_node = with_stats.withColumn("conv_id", F.col("owner")).groupBy(
        *_NODE_COLUMNS[: -len(node_aggs)]
    )
    return by_node.agg(*map(F.expr, node_aggs))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        for node, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["node"],
        ):
            digest = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield list(zip(*rows))
