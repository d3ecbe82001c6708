"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import conversation_trie
from tallyhouse.llm.conversation_trie import (
    drop_contained_conversations,
    build_prefix_trie,
    with_last_turns,
)
from tallyhouse.llm.count_min import CountMinSketch
from tallyhouse.llm.queries import trie_report
from tests.compare import assert_same_rows
from tests.llm import made_up


def brute_force_report(conversations):
    """Compute the expected trie report from a mapping of conversation id to a list of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    leaf_counts = Counter()
    saved_chars = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def hash_terminal_ids(node):
        terminal_ids = (
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        return hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()

    return [
        (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, len(ids))
        + (
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
            hash_terminal_ids(node),
        )
        for node, ids in ids_by_prefix.items()
    ]


def conversations_to_df(spark, conversations):
    rows = [
        (conv_id, 10**12 * i, *message)
        for conv_id, turns in conversations.items()
        for i, message in enumerate(turns)
    ]
    return made_up.make_conversations_df(spark, rows)


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", {}),
        ("large_data_spark", {"sketch_bytes": 600, "long_conversation": 7}),
    ],
    ids=["usual", "overfull sketch and long conversations"],
)
def test_trie_matches_brute_force(request, session, settings):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "é🙂"),
        ("", ""),
        ("userhi", ""),
    ]
    conversations = {
        7919 * i - 10**6: rng.choices(messages, k=rng.randint(0, 9)) for i in range(600)
    }
    conversations |= dict.fromkeys(list(conversations)[::3], messages[:3])
    long_conv = rng.choices(messages, k=400)
    conversations |= {
        1: long_conv,
        2: long_conv[:399],
        3: long_conv[:5],
        4: [*long_conv[:200], ("bot", "x" * 300_000)],
    }
    ids_df = made_up.make_conversations_df(
        spark, [(conv_id, 0, "", "") for conv_id in conversations]
    )
    trie = build_prefix_trie(
        conversations_to_df(spark, conversations), ids_df, **settings
    )
    assert_same_rows(trie_report(trie).collect(), brute_force_report(conversations))

    nodes = {bytes(row.node): row for row in trie.nodes.collect()}
    assert all(
        nodes[bytes(row.parent)].conv_id == row.parent_conv_id
        for row in nodes.values()
        if row.depth
    )
    depths = {row.conv_id: nodes[bytes(row.node)].depth for row in trie.ends.collect()}
    assert depths == {conv_id: len(turns) for conv_id, turns in conversations.items()}


def make_overlapping_conversations():
    rng = random.Random(1)
    messages = [("user", "hi"), ("bot", "hi"), ("user", "é🙂"), (None, None)]
    conversations = {
        i - 50: rng.choices(messages, k=rng.randint(1, 5)) for i in range(150)
    }
    return conversations | {
        200: [("user", "x" * 300_000)] * 2,
        201: [("user", "x" * 300_000)] * 2,
    }


def test_conversations_can_be_reconstructed_from_trie_nodes(spark):
    conversations = make_overlapping_conversations()
    turns_df = conversations_to_df(spark, conversations)
    trie = build_prefix_trie(turns_df)
    node_rows = with_last_turns(trie, turns_df).collect()
    nodes = {bytes(row.node): row for row in node_rows}

    def reconstruct_turns(node):
        row = nodes[bytes(node)]
        return (
            [*reconstruct_turns(row.parent), (row.role or None, row.text or None)]
            if row.depth
            else []
        )

    assert {
        end.conv_id: reconstruct_turns(end.node) for end in trie.ends.collect()
    } == conversations
    assert len(node_rows) == len(nodes) and [
        row.depth for row in node_rows if row.text is None
    ] == [0]


def test_contained_conversations_are_dropped(large_data_spark):
    conversations = make_overlapping_conversations()
    null_id_conv = {None: [("user", "hi")]}

    def is_contained(conv_id, turns):
        prefix_matches = (
            (other_id, other_turns)
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        )
        return any(
            len(other_turns) > len(turns) or other_id < conv_id
            for other_id, other_turns in prefix_matches
        )

    expected = {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not is_contained(conv_id, turns)
    }
    input_df = conversations_to_df(large_data_spark, conversations | null_id_conv)
    deduplicated_df = drop_contained_conversations(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        conversations_to_df(large_data_spark, expected | null_id_conv).collect()
    )
    assert drop_contained_conversations(
        conversations_to_df(large_data_spark, {})
    ).isEmpty()


def test_only_candidate_shared_prefixes_are_grouped(spark, monkeypatch):
    grouped_counts = []
    original_shared_nodes = conversation_trie._shared_nodes
    monkeypatch.setattr(
        conversation_trie,
        "_shared_nodes",
        lambda prefixes_df: grouped_counts.append(prefixes_df.count())
        or original_shared_nodes(prefixes_df),
    )
    build_prefix_trie(
        conversations_to_df(
            spark,
            {
                n: [("system", "Be brief."), *[("user", f"question {n}")] * 20]
                for n in range(300)
            },
        )
    )
    assert 2 * 300 <= grouped_counts[0] < 2 * 300 + 0.01 * 20 * 300


def test_sketch_never_reports_duplicates_as_unique(spark):
    hashes_df = spark.range(60_000).select(
        F.xxhash64(F.expr("if(id % 3 = 0, 0, id % 50000)"))
    )
    distinct_hashes, counts = np.unique(hashes_df.toArrow()[0], return_counts=True)
    for max_bytes, min_recall in ((1 << 20, 0.97), (2000, 0)):
        sketch = CountMinSketch.of(hashes_df, 60_000, max_bytes)
        is_unique = sketch.is_once(distinct_hashes)
        assert (
            not is_unique[counts > 1].any()
            and is_unique[counts == 1].mean() >= min_recall
        )
        assert sketch.bits.nbytes <= 1.05 * min(max_bytes, 60_000)


def test_edge_case_rows(spark):
    tied_turns = [(0, "a", "one"), (0, "b", "two"), (0, "c", "six")]
    rows = [
        *[
            (1, 5, "user", None),
            (1, None, None, "hi"),
            (2, -7, "", "hi"),
            (2, 0, "user", ""),
        ],
        *[(3, 0, "", "hi")] * 2,
        *(
            (conv_id, *turn)
            for conv_id, turns in ((2**62, tied_turns), (-(2**62), tied_turns[::-1]))
            for turn in turns
        ),
        (None, 0, "user", "lost"),
    ]
    expected = dict.fromkeys([1, 2], [("", "hi"), ("user", "")]) | {3: [("", "hi")] * 2}
    expected |= dict.fromkeys([2**62, -(2**62)], [turn[1:] for turn in tied_turns])
    turns_df = made_up.make_conversations_df(spark, rows).selectExpr(
        "*", "0 AS node", "0 AS depth", "0 AS length", "0 AS content"
    )
    assert_same_rows(
        trie_report(build_prefix_trie(turns_df)).collect(), brute_force_report(expected)
    )


def test_single_conversation_and_empty_input(spark):
    for conversations in ({5: [("user", "alone")]}, {}):
        assert_same_rows(
            trie_report(
                build_prefix_trie(conversations_to_df(spark, conversations))
            ).collect(),
            brute_force_report(conversations),
        )
