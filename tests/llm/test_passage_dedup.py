import hashlib
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.passage_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tallyhouse.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.compare import assert_same_rows
from tests.llm import made_up


def brute_force_dedup(rows, width=100):
    """Return the document ID, removed spans and retained bytes for each row."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                retained_bytes,
            )
        )
    return results


def outcome(result):
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 2, 3, 255]), max_size=80).map(bytes),
    st.sampled_from([8, 13, 100]),
)
def test_suffixes_are_sorted_up_to_depth(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffixes = suffix_array(data, depth)
    prefixes = [content[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert common_prefix_lengths(data, suffixes, depth).tolist() == expected_lcp


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in brute_force_dedup(texts.items())
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("width, crowd", [(100, 32), (21, 10_000), (8, 32)])
def test_frequent_lines_duplicates_and_periodic_text(spark, width, crowd):
    frequent_line = made_up.random_text(1, 13)
    base_text = made_up.random_text(2, 80)
    texts = [
        f"{made_up.random_text(seed % 70, 9)} {frequent_line} {made_up.random_text(seed % 90, 9)}"
        for seed in range(200)
    ]
    texts += [
        made_up.replace_random_words(base_text, seed, seed % 3) for seed in range(100)
    ]
    texts += [
        "xy" * 51,
        "uv" * 50,
        "\0" * 300 + "z" + "\0" * 120,
        "word " * 5000,
        "q" * 60,
        "q" * 60,
    ]
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    result = remove_repeated_passages(
        made_up.documents(spark, rows), width, crowd=crowd
    )
    assert_same_rows(outcome(result), brute_force_dedup(rows, width))


def test_edge_case_rows(odd_docs):
    result = remove_repeated_passages(odd_docs)
    made_up.assert_keeps_other_columns(result, "removed", "kept")
    assert_same_rows(outcome(result), brute_force_dedup(made_up.EDGE_CASE_ROWS))


def test_passage_removal_respects_utf8_boundaries(spark):
    # The characters before the passage share their last UTF-8 byte, and the emoji after it share their first three.
    passage = made_up.random_text(1, 40)
    texts = {1: f"aé{passage}🙂", 2: f"b©{passage}🙃", 3: passage, 4: None, 5: ""}
    result = drop_repeated_passages(made_up.documents(spark, texts.items()))
    made_up.assert_keeps_other_columns(result)
    assert {row.doc_id: row.text for row in result.collect()} == {
        **texts,
        2: "b©🙃",
        3: "",
    }


def test_empty_table(no_docs):
    assert (
        remove_repeated_passages(no_docs).collect()
        == drop_repeated_passages(no_docs).collect()
        == []
    )
