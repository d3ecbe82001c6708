import hashlib
import re
from collections import defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated, mark_contamination
from tests.compare import assert_same_rows
from tests.llm import made_up

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, size=10):
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[words[start : start + size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def outcome(result_df):
    return result_df.select("doc_id", "n_words", "hit_words", "items").collect()


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    items = [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
    expected = [
        (
            doc_id,
            num_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, num_words, positions, item_ids in brute_force_contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("size", [10, 2])
def test_short_long_and_overlapping_items(large_data_spark, size):
    long_text = made_up.random_text(1, 200)
    items = [
        (2, long_text),
        (10, long_text),
        (3, "Rare!"),
        (4, "two words"),
        (5, "x y x y x y x y x y x"),
        (6, "a b c d e f"),
    ]
    texts = [
        long_text,
        long_text.upper(),
        " ".join(long_text.split()[:9]),
        "rare, two; WORDS two",
        "words",
        "x y " * 40,
        "a b c d e",
    ]
    texts += [
        "f a b c d e f",
        made_up.replace_random_words(long_text, 1, 9),
        "y x y x y x y x y",
    ]
    rows = list(enumerate(texts * 3))
    docs_df = made_up.documents(large_data_spark, rows)
    benchmark_df = large_data_spark.createDataFrame(items, ITEMS_SCHEMA)
    assert_same_rows(
        outcome(mark_contamination(docs_df, benchmark_df, size)),
        brute_force_contamination(rows, items, size),
    )


def test_edge_case_rows(spark, odd_docs):
    items = [(1, made_up.random_text(4, 12))] * 2 + [
        (None, "12 34"),
        (2, None),
        (3, "..."),
        (4, made_up.random_text(8, 5000)),
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    expected = brute_force_contamination(made_up.EDGE_CASE_ROWS, items)
    result_df = mark_contamination(odd_docs, benchmark_df)
    made_up.assert_keeps_other_columns(result_df, "n_words", "hit_words", "items")
    assert_same_rows(outcome(result_df), expected)
    clean_rows = [
        row
        for row, contamination in zip(made_up.EDGE_CASE_ROWS, expected)
        if not contamination[2]
    ]
    assert_same_rows(
        drop_contaminated(odd_docs, benchmark_df).select("doc_id", "text").collect(),
        clean_rows,
    )


def test_empty_tables(spark, no_docs):
    assert (
        outcome(
            mark_contamination(
                no_docs, spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    uncontaminated_df = mark_contamination(
        made_up.documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert_same_rows(outcome(uncontaminated_df), [(1, 2, [], [])])
