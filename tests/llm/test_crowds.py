"""Tests for corpora with far more heavy-hitter hashes than the heavy-hitter list can hold."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import _crowds, passage_dedup
from tallyhouse.llm._arrays import hash64
from tallyhouse.llm._crowds import find_heavy_hitters
from tallyhouse.llm.jaccard_join import shingle_sets
from tests.compare import assert_same_rows
from tests.llm import made_up, test_jaccard_join, test_passage_dedup

LISTED = 16
SHINGLES = partial(shingle_sets, size=5)


@pytest.fixture
def short_list(monkeypatch):
    monkeypatch.setattr(_crowds, "MAX_CROWDED_HASHES", LISTED)


def make_passages_table(texts):
    return pa.table(
        {"key": range(len(texts)), "origin": [0] * len(texts), "text": texts}
    )


def test_sketch_is_skipped_when_all_heavy_hitters_fit_in_list(spark):
    heavy_hitters = find_heavy_hitters(
        spark.createDataFrame(make_passages_table([made_up.random_text(1, 50)] * 20)),
        SHINGLES,
        16,
    )
    assert heavy_hitters.counts.tolist() == [20] * 46 and not len(heavy_hitters.levels)


@pytest.mark.parametrize("cells", [256, 10_000], ids=["one page", "several pages"])
def test_finds_all_heavy_hitters_with_few_false_positives(
    spark, short_list, monkeypatch, cells
):
    monkeypatch.setattr(_crowds, "_CELLS_PER_LISTED_HASH", cells)
    texts = (
        [made_up.random_text(1, 14)] * 900
        + [made_up.random_text(2, 200)] * 100
        + [made_up.random_text(3, 50)] * 20
    )
    heavy_hitters = find_heavy_hitters(
        spark.createDataFrame(make_passages_table(texts)), SHINGLES, 16
    )
    assert (
        len(heavy_hitters.hashes) == LISTED
        and len(heavy_hitters.levels) == LISTED * cells
    )

    hashes, counts = np.unique(SHINGLES(pa.array(texts))[1], return_counts=True)
    is_heavy_hitter, estimates = heavy_hitters.find(hashes)
    assert (
        len(hashes) > 10 * LISTED
        and is_heavy_hitter.all()
        and (estimates >= counts).all()
    )
    assert (
        estimates[counts == 900].tolist() == [900] * 10
        and estimates[counts < 900].max() == 128
    )
    assert heavy_hitters.find(hash64(np.arange(10_000)))[0].mean() < 0.03


def test_anchor_group_sizes_are_bounded(spark, short_list):
    table = make_passages_table([made_up.random_text(1, 600).encode()] * 1000)
    skew_threshold = 16
    find_anchors = partial(passage_dedup._find_anchors, width=100, anchor_bytes=50)
    heavy_hitters = find_heavy_hitters(
        spark.createDataFrame(table),
        lambda texts: find_anchors(texts)[:2],
        skew_threshold,
    )
    ((shuffle_keys, *_),) = passage_dedup._emit_postings(
        find_anchors, skew_threshold, heavy_hitters, table.to_batches()
    )
    assert (
        len(shuffle_keys) > 5 * LISTED * len(table)
        and np.unique(shuffle_keys, return_counts=True)[1].max() <= 2 * skew_threshold
    )


def test_sketch_does_not_affect_results(spark, short_list, monkeypatch):
    # With so few cells, the sketch misclassifies many rare hashes as heavy hitters.
    monkeypatch.setattr(_crowds, "_CELLS_PER_LISTED_HASH", 16)
    texts = [
        made_up.replace_random_words(made_up.random_text(seed % 2, 120), seed, seed % 5)
        for seed in range(60)
    ]
    rows = list(
        enumerate(
            [
                None,
                "",
                *texts,
                *(made_up.random_text(seed // 2, 60) for seed in range(20, 30)),
            ]
        )
    )
    docs_df = made_up.documents(spark, rows)
    assert_same_rows(
        test_jaccard_join.collect_duplicate_groups(docs_df, crowd=16),
        test_jaccard_join.brute_force_groups(rows),
    )
    actual = test_passage_dedup.outcome(
        passage_dedup.remove_repeated_passages(docs_df, crowd=16)
    )
    assert_same_rows(actual, test_passage_dedup.brute_force_dedup(rows))
