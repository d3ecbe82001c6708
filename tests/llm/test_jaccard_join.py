import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import _words, jaccard_join, queries
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.set_trie import SetTrie
from tests.compare import assert_same_rows
from tests.llm import made_up


def brute_force_groups(rows, threshold=Fraction(3, 4), size=5):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + size])
                for start in range(max(len(words) - size + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if overlap >= threshold * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    member_ids = (
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    )
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def collect_duplicate_groups(docs, **options):
    return (
        find_near_duplicate_groups(docs, **options)
        .select("doc_id", "n_shingles", "component_id")
        .collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 255), st.integers(0, 2)), min_size=1),
    st.sampled_from([1, 2, 3, 4]),
)
def test_trie_finds_exactly_the_similar_sets(sets, numerator):
    masks = [mask for mask, _ in sets]
    sizes = [mask.bit_count() + n_unshared for mask, n_unshared in sets]
    trie = SetTrie(masks, sizes)
    batch_matches = {
        member: matches.tolist()
        for member, matches in trie.similar_to_each(
            masks, sizes, Fraction(numerator, 4)
        )
    }
    single_matches = {
        probe: sorted(trie.similar(probe, Fraction(numerator, 4)))
        for probe in range(len(sets))
    }
    assert batch_matches == {
        probe: matches for probe, matches in single_matches.items() if matches
    }
    for probe in range(len(sets)):
        overlaps = {
            other: (masks[probe] & masks[other]).bit_count()
            for other in range(probe, len(sets))
        }
        expected = [
            other
            for other, n in overlaps.items()
            if 4 * n >= numerator * (sizes[probe] + sizes[other] - n)
        ]
        assert sorted(trie.similar(probe, Fraction(numerator, 4))) == expected
        trie.remove(probe)


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).collect(), brute_force_groups(rows)
    )


def test_groups_larger_than_a_block_match_brute_force(large_data_spark):
    base_text = made_up.random_text(1, 120)
    edit_chain = [made_up.random_text(2, 120)]
    for step in range(40):
        edit_chain.append(made_up.replace_random_words(edit_chain[-1], step, 2))
    texts = (
        [made_up.replace_random_words(base_text, seed, seed % 6) for seed in range(150)]
        + edit_chain
        + [made_up.random_text(3, 40)] * 90
    )
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    actual = collect_duplicate_groups(
        made_up.documents(large_data_spark, rows), block_shingles=2048, crowd=60
    )
    assert_same_rows(actual, brute_force_groups(rows))


def test_templated_texts_match_brute_force_with_bounded_replication(spark, monkeypatch):
    input_counts = []
    original_search = jaccard_join._search
    monkeypatch.setattr(
        jaccard_join,
        "_search",
        lambda *args: input_counts.append(args[0].count()) or original_search(*args),
    )
    rows = list(enumerate(made_up.make_templated_texts(900, words=64)))
    expected = brute_force_groups(rows)
    assert_same_rows(
        collect_duplicate_groups(
            made_up.documents(spark, rows), block_shingles=256 * 100
        ),
        expected,
    )
    assert 100 < len({component_id for _, _, component_id in expected}) < 850
    # Each document is sent once to each of the nine blocks, and possibly to one or two small groups as well.
    assert input_counts[-1] < (9 + 2) * 900


def test_chunking_long_text_preserves_shingles(monkeypatch):
    texts = [
        made_up.random_text(1, 300) * 2 + " " + "x" * 500 + " y",
        " " * 500,
        "one" + " " * 500 + "two",
    ]
    expected = [
        sorted(jaccard_join.shingle_sets(pa.array([text]), 5)[1]) for text in texts
    ]
    for module in (jaccard_join, _words):
        monkeypatch.setattr(module, "PIECE_BYTES", 90)
    assert [
        list(jaccard_join.shingle_sets(pa.array([text]), 5)[1]) for text in texts
    ] == expected


def test_groups_very_long_near_duplicates(spark):
    words = list(map(str, range(700_000)))
    docs = made_up.documents(
        spark, [(1, " ".join(words)), (2, " ".join(words[100_000:]))]
    )
    assert_same_rows(collect_duplicate_groups(docs), [(1, 699_996, 1), (2, 599_996, 1)])


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(0)
    sets = [
        frozenset(rng.sample("abcdefgh", 6) + [f"own{i}"] * (i % 2)) for i in range(70)
    ]
    first_ids = [sets.index(words) for words in sets]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted({*first_ids}), 2)
    ]
    duplicate_pairs = [
        (first_id, doc_id, 1.0)
        for doc_id, first_id in enumerate(first_ids)
        if first_id != doc_id
    ]
    docs = made_up.documents(spark, list(enumerate(map(" ".join, sets))))
    actual = find_similar_pairs(
        docs, threshold=0.625, shingle_words=1, block_shingles=4096
    ).collect()
    assert_same_rows(
        actual, duplicate_pairs + [pair for pair in scored_pairs if pair[2] >= 0.625]
    )


def test_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d"),
        (2, "A\tB\nc"),
        (3, "p q r s t"),
        (4, "p q r"),
        (5, "É"),
        (6, "é"),
    ]
    actual = collect_duplicate_groups(made_up.documents(spark, rows), shingle_words=1)
    assert_same_rows(
        actual, [(1, 4, 1), (2, 3, 1), (3, 5, 3), (4, 3, 4), (5, 1, 5), (6, 1, 6)]
    )


def test_edge_case_rows(odd_docs):
    result = find_near_duplicate_groups(odd_docs)
    made_up.assert_keeps_other_columns(result, "n_shingles", "component_id")
    assert_same_rows(
        result.select("doc_id", "n_shingles", "component_id").collect(),
        brute_force_groups(made_up.EDGE_CASE_ROWS),
    )


def test_keeps_one_row_per_duplicate_group(odd_docs):
    retained_counts = Counter(
        map(tuple, drop_near_duplicates(odd_docs).select("doc_id", "text").collect())
    )
    assert Counter(made_up.EDGE_CASE_ROWS) - retained_counts == Counter(
        [(4, made_up.random_text(4, 60)), (None, made_up.random_text(5, 60))]
    )


def test_empty_table(no_docs):
    assert collect_duplicate_groups(no_docs) == []


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(no_docs, threshold=0)
