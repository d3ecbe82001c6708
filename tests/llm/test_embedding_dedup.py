import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup, rotation_codes
from tallyhouse.llm._vectors import normalize_rows
from tallyhouse.llm.embedding_dedup import (
    Settings,
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from tests.compare import assert_same_rows
from tests.llm import made_up


def random_vectors_at_cosines(unit_vectors, cosines, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    directions = rng.standard_normal(unit_vectors.shape)
    directions = normalize_rows(
        directions - np.vecdot(directions, unit_vectors)[:, None] * unit_vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * directions


def brute_force_groups(vectors, kinds):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        kinds[:, None] == kinds
    )
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (
            propagated_ids := np.where(adjacency, component_ids, len(vectors)).min(
                axis=1
            )
        )
    ).any():
        component_ids = propagated_ids
    return zip(
        range(len(vectors)),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
    )


def collect_duplicate_groups(spark, vectors, kinds, **settings):
    embeddings_df = made_up.make_embeddings_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), kinds.tolist()))
    )
    return (
        find_near_duplicate_vectors(embeddings_df, by="kind", **settings)
        .select("vec_id", "n_links", "component_id")
        .collect()
    )


def test_cosine_estimates_are_unbiased():
    pair = normalize_rows(np.array([[1.0] + [0.0] * 39, [3.0, 4.0] + [0.0] * 38]))
    encoded_pairs = (
        rotation_codes.encode(pair, np.array([seed, -seed]), seed)
        for seed in range(1500)
    )
    estimates = [
        rotation_codes.estimate_cosines(codes[:1], codes[1:]).item()
        for codes in encoded_pairs
    ]
    assert (
        abs(np.mean(estimates) - 0.6)
        < 3 * np.std(estimates) / np.sqrt(len(estimates))
        < 0.01
    )


@pytest.mark.parametrize("dimensions", [64, 300])
def test_similarity_bounds_keep_matches_and_prune_most_non_matches(dimensions):
    rng = np.random.default_rng(0)
    vector_seeds = np.arange(2000)
    unit_vectors = normalize_rows(rng.standard_normal((2000, dimensions)))
    codes = [
        rotation_codes.encode(vectors, vector_seeds)
        for vectors in (
            unit_vectors,
            random_vectors_at_cosines(unit_vectors, 0.93, rng),
        )
    ]
    assert (
        rotation_codes.may_reach_threshold(*codes, 0.93, risk=0.1).diagonal().mean()
        >= 0.9
    )
    is_candidate = rotation_codes.may_reach_threshold(
        *codes, 0.93, Settings().code_risk
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() - 2000 < 1e-4 * 2000**2


@pytest.mark.parametrize(
    ("session", "block_vectors"), [("spark", 1024), ("large_data_spark", 24)]
)
def test_pairs_near_threshold_match_brute_force(request, session, block_vectors):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((500, 48)))
    chain = [unit_vectors[:1]]
    for _ in range(30):
        chain.append(random_vectors_at_cosines(chain[-1], 0.94, rng))
    similarities = rng.uniform(0.93, 1, 450) ** rng.choice([0.02, 1], 450, p=[0.8, 0.2])
    dense_cluster = random_vectors_at_cosines(
        unit_vectors[[1] * 450], similarities, rng
    )
    borderline = random_vectors_at_cosines(
        unit_vectors, rng.uniform(0.92, 0.94, 500), rng
    )
    vectors = np.vstack(
        [unit_vectors, borderline, *chain, dense_cluster, unit_vectors[[1, 2] * 40]]
    )
    kinds = np.where(np.arange(len(vectors)) % 100 == 50, "rare", "common")
    order = rng.permutation(len(vectors))
    vectors = vectors[order] * rng.choice([1, 1, 3e-5, 700], (len(vectors), 1))
    kinds = kinds[order]
    assert (Settings(block_vectors=block_vectors).layout(1400)[0] > 1) == (
        block_vectors == 24
    )
    actual = collect_duplicate_groups(
        request.getfixturevalue(session), vectors, kinds, block_vectors=block_vectors
    )
    assert_same_rows(actual, brute_force_groups(vectors, kinds))


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tile_counts = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    dense_cluster = random_vectors_at_cosines(
        normalize_rows(np.ones((5000, 16))), rng.uniform(0.995, 1, 5000), rng
    )
    assert set(
        row[1:]
        for row in collect_duplicate_groups(
            spark, dense_cluster, np.full(5000, "one"), block_vectors=50
        )
    ) == {(4999, 0)}
    assert tile_counts == [0]


def test_vector_replication_grows_sublinearly_with_group_size():
    table_counts = [Settings().layout(10**power)[0] for power in (3, 6, 9)]
    assert table_counts[0] == 1 and table_counts[1] < 40 and table_counts[2] < 150


def test_edge_case_rows(spark):
    rows = [
        *[
            (1, [4.0, 3.0], "a"),
            (2, [2.0**1000, 0.0], "a"),
            (3, [2.0**-1000, -0.0], "a"),
            (4, [3.0, 4.0], "b"),
        ],
        *[
            (5, [0.0, 1.0], "a"),
            (5, [0.0, 1.0], "a"),
            (5, [0.0, -1.0], "a"),
            (None, [0.0, -2.0], "a"),
        ],
        *[
            (6, [1.0] * 5000, "a"),
            (7, [4.0, 3.0], None),
            (8, [4.0, 3.0], None),
            (None, [-1.0, 0.0], "a"),
        ],
        *((9, vector, "a") for vector in made_up.INVALID_VECTORS * 2),
    ]
    embeddings_df = made_up.make_embeddings_df(spark, rows).selectExpr(
        "*", "'mine' AS vector", "'mine' AS copies"
    )
    result_df = find_near_duplicate_vectors(embeddings_df, by="kind", threshold=0.8)
    assert (
        result_df.columns == [*embeddings_df.columns, "n_links"]
        and result_df.filter("vector || label <> 'minemine'").isEmpty()
    )
    expected = [
        (1, 2, 1),
        (2, 2, 1),
        (3, 2, 1),
        *[(5, 1, 5)] * 3,
        (None, 1, 5),
        (None, 0, None),
    ]
    expected += [
        (singleton_id, 0, singleton_id) for singleton_id in (4, 6, 7, 8, *[9] * 14)
    ]
    assert_same_rows(
        result_df.select("vec_id", "n_links", "component_id").collect(), expected
    )


def test_keeps_smallest_id_per_duplicate_group(spark):
    rows = [
        (3, [1.0, 0.0], "a"),
        (2, [1.0, 0.0], "b"),
        (1, None, None),
        (0, [0.0, 1.0], "a"),
    ]
    embeddings_df = made_up.make_embeddings_df(spark, rows)
    assert_same_rows(
        drop_near_duplicate_vectors(embeddings_df).collect(),
        embeddings_df.filter("vec_id < 3").collect(),
    )
    assert drop_near_duplicate_vectors(embeddings_df.limit(0)).collect() == []
