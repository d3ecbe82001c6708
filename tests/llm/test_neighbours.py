import math
from itertools import groupby

import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm._vectors import normalize_rows
from tallyhouse.llm.neighbours import nearest_neighbours, recall
from tallyhouse.llm.probe_index import ProbeIndex
from tests.compare import assert_same_rows
from tests.llm import made_up

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_near_brute_force(actual, vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    rows_by_query = {
        query_id: list(rows)
        for query_id, rows in groupby(sorted(actual), lambda row: row[0])
    }
    assert sorted(rows_by_query) == sorted(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        exact_top_k = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        assert [row[1] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in rows] == pytest.approx(
            [scores[row[2]] for row in rows], rel=1e-12
        )
        hits += len(set(exact_top_k) & {row[2] for row in rows})
    assert hits >= 0.9 * k * len(rows_by_query)


def test_recall_on_the_sample(spark, sample_dir, sample_rows):
    vectors = {row["vec_id"]: row["embedding"] for row in sample_rows("embeddings")}
    actual = queries.embedding_neighbours(spark, sample_dir).collect()
    assert_near_brute_force(
        actual, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )


def test_recall_with_unequal_norms_duplicates_and_many_shards(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((6000, 24)) * rng.lognormal(0, 0.7, (6000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    result = nearest_neighbours(vectors_df, query_df, 10, block_values=100_000)
    assert_near_brute_force(result.collect(), vectors, range(0, 6000, 20), 10)
    assert (
        recall(result, nearest_neighbours(vectors_df, query_df, 10, hashing=None))
        >= 0.9
    )


def test_early_probes_find_close_points_among_few_candidates():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((5000, 32))
    index = ProbeIndex(points, tables=4, hashes=12, width=4.0)
    sequences = index.probe_sequences(
        points[:200] + 0.15 * rng.standard_normal((200, 32))
    )

    def count_hits(probe_slice):
        return sum(
            point_id in index.candidates(sequence[probe_slice])
            for point_id, sequence in enumerate(sequences)
        )

    assert (
        count_hits(slice(-100, None))
        < count_hits(slice(4))
        < 180
        < count_hits(slice(100))
    )
    assert max(len(index.candidates(sequence[:100])) for sequence in sequences) < 50


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [5.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [9.0] * 5000,
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score", "0 AS rank"
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    ).collect()
    assert_same_rows(actual, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_table(spark):
    result = nearest_neighbours(*[spark.createDataFrame([], VECTORS_SCHEMA)] * 2)
    assert result.collect() == [] and recall(result, result) is None


def make_clustered_embeddings(spark, count):
    rng = np.random.default_rng(count)
    matrix = rng.standard_normal((count // 40, 32)).repeat(
        40, axis=0
    ) + 0.1 * rng.standard_normal((count, 32))
    return made_up.make_embeddings_df(
        spark, [(*row, None) for row in enumerate(normalize_rows(matrix).tolist())]
    )


def test_shuffle_volume_scales_linearly_for_clustered_vectors(spark, monkeypatch):
    shuffle_counts = []
    original_map_groups = neighbours.map_groups
    monkeypatch.setattr(
        neighbours,
        "map_groups",
        lambda *args: shuffle_counts.append(args[0].count())
        or original_map_groups(*args),
    )
    shuffle_totals = []
    for vectors_df in (
        make_clustered_embeddings(spark, 4000),
        make_clustered_embeddings(spark, 16_000),
    ):
        shuffle_counts.clear()
        result = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, block_values=30_000
        )
        shuffle_totals.append(sum(shuffle_counts))
    assert shuffle_totals[1] <= 5 * shuffle_totals[0] and shuffle_totals[1] < 8 * 16_000
    assert (
        recall(
            result,
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, hashing=None
            ),
        )
        >= 0.9
    )


def test_results_are_independent_of_partitioning(spark, large_data_spark, sample_dir):
    vectors_df = queries.read_table(
        large_data_spark, sample_dir, "embeddings"
    ).repartition(5)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), block_values=3000
    )
    assert sorted(result.collect()) == sorted(
        queries.embedding_neighbours(spark, sample_dir).collect()
    )


def test_sharded_search_prunes_candidates_without_losing_neighbours(spark, monkeypatch):
    output_counts = []
    original_map_groups = neighbours.map_groups

    def spy_map_groups(*args):
        output_counts.append((output_df := original_map_groups(*args)).count())
        return output_df

    matrix = normalize_rows(np.random.default_rng(2).standard_normal((20_000, 24)))
    vectors_df = made_up.make_embeddings_df(
        spark, [(*row, None) for row in enumerate(matrix.tolist())]
    )
    query_df = vectors_df.filter("vec_id % 200 = 0")
    with monkeypatch.context() as patch:
        patch.setattr(neighbours, "map_groups", spy_map_groups)
        actual = nearest_neighbours(
            vectors_df, query_df, 10, block_values=100_000
        ).collect()
    assert len(actual) == 1000 and output_counts[-1] < 4 * len(actual)
    monkeypatch.setattr(neighbours, "FLOOR_PROBES_PER_TABLE", 1000)
    assert sorted(actual) == sorted(
        nearest_neighbours(vectors_df, query_df, 10).collect()
    )
