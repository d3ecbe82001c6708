import numpy as np
import pytest

from tallyhouse.llm import vector_cores
from tallyhouse.llm._vectors import normalize_rows
from tallyhouse.llm.vector_cores import NO_CORE, find_dense_cores
from tests.llm import made_up

# One cluster holds a third of the vectors, twenty hold 1% each, and the rest are singletons.
CLUSTER_SIZES = [3000, *[90] * 20, *[1] * 4200]
CLUSTER_LABELS = np.repeat(np.arange(len(CLUSTER_SIZES)), CLUSTER_SIZES)


@pytest.fixture
def units(monkeypatch):
    monkeypatch.setattr(vector_cores, "REGION_VECTORS", 200)
    sample_normal = np.random.default_rng(0).standard_normal
    return normalize_rows(
        sample_normal((len(CLUSTER_SIZES), 24))[CLUSTER_LABELS]
        + 0.02 * sample_normal((len(CLUSTER_LABELS), 24))
    )


def make_single_group_df(spark, unit_vectors):
    embeddings_df = made_up.make_embeddings_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(unit_vectors.tolist())],
    )
    group_exprs = "7L AS group", f"{len(unit_vectors)} AS members"
    return embeddings_df.selectExpr(
        "embedding AS vector", "xxhash64(embedding) AS draw", *group_exprs
    )


def assign_cores(spark, unit_vectors):
    return find_dense_cores(
        make_single_group_df(spark, unit_vectors), len(unit_vectors), 0.93, crowd=24
    ).of(unit_vectors, np.full(len(unit_vectors), 7))


def test_finds_dense_clusters_regardless_of_relative_size(any_spark, units):
    cores = assign_cores(any_spark, units)
    recovered_clusters = [
        label
        for label in range(21)
        if (
            cores[CLUSTER_LABELS == label] == max(cores[CLUSTER_LABELS == label][0], 0)
        ).all()
    ]
    assert (
        0 in recovered_clusters
        and len(recovered_clusters) >= 19
        and (cores[CLUSTER_LABELS > 20] == NO_CORE).all()
    )
    for core in set(cores) - {NO_CORE}:
        assert (units[cores == core] @ units[cores == core].T).min() >= 0.93


def test_region_sizes_are_bounded_and_weights_sum_to_vector_count(spark, units):
    sample = vector_cores._sample_by_region(
        make_single_group_df(spark, units), 1 / 3, seed=0
    ).toPandas()
    assert sample.region.value_counts().max() < 1.25 * vector_cores.REGION_VECTORS
    assert sample.weight.sum() == pytest.approx(len(units), rel=0.1)


def test_keeps_only_largest_cores(spark, units, monkeypatch):
    monkeypatch.setattr(vector_cores, "MAX_CORES", 1)
    assert ((assign_cores(spark, units) != NO_CORE) == (CLUSTER_LABELS == 0)).all()
