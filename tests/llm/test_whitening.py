import numpy as np
import pytest

from tallyhouse.llm import whitening
from tallyhouse.llm.jacobi_davidson import (
    SolverSettings,
    find_largest_eigenpairs,
    minres,
    tolerance,
)
from tallyhouse.llm.queries import whitened_embeddings, whitening_report
from tests.llm import made_up

SPECTRA = {
    "falling": 1 / np.arange(1, 401),
    "nearly flat": np.linspace(1, 0.9, 300),
    "ties": np.repeat([5.0, 3.0, 1.0], [3, 12, 200]),
    "low rank": np.repeat([2.0, 1.0, 0.0], [1, 2, 100]),
    "wide range": np.logspace(0, -40, 90),
    "tiny": np.array([2.0, 1.0]),
}


def make_symmetric_matrix(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )[0]
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def vectors_to_df(spark, vectors):
    return made_up.make_embeddings_df(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    )


@pytest.mark.parametrize(
    "search",
    [SolverSettings(), SolverSettings(guards=1, inner_steps=6, blocks_kept=4)],
    ids=["usual", "narrow"],
)
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name, search):
    eigenvalues = SPECTRA[name]
    matrix = make_symmetric_matrix(SPECTRA[name])
    eigenpairs = find_largest_eigenpairs(matrix.dot, len(eigenvalues), 8, search)
    max_error = 4 * tolerance(len(eigenvalues)) * eigenvalues[0]
    assert np.allclose(eigenpairs.values, eigenvalues[:8], rtol=0, atol=max_error)
    assert np.allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors,
        np.eye(len(eigenpairs.values)),
        rtol=0,
        atol=1e-14,
    )
    assert (
        np.linalg.norm(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values, axis=0
        ).max()
        <= max_error
    )


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = make_symmetric_matrix(np.linspace(-1, 2, 30))
    shifts = np.array([0.0, 0.5, 3.0])
    rhs_block = np.random.default_rng(2).standard_normal((30, 3)) * [1, 1, 0]
    solutions = minres(lambda block: matrix @ block - block * shifts, rhs_block, 5)
    for solution, rhs, shift in zip(solutions.T, rhs_block.T, shifts):
        shifted = matrix - shift * np.eye(30)
        krylov_basis = np.column_stack(
            [np.linalg.matrix_power(shifted, power) @ rhs for power in range(5)]
        )
        assert np.allclose(
            solution, krylov_basis @ np.linalg.lstsq(shifted @ krylov_basis, rhs)[0]
        )


def test_whitening_with_large_mean_matches_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(3)
    samples = np.round(
        rng.standard_normal((900, 20)) @ rng.standard_normal((20, 20)) * 100
    )
    samples[::3] = samples[0]
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = (samples - samples.mean(axis=0)) @ (eigenvectors / np.sqrt(eigenvalues))[
        :, :-5:-1
    ]

    embeddings_df = vectors_to_df(spark, (samples + 1e11).tolist())
    model = whitening.fit_whitening(embeddings_df, components=4)
    whitened_df = whitening.whiten(embeddings_df, model)
    actual = np.array([row.whitened for row in whitened_df.orderBy("vec_id").collect()])
    assert np.allclose(
        actual * np.sign(actual[1] * expected[1]), expected, rtol=0, atol=1e-7
    )
    assert (
        np.allclose(
            model.explained, eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
        )
        and model.rows == 900
    )
    assert whitening.identity_error(whitened_df, 4) < 1e-12


def test_new_embeddings_are_whitened_with_saved_model(spark, tmp_path):
    vectors = np.random.default_rng(4).standard_normal((60, 3)) * [1, 2, 3]
    reports = {}
    for scale in (1, 2):
        scaled = vectors.mean(axis=0) + scale * (vectors - vectors.mean(axis=0))
        vectors_to_df(spark, scaled.tolist()).select(
            "vec_id", "embedding"
        ).write.parquet(f"{tmp_path}/{scale}/embeddings.parquet")
        report = whitened_embeddings(
            spark, f"{tmp_path}/{scale}", 2, f"{tmp_path}/model.json"
        )
        reports[scale] = report.orderBy("vec_id", "component").toPandas()
    assert len(reports[1]) == 120 and np.allclose(
        reports[2].whitened, 2 * reports[1].whitened
    )
    assert np.allclose(reports[1].identity_error, 0) and np.allclose(
        reports[2].identity_error, 3
    )


@pytest.mark.parametrize(("dimensions", "components"), [(5, 2), (5, 0), (0, 0)])
def test_saved_model_round_trips_exactly_and_is_not_overwritten(
    spark, tmp_path, dimensions, components
):
    sample_uniform = np.random.default_rng(5).random
    path = str(tmp_path / "model.json")
    model = whitening.Whitening(
        7,
        sample_uniform(dimensions) * 1e300,
        0.1,
        sample_uniform(components),
        sample_uniform((dimensions, components)),
    )
    with pytest.raises(FileNotFoundError):
        whitening.Whitening.load(spark, path)
    model.save(spark, path)
    assert all(
        map(
            np.array_equal,
            vars(whitening.Whitening.load(spark, path)).values(),
            vars(model).values(),
        )
    )
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, path)


def test_edge_case_rows(spark):
    collinear_vectors = [[0.0, 0.0], [0.0, 0.0], [6.0, -8.0], [6.0, -8.0]]
    invalid_vectors = [
        vector for vector in made_up.INVALID_VECTORS if vector != [0, 0]
    ] + [[1.0] * 5000]
    embeddings_df = vectors_to_df(
        spark, collinear_vectors + invalid_vectors
    ).selectExpr("*", "0 AS whitened", "0 AS vector", "0 AS count")
    model = whitening.fit_whitening(embeddings_df)
    result = whitening.whiten(embeddings_df, model)
    assert result.columns == embeddings_df.columns and np.allclose(
        [model.variances, model.explained], [[25], [1]]
    )
    expected = [pytest.approx([value]) for value in (1, 1, -1, -1)] + [None] * len(
        invalid_vectors
    )
    assert [row.whitened for row in result.orderBy("vec_id").collect()] == expected


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]] * 7], ids=["empty", "unusable", "all equal"]
)
def test_zero_variance_yields_no_components(spark, vectors):
    assert (
        whitening_report(
            vectors_to_df(spark, vectors).select("vec_id", "embedding"), 8
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        (
            [[1, 2], [1, 2], [4, 8], None, [], [None, 1], [1, 2, 3]],
            [(3, 45), (3, 45), (3, 180), *[(3, None)] * 4],
        ),
        ([[2**60, 0], [2**60 + 1, 0]], [(2, 1), (2, 1)]),
        ([[-(2**40), 0], [0, 0], [2**40, 0]], [(3, None), (3, 0), (3, None)]),
        ([None], [(0, None)]),
        ([], []),
    ],
    ids=["odd rows", "beyond a double", "beyond a long", "no vector", "no row"],
)
def test_deviations_are_exact_or_null(spark, vectors, expected):
    embeddings_df = spark.createDataFrame(
        [(vector, "mine") for vector in vectors], "embedding array<long>, n string"
    )
    assert (
        whitening.with_deviations(embeddings_df.coalesce(1), 2)
        .select("n", "deviation")
        .collect()
        == expected
    )
