"""Tests that compare Chebyshev-filtered subspace iteration and whitening with a full eigendecomposition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm.chebyshev import compute_leading_eigenpairs
from millrace.llm.queries import embedding_whitening
from millrace.llm.whitening import deduplicate_vectors, fit_whitening, whiten
from tests.llm.support import write_corpus
from tests.support import data_dir, make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [float("nan")], [2.0, float("-inf")]]
SPECTRA = {
    "decaying": 1 / np.arange(1, 201),
    "flat": np.linspace(1.05, 0.95, 200),
    "flat above a zero": np.append(np.linspace(1.05, 0.95, 199), 0),
    "steep": 10.0 ** -np.arange(0, 400, 2),
    "one giant": np.append(1e7, np.linspace(2, 1, 199)),
    "low rank": np.append([5, 4, 3], np.zeros(197)),
    "wide cluster": np.append(np.ones(60), np.linspace(0.9, 0, 140)),
    "near cluster": np.append(1 + 1e-7 * np.arange(60)[::-1], np.linspace(0.9, 0, 140)),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return basis * eigenvalues @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_within_tolerance(name):
    eigenvalues = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenpairs = compute_leading_eigenpairs(
        matrix.__matmul__, len(eigenvalues), 4, spare=20, degree=10, tolerance=1e-13
    )
    np.testing.assert_allclose(
        eigenpairs.values, eigenvalues[:4], rtol=0, atol=1e-12 * eigenvalues[0]
    )
    np.testing.assert_allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors, np.eye(4), atol=1e-13
    )
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        <= 1e-13 * eigenvalues[0]
    )


def test_chebyshev_filter_needs_fewer_passes_than_power_iteration():
    eigenvalues = SPECTRA["flat"]
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    block_widths = []

    def multiply(block: np.ndarray) -> np.ndarray:
        block_widths.append(block.shape[1])
        return matrix @ block

    compute_leading_eigenpairs(
        multiply, len(eigenvalues), 4, spare=20, degree=10, tolerance=1e-13
    )
    assert (
        max(block_widths) == 24
        and len(block_widths) < math.log(1e-13, eigenvalues[24] / eigenvalues[3]) / 30
    )


def test_whitening_matches_full_eigendecomposition_with_large_mean(spark):
    points = 1e6 + np.random.default_rng(2).standard_normal(
        (600, 40)
    ) @ make_matrix_with_spectrum(np.linspace(3, 1, 40))
    rows = [*enumerate(points.tolist()), *enumerate(INVALID_VECTORS, 600)]
    vectors_df = make_df(
        spark,
        f"{VECTOR_SCHEMA}, whitened int, vector int",
        [(*row, 0, 7) for row in rows],
    ).repartition(5)
    model = fit_whitening(vectors_df, 3, spare=9, tile_values=1000)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    np.testing.assert_allclose(
        model.explained, variances[:-4:-1] / variances.sum(), rtol=1e-10
    )
    assert (
        model.count == 600 and model.residual <= 1e-13 and model.identity_error < 1e-12
    )

    actual = collect_sorted_rows(
        whiten(vectors_df, model), "vec_id", "whitened", "vector"
    )
    axes = axes[:, :-4:-1] * np.sign(np.sum(axes[:, :-4:-1] * model.axes, axis=0))
    expected = (points - points.mean(axis=0)) @ axes / np.sqrt(variances[:-4:-1])
    np.testing.assert_allclose([row[1] for row in actual[:600]], expected, atol=1e-8)
    assert [row[1:] for row in actual[600:]] == [(None, 7)] * len(INVALID_VECTORS)


@pytest.mark.parametrize(
    "points, components",
    [
        ([], 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[1.0, 2.0, 3.0], [3.0, 2.0, 1.0]], 1),
        ([[1.0], [0.0, 2.0], []], 2),
    ],
)
def test_drops_zero_variance_components(spark, points, components):
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(points))
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, 4))
    assert [
        len(values) for (values,) in collect_sorted_rows(whitened_df, "whitened")
    ] == [components] * len(points)


def test_fits_high_dimensional_vector_without_full_covariance_matrix(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate([[1.0, 0.0], [0.0, 1.0], [0.0] * 49_999 + [5.0]]),
    )
    model = fit_whitening(vectors_df, 4)
    assert model.axes.shape == (50_000, 2) and model.identity_error < 1e-12


def test_deduplication_ignores_trailing_zeros(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate([[1.0, 0.0], [1.0], [1.0], [0.0, 1.0], [0.0], []]),
    )
    assert collect_sorted_rows(deduplicate_vectors(vectors_df)) == [
        ([],),
        ([0.0, 1.0],),
        ([1.0],),
    ]


def test_embedding_whitening_matches_numpy_reference(spark, tmp_path):
    rows = pq.read_table(f"{data_dir('sf0.01')}/embeddings.parquet").to_pylist()
    rows += [{**rows[0], "vec_id": -i} for i in range(1, 200)]
    invalid_rows = [
        {"vec_id": 10**6 + i, "embedding": vector}
        for i, vector in enumerate(INVALID_VECTORS)
    ]
    actual = embedding_whitening(
        spark, write_corpus(tmp_path, embeddings=rows + invalid_rows)
    )
    assert actual.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
        "identity_error:double>"
    )
    actual = actual.toPandas().sort_values(["vec_id", "component"])

    x = np.floor(
        256
        * np.array(
            [row["embedding"] for row in sorted(rows, key=lambda row: row["vec_id"])]
        )
    ).astype(int)
    unique_vectors = np.unique(x, axis=0)
    n, (variances, axes) = len(unique_vectors), np.linalg.eigh(
        np.cov(unique_vectors.T, bias=True)
    )
    expected = (
        (x - unique_vectors.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained,
        np.tile(variances[:-5:-1] / variances.sum(), len(x)),
        rtol=1e-12,
    )
    assert (
        actual.deviation.tolist()
        == np.repeat(
            np.square(n * x - unique_vectors.sum(axis=0)).sum(axis=1), 4
        ).tolist()
    )
    assert set(actual.n) == {n} and actual.component.tolist() == [1, 2, 3, 4] * len(x)
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    rows = [(vec_id, [value, 1e15], 0) for vec_id, value in enumerate([-1e9, 0.0, 1e9])]
    result_df = embedding_whitening(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_sorted_rows(result_df, "vec_id", "deviation") == [
        (0, None),
        (1, 0),
        (2, None),
    ]
