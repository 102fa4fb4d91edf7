"""Test whitening against a double-precision NumPy reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import eigen
from linkloom.llm.whitening import fit_whitening, identity_error, whiten
from tests.support import create_df

SPECTRA = {
    "spread": np.linspace(1, 3, 64),
    "all equal": np.ones(30),
    "closer than single precision": np.r_[
        1 + 1e-9 * np.arange(20), np.linspace(0.1, 0.5, 20)
    ],
    "clusters within a cluster": (
        1 + 1e-5 * np.arange(5)[:, None] + 1e-11 * np.arange(4)
    ).ravel(),
    "eighteen decades": np.logspace(0, -18, 64),
    "low rank": np.r_[1, 2, 3, np.zeros(40)],
    "beyond single range": np.linspace(1, 3, 8) * 1e250,
    "zero": np.zeros(4),
    "one dimension": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def table(spark, vectors):
    df = create_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.withColumns(dict.fromkeys(["vector", "size", "whitened"], F.lit("mine")))


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = eigen.compute_eigenpairs(matrix)
    tolerance = 1e-14 * SPECTRA[name].max()
    assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-14
    )


def test_refinement_separates_eigenvectors_unresolved_in_single_precision():
    matrix, basis = make_matrix_with_spectrum(np.array([2 + 2e-9, 2 + 1e-9, 2, 1]))
    approx_vectors = eigen.approximate_eigenvectors(matrix)
    assert (
        approx_vectors.dtype == np.float32
        and np.abs(basis[:, 0] @ approx_vectors).max() < 0.999
    )
    assert np.abs(
        basis.T @ eigen.refine_eigenvectors(matrix, approx_vectors)[1]
    ) == pytest.approx(np.eye(4), abs=1e-5)


def test_whitening_matches_numpy_with_large_offset_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    valid_vectors = (
        np.rint(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 100) + 1e9
    )
    valid_vectors = np.vstack(
        [valid_vectors, np.repeat(valid_vectors[:1], 200, axis=0)]
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 100_000,
        *([1.0] * 11 + [value] for value in (None, np.nan, -np.inf, 1e200)),
    ]
    df = table(spark, valid_vectors.tolist() + invalid_vectors)

    model = fit_whitening(df, components=5)
    eigenvalues, axes = (
        arr[..., :-6:-1]
        for arr in np.linalg.eigh(np.cov((valid_vectors - 1e9).T, bias=True))
    )
    assert model.moments.count == 600 and model.variances == pytest.approx(
        eigenvalues, rel=1e-12
    )
    assert model.explained == pytest.approx(
        eigenvalues / valid_vectors.var(axis=0).sum(), rel=1e-9
    )

    whitened_df = whiten(df, model)
    actual = whitened_df.orderBy("vec_id").collect()
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0))
        @ axes
        / np.sqrt(eigenvalues)
        * np.sign(np.diag(axes.T @ model.axes))
    )
    assert np.array([row.whitened for row in actual[:600]]) == pytest.approx(
        expected, abs=1e-8
    )
    assert [row.whitened for row in actual[600:]] == [None] * len(invalid_vectors)
    assert {(row.vector, row.size) for row in actual} == {("mine", "mine")}
    assert (
        identity_error(whitened_df, model)
        < 1e-12
        < identity_error(whitened_df.filter("vec_id < 300"), model)
    )


@pytest.mark.parametrize(
    ("vectors", "widths"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[1.0, 2.0]], [0]),
        ([[0.1, 1e6 / 3]] * 7, [0] * 7),
        ([[0.0, 0.0, 1.0], [1.0, 2.0, 1.0], [3.0, 6.0, 1.0]], [1, 1, 1]),
        (
            [
                [1.0],
                [2.0],
                [None, 1.0],
                [None, 2.0],
                [np.nan, 1.0],
                [1.0, 2.0],
                [2.0, 1.0],
            ],
            [1, 1] + [None] * 5,
        ),
    ],
)
def test_drops_zero_variance_components(spark, vectors, widths):
    df = table(spark, vectors)
    whitened_df = whiten(df, fit_whitening(df)).orderBy("vec_id")
    assert [
        row[0] for row in whitened_df.select(F.array_size("whitened")).collect()
    ] == widths
