"""Compare whitening and its exact eigenvalue solver with NumPy and exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from nightledger.llm import exact_eigen
from nightledger.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import collect_by_id

SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=6)
SPARSE_POINTS = arrays(
    np.int64, SHAPES, elements=st.sampled_from([0, 0, 0, 1, -1, 2, 10**9])
)


def compute_characteristic_polynomial(matrix):
    primes = exact_eigen.select_primes(matrix)
    residues = [exact_eigen.polynomial_modulo(matrix, prime) for prime in primes]
    return exact_eigen.chinese_remainder(residues, primes)


def faddeev_leverrier_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.identity(len(matrix), object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients[::-1]


def compute_eigenpairs(matrix):
    polynomial = compute_characteristic_polynomial(matrix)
    rank = exact_eigen.count_roots_above(polynomial, Fraction(0))
    roots = [exact_eigen.isolate_root(polynomial, n + 1) for n in range(rank)]
    groups = exact_eigen.group_roots(roots)
    eigenvectors = [
        vector for group in groups for vector in exact_eigen.null_vectors(matrix, group)
    ]
    return np.array(roots, float), np.array(eigenvectors).reshape(rank, len(matrix))


@given(SPARSE_POINTS)
@settings(deadline=None)
def test_polynomial_is_exact_and_eigenpairs_reconstruct_matrix(points):
    matrix = points.astype(object).T @ points.astype(object)
    assert compute_characteristic_polynomial(matrix) == faddeev_leverrier_polynomial(
        matrix
    )
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.identity(len(eigenvalues)), abs=1e-14
    )
    tolerance = 1e-14 * matrix.trace()
    assert eigenvectors.T * eigenvalues @ eigenvectors == pytest.approx(
        matrix.astype(float), abs=tolerance
    )


def test_eigenvalues_equal_in_double_precision_have_distinct_eigenvectors():
    large_value = 10**18
    eigenvalues, eigenvectors = compute_eigenpairs(
        np.array([[large_value, 1, 0], [1, large_value, 0], [0, 0, 3]], object)
    )
    sqrt_half = math.sqrt(0.5)
    assert eigenvalues.tolist() == [1e18, 1e18, 3]
    expected = np.array(
        [[sqrt_half, sqrt_half, 0], [sqrt_half, -sqrt_half, 0], [0, 0, 1]]
    )
    assert np.abs(eigenvectors @ expected.T) == pytest.approx(np.identity(3), abs=1e-15)


def make_embeddings_df(spark, embeddings, **columns):
    embedding_array = pa.array(embeddings, pa.list_(pa.float64()))
    ids = pa.array(range(len(embedding_array)), pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embedding_array, **columns})
    )


def brute_force_whitening(embeddings, n_components):
    """Return valid quantized points by ID and the fit's size, sums, eigenvalues and top eigenvectors."""
    points = {
        vec_id: tuple(math.floor(256 * entry) for entry in vector)
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(e is not None and math.isfinite(e) for e in vector)
    }
    distinct_points = np.array(list(set(points.values())), object)
    centered = (
        distinct_points * len(distinct_points) - distinct_points.sum(axis=0)
    ).astype(float) / len(distinct_points)
    eigenvalues, eigenvectors = np.linalg.eigh(
        centered.T @ centered / len(distinct_points)
    )
    return (
        points,
        len(distinct_points),
        distinct_points.sum(axis=0),
        eigenvalues[::-1],
        eigenvectors.T[::-1][:n_components],
    )


@pytest.mark.parametrize("offset", [0.0, 1e13])
def test_whitening_matches_brute_force(spark, offset):
    rng = np.random.default_rng(3)
    valid = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + offset).tolist()
    invalid = [None, [math.nan] * 6, [1.0, None] * 3, [-math.inf] * 6]
    embeddings = [*valid, *invalid, *[valid[0]] * 300]
    vectors = make_embeddings_df(
        spark, embeddings, deviation=["mine"] * 504, label=range(504)
    )
    model = fit_whitening(vectors.repartition(5), 4)
    points, n, sums, eigenvalues, components = brute_force_whitening(
        dict(enumerate(embeddings)), 4
    )
    signs = np.sign((components * model.components).sum(axis=1))
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-12
    assert model.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-12
    )

    rows_by_id = collect_by_id(whiten(vectors, model), "vec_id")
    assert rows_by_id.keys() == points.keys()
    for vec_id, row in rows_by_id.items():
        scaled_diff = np.array(points[vec_id], object) * n - sums
        assert (row.label, row.deviation) == (vec_id, scaled_diff @ scaled_diff)
        expected = (
            signs
            * (components @ scaled_diff.astype(float) / n)
            / np.sqrt(eigenvalues[:4])
        )
        assert row.whitened == pytest.approx(expected, abs=1e-10)


def test_model_is_independent_of_partitioning(spark):
    vectors = make_embeddings_df(
        spark, np.random.default_rng(5).normal(size=(300, 5)).tolist()
    )
    expected, actual = (
        fit_whitening(vectors.repartition(n_partitions), 5) for n_partitions in (1, 9)
    )
    assert (expected.components == actual.components).all() and (
        expected.variances == actual.variances
    ).all()


def test_handles_repeated_eigenvalues_short_vectors_and_zero_variance_directions(spark):
    vectors = make_embeddings_df(
        spark, [[1.0], [-1.0], [0.0, 1.0], [0.0, -1.0, 0.0], []]
    )
    model = fit_whitening(vectors, 4)
    assert model.explained.tolist() == [0.5, 0.5] and model.identity_error < 1e-14
    norms = [
        math.hypot(*row.whitened)
        for row in whiten(vectors, model).sort("vec_id").collect()
    ]
    assert norms == pytest.approx([math.sqrt(2.5)] * 4 + [0])


def test_values_outside_quantization_range_are_clipped(spark):
    vectors = make_embeddings_df(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 5.0]])
    model = fit_whitening(vectors, 2)
    assert len(model.variances) == 2 and model.identity_error < 1e-12
    deviations = [
        row.deviation for row in whiten(vectors, model).sort("vec_id").collect()
    ]
    assert deviations == [None, None, 1 + (9 * 256) ** 2]


@pytest.mark.parametrize("embeddings", [[], [None], [[0.5, 0.25]] * 2])
def test_fewer_than_two_distinct_vectors_have_no_components(spark, embeddings):
    vectors = make_embeddings_df(spark, embeddings)
    actual = (
        whiten(vectors, fit_whitening(vectors, 4))
        .select("whitened", "deviation")
        .collect()
    )
    assert actual == [([], 0) for vector in embeddings if vector]
