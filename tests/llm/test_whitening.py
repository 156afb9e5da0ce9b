"""Exact whitening against NumPy and hand-made matrices."""
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from riskflow.llm.whitening import (characteristic_polynomial, exact_scatter, largest_roots, null_vectors, on_grid,
                                    principal_components, whiten)

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def made_up(rng, n, d):
    return (rng.standard_normal((n, d)) * np.linspace(0.2, 1.5, d)).astype(np.float32)


def test_whitened_rows_equal_numpy(spark):
    vectors = made_up(np.random.default_rng(1), 300, 12)
    odd = [(900, None, "x", "y"), (901, [None] * 12, "x", "y"), (902, [float("nan")] * 12, "x", "y"),
           (903, [float("inf")] + [0.0] * 11, "x", "y"), (904, [], "x", "y"), (905, [1.0, 2.0], "x", "y")]
    table = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    table += [(None, vectors[0].tolist(), None, None), table[1]]
    found = whiten(spark.createDataFrame(table + odd, SCHEMA), 5).collect()
    x = np.floor(64 * np.array([r[1] for r in table])) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 5 * len(table)
    assert sorted({r.vec_id for r in found if r.vec_id is not None}) == list(range(300))
    by_id = {(r.vec_id, r.component): r for r in found}
    w = np.array([[by_id[i, c].whitened for c in range(1, 6)] for i in range(300)])
    expected = (x[:300] - x.mean(axis=0)) @ directions[:, :5] / np.sqrt(values[:5])
    expected *= np.sign((w * expected).sum(axis=0))
    assert np.allclose(w, expected, atol=1e-8)
    assert np.allclose([by_id[0, c].explained for c in range(1, 6)], values[:5] / values.sum(), rtol=1e-12)
    n, total = len(table), x.astype(np.int64).sum(axis=0)
    assert by_id[7, 1].deviation == Decimal(int(((n * x[7].astype(np.int64) - total) ** 2).sum()))
    everything = np.array([[r.whitened for r in sorted((q for q in found), key=lambda r: r.component) if r.component == c] for c in range(1, 6)])
    measured = np.abs(np.cov(everything, bias=True) - np.eye(5)).max()
    assert measured < 1e-9 and found[0].identity_error < 1e-9 and {r.n for r in found} == {n}


def test_polynomial_and_roots_of_a_matrix_with_known_eigenvalues(spark):
    # Eigenvalues 0, 5, 5 and 12 by construction, scaled by 4 to stay whole.
    h = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = (h.T @ np.diag([0, 5, 5, 12]) @ h).astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -88, 20 * 20 + 2 * 20 * 48, -20 * 20 * 48, 0]
    assert largest_roots(polynomial, 4, 10) == [(48 << 10, 1), (20 << 10, 2)]
    values, vectors = principal_components(spark, matrix, 4)
    assert values.tolist() == [48, 20, 20]
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(vectors @ matrix.astype(float), values[:, None] * vectors)


def test_components_of_nearly_equal_eigenvalues():
    """Two eigenvalues that agree to 14 digits: double precision would mix their directions."""
    big = 10 ** 14
    matrix = np.array([[big, 1, 0], [1, big, 0], [0, 0, 7]], object)
    a = 2 * big + 7
    polynomial = [1, -a, big * big - 1 + 14 * big, -7 * (big * big - 1)]
    (first, _), (second, _), (third, _) = largest_roots(polynomial, 3, 60)
    assert [Fraction(r, 1 << 60) for r in (first, second, third)] == [big + 1, big - 1, 7]
    assert np.allclose(np.abs(null_vectors(matrix, first, 60, 1)), [[0.5 ** 0.5, 0.5 ** 0.5, 0]], atol=1e-15)
    assert np.prod(np.sign(null_vectors(matrix, second, 60, 1)[0, :2])) == -1


@pytest.mark.parametrize("scale", [1.0, 1e12, 1e25])
def test_scatter_is_exact_at_any_size(scale):
    steps = on_grid(np.random.default_rng(3).standard_normal((50, 3)) * scale)
    whole = [[int(v) for v in row] for row in steps]
    assert exact_scatter(steps).tolist() == [[sum(r[i] * r[j] for r in whole) for j in range(3)] for i in range(3)]


def test_tables_without_variance(spark):
    for table in ([], [(1, [0.5, 0.5], "", "")], [(i, [0.5, -0.5], "", "") for i in range(5)]):
        assert whiten(spark.createDataFrame(table, SCHEMA)).count() == 0
    flat = whiten(spark.createDataFrame([(i, [0.5, float(i)], "", "") for i in range(5)], SCHEMA)).collect()
    assert len(flat) == 5 and {r.component for r in flat} == {1} and flat[0].explained == 1.0
