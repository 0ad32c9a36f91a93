"""Whitening and exact eigenvalues against numpy, and odd rows."""

import numpy as np
import pytest

from tidewater.llm.spectrum import characteristic_polynomial, eigenvectors, greatest_roots
from tidewater.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int, row string"


def table(spark, vectors):
    return spark.createDataFrame([(at, vector, "x", 1, None) for at, vector in enumerate(vectors)], SCHEMA)


def test_exact_polynomial_and_repeated_roots(spark):
    assert characteristic_polynomial(spark, [[2, 1], [1, 2]]) == [1, -4, 3]
    matrix = [[5, 0, 0], [0, 5, 0], [0, 0, 1]]
    coefficients = characteristic_polynomial(spark, matrix)
    assert coefficients == [1, -11, 35, -25]
    roots = greatest_roots(coefficients, 5)
    assert [float(root) for root in roots] == [5, 5, 1]
    vectors = eigenvectors(matrix, roots)
    assert vectors @ vectors.T == pytest.approx(np.eye(3), abs=1e-14)
    assert np.array(matrix) @ vectors.T == pytest.approx(vectors.T * [5, 5, 1], abs=1e-13)


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_whitening_equals_numpy(spark, scale):
    draw = np.random.Generator(np.random.PCG64(5))
    clean = (draw.normal(size=(60, 6)) * [9, 7, 5, 3, 2, 1] * scale).astype(np.float32)
    odd = [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    rows = whiten(table(spark, [*clean.tolist(), *clean[:20].tolist(), *odd]), components=3).collect()
    assert len(rows) == 80
    x = np.floor(clean.astype(float) * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    whole = [[int(value) for value in vector] for vector in x]
    sums = [sum(column) for column in zip(*whole)]
    for row in rows:
        at = row.row.vec_id % 60
        assert np.abs(row.whitened) == pytest.approx(np.abs(want[at]), abs=1e-9)
        assert row.n == 60 and int(row.deviation) == sum((60 * v - s) ** 2 for v, s in zip(whole[at], sums))
        assert row.explained == pytest.approx(values[:-4:-1] / values.sum()) and row.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]):
        assert whiten(table(spark, vectors)).collect() == []
    flat = whiten(table(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()  # one dimension never changes
    assert sorted(round(row.whitened[0], 9) for row in flat) == [-1, 1] and len(flat[0].explained) == 1
