"""Exact eigenvalues, and eigenvectors to double precision, of a symmetric integer matrix without negative eigenvalues.

The characteristic polynomial is computed modulo many primes, each by reduction to Hessenberg form, and put
together by the Chinese remainder theorem. All its roots are real, so the number of roots above a point is
the number of sign changes in the coefficients after a shift to that point (Descartes' rule is exact then).
Bisection on that number gives each root, repeated ones included, to any precision. An eigenvector spans the
null space of the matrix less its root, which inverse iteration finds in long decimal arithmetic.

The matrix has one row per dimension of the vectors, so its size doesn't grow with their number. The primes are
dealt over Spark tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_PRIMES_BELOW = 1 << 31  # products of two residues fit a signed 64-bit integer
_PRIMES_PER_TASK = 16


def primes(count: int) -> np.ndarray:
    """The ``count`` greatest primes below 2^31, by a sieve over the last numbers of that range."""
    width = 1 << 12
    small = np.ones(math.isqrt(_PRIMES_BELOW) + 1, dtype=bool)
    small[:2] = False
    for n in range(2, math.isqrt(len(small)) + 1):
        small[n * n::n] = False
    while True:
        first, left = _PRIMES_BELOW - width, np.ones(width, dtype=bool)
        for n in np.flatnonzero(small):
            left[-first % n::n] = False
        if left.sum() >= count:
            return first + np.flatnonzero(left)[::-1][:count]
        width *= 2


def _inverse(values: np.ndarray, prime: np.ndarray) -> np.ndarray:
    """Inverses modulo each prime (0 stays 0), by Fermat's little theorem."""
    result, power, left = np.ones_like(values), values % prime, prime - 2
    while left.any():
        result = np.where(left & 1, result * power % prime, result)
        power, left = power * power % prime, left >> 1
    return result


def modular_polynomials(matrices: np.ndarray, prime: np.ndarray) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial of ``matrices[i]`` modulo ``prime[i]``."""
    h, size, every = matrices.copy(), matrices.shape[1], np.arange(len(prime))
    p2, p3 = prime[:, None], prime[:, None, None]
    for at in range(1, size - 1):
        # Bring a non-zero entry below the diagonal into place, then clear the column under it.
        pivot = at + np.argmax(h[:, at:, at - 1] != 0, axis=1)
        h[every, at], h[every, pivot] = h[every, pivot], h[every, at]
        h[every, :, at], h[every, :, pivot] = h[every, :, pivot], h[every, :, at]
        factor = h[:, at + 1:, at - 1] * _inverse(h[:, at, at - 1], prime)[:, None] % p2
        h[:, at + 1:] = (h[:, at + 1:] - factor[:, :, None] * h[:, at, None] % p3) % p3
        h[:, :, at] = (h[:, :, at] + (h[:, :, at + 1:] * factor[:, None] % p3).sum(axis=2)) % p2
    found = np.zeros((len(prime), size + 1, size + 1), dtype=np.int64)  # of each leading block
    found[:, 0, 0] = 1
    for k in range(size):
        found[:, k + 1, 1:] = found[:, k, :-1]
        path = np.ones_like(prime)
        for row in range(k, -1, -1):
            found[:, k + 1] = (found[:, k + 1] - (h[:, row, k] * path % prime)[:, None] * found[:, row] % p2) % p2
            path = path * h[:, row, row - 1] % prime
    return found[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, greatest power first, of the polynomial whose roots are ``matrix``'s eigenvalues."""
    size, trace = len(matrix), sum(row[n] for n, row in enumerate(matrix))
    # No coefficient exceeds that of (x + mean eigenvalue)^size, whose coefficients add up to this.
    bits = 2 + size * (1 + trace // size).bit_length()
    chosen = [int(p) for p in primes(bits // 30 + 1)]
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = np.array(shared.value, dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, _PRIMES_PER_TASK):
                prime = batch.column(0).to_numpy()[at:at + _PRIMES_PER_TASK]
                residues = modular_polynomials(np.stack([(entries % int(p)).astype(np.int64) for p in prime]), prime)
                yield pa.RecordBatch.from_arrays([pa.array(prime), pa.array(list(residues), pa.list_(pa.int64()))],
                                                 names=["prime", "residues"])

    tasks = -(-len(chosen) // _PRIMES_PER_TASK)
    numbers = spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(tasks)
    product, total = math.prod(chosen), [0] * (size + 1)
    for prime, residues in numbers.mapInArrow(reduce, "prime long, residues array<long>").collect():
        others = product // prime
        unit = others * pow(others, -1, prime)
        total = [have + unit * residue for have, residue in zip(total, residues, strict=True)]
    return [value - product if (value := t % product) > product // 2 else value for t in reversed(total)]


def _roots_above(coefficients: list[int], point: int) -> int:
    """Number of roots above ``point``, repeated ones counted each time."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for at in range(1, end):
            shifted[at] += point * shifted[at - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def greatest_roots(coefficients: list[int], count: int, precision: int = 128) -> list[Fraction]:
    """The ``count`` greatest positive roots, falling, as far as there are so many. The greatest has about
    ``precision`` right bits, and all have the same absolute error."""
    limit = max(0, -coefficients[1])  # the sum of all roots
    scale = max(0, precision - limit.bit_length())
    scaled = [value << (scale * power) for power, value in enumerate(coefficients)]
    positive, top, found = _roots_above(scaled, 0), (limit << scale) + 1, []
    for rank in range(1, min(count, positive) + 1):
        low, high, above_low, above_high = 0, top, positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:
                # With one root left in between, the polynomial's sign tells on which side of it we are.
                value = 0
                for coefficient in scaled:
                    value = value * middle + coefficient
                above = above_low if value and (value < 0) == (above_low % 2 == 1) else above_high
            else:
                above = _roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(Fraction(2 * low + 1, 2 << scale))
    return found


def _solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves matrix * x = b for any b, by elimination with row exchanges. A zero pivot, as singular matrices
    have, counts as a very small one."""
    a, size, order = matrix.copy(), len(matrix), np.arange(len(matrix))
    tiny = max(abs(a.ravel())) * Decimal(10) ** -60
    for k in range(size):
        best = k + int(np.argmax(abs(a[k:, k])))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for k in range(size):
            x[k + 1:] -= a[k + 1:, k] * x[k]
        for k in reversed(range(size)):
            x[k] /= a[k, k]
            x[:k] -= a[:k, k] * x[k]
        return x

    return solve


def eigenvectors(matrix: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector per root, as rows, at right angles to each other also where roots are equal. The entry
    of greatest size is positive."""
    found: list[np.ndarray] = []
    with localcontext(prec=90):
        entries = np.array([[Decimal(value) for value in row] for row in matrix], dtype=object)
        for rank, root in enumerate(roots):
            shifted = entries.copy()
            shifted[np.diag_indices(len(matrix))] -= Decimal(root.numerator) / Decimal(root.denominator)
            solve = _solver(shifted)
            start = np.random.Generator(np.random.PCG64(rank)).integers(1, 1000, len(matrix))
            vector = np.array([Decimal(int(value)) for value in start], dtype=object)
            for _ in range(4):
                vector = solve(vector)
                for _ in range(2):
                    for other in found:
                        vector = vector - other * (other @ vector)
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector * (1 if vector[np.argmax(abs(vector))] > 0 else -1))
    return np.array(found, dtype=float).reshape(len(found), len(matrix))
