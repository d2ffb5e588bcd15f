"""Eigendecomposition of a symmetric integer matrix via its characteristic polynomial.

The polynomial is exact, so repeated and zero eigenvalues are detected reliably and small
eigenvalues are as accurate as large ones. Matrices are NumPy arrays of Python integers, and
polynomials are coefficient lists in ascending order of degree. Each expensive step operates on a
subset of the work (a batch of primes, one root or one group of roots) so it can run as a task.
"""

import math
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import pairwise

import numpy as np

# For primes below this limit, a sum of 4,096 products of residues fits in 64 bits.
PRIME_LIMIT = 1 << 25
MAX_SIZE = 4096

# Root precision in bits. Roots that agree to half this precision are grouped together.
ROOT_BITS = 128
SOLVER_DIGITS = 100
INVERSE_ITERATIONS = 3


def select_primes(matrix: np.ndarray) -> list[int]:
    """Select enough primes to reconstruct the characteristic polynomial of ``matrix``.

    The matrix must be positive semidefinite. The coefficients are sums of principal minors, each
    bounded by the product of its diagonal entries.
    """
    bound = 2 * math.prod(1 + matrix.diagonal())
    product = 1
    primes = []
    for prime in _descending_primes():
        if product > bound:
            break
        primes.append(prime)
        product *= prime
    return primes


def _descending_primes() -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(PRIME_LIMIT) + 1, 2)
    return (
        n for n in range(PRIME_LIMIT - 1, PRIME_LIMIT // 2, -2) if (n % divisors).all()
    )


def hessenberg_form(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``matrix`` to upper Hessenberg form by similarity transforms modulo ``prime``."""
    reduced = (matrix % prime).astype(np.int64)
    for row in range(1, len(reduced) - 1):
        candidates = row + np.flatnonzero(reduced[row:, row - 1])
        if not len(candidates):
            continue
        if (pivot := candidates[0]) != row:
            reduced[[row, pivot]] = reduced[[pivot, row]]
            reduced[:, [row, pivot]] = reduced[:, [pivot, row]]
        submatrix = reduced[row + 1 :, row - 1 :]
        factors = submatrix[:, 0] * pow(int(reduced[row, row - 1]), -1, prime) % prime
        submatrix -= factors[:, None] * reduced[row, row - 1 :]
        submatrix -= submatrix // prime * prime
        reduced[:, row] = (reduced[:, row] + reduced[:, row + 1 :] @ factors) % prime
    return reduced


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo ``prime`` by recurrence on leading blocks."""
    reduced = hessenberg_form(matrix, prime)
    size = len(matrix)
    polys = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    polys[0, 0] = 1
    for col in range(size):
        subdiag_products[:col] = subdiag_products[:col] * reduced[col, col - 1] % prime
        weights = subdiag_products[: col + 1] * reduced[: col + 1, col] % prime
        polys[col + 1, 1:] = polys[col, :-1]
        polys[col + 1] = (polys[col + 1] - weights @ polys[: col + 1]) % prime
    return polys[size].tolist()


def chinese_remainder(
    residues: Sequence[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the integers of smallest absolute value from one list of residues per prime."""
    values, modulus = [0] * len(residues[0]), 1
    for row, prime in zip(residues, primes):
        inverse = pow(modulus, -1, prime)
        values = [
            v + modulus * ((r - v % prime) * inverse % prime)
            for v, r in zip(values, row)
        ]
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots greater than ``point``, with multiplicity.

    All roots are real, so Descartes' rule of signs is exact for the shifted polynomial.
    """
    degree, (numerator, denominator) = len(polynomial) - 1, point.as_integer_ratio()
    shifted = [
        coeff * denominator ** (degree - power)
        for power, coeff in enumerate(polynomial)
    ]
    for min_power in range(degree if numerator else 0):
        for power in reversed(range(min_power, degree)):
            shifted[power] += numerator * shifted[power + 1]
    return sum(a != b for a, b in pairwise(coeff > 0 for coeff in shifted if coeff))


def _sign_at(polynomial: Sequence[int], point: Fraction) -> int:
    value, scale = 0, 1
    for coeff in reversed(polynomial):
        value = value * point.numerator + coeff * scale
        scale = scale * point.denominator
    return (value > 0) - (value < 0)


def isolate_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Find the ``rank``-th largest root. It must be positive, and all roots must be non-negative.

    Bisects using root counts until the interval contains only this root, then switches to sign
    tests. A repeated root cannot be isolated, so it is refined to the same precision by counting.
    """
    low = Fraction(0)
    high = Fraction(1 << abs(polynomial[-2]).bit_length())
    n_above_low = count_roots_above(polynomial, low)
    n_above_high = 0
    while (high - low) * 2**ROOT_BITS > high:
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above_mid = count_roots_above(polynomial, mid)
        else:
            n_above_mid = (
                rank if _sign_at(polynomial, mid) == (-1) ** rank else rank - 1
            )
        if n_above_mid >= rank:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return high


def group_roots(roots: Sequence[Fraction]) -> list[list[Fraction]]:
    """Group roots, sorted descending, that are too close for inverse iteration to separate."""
    groups = []
    for root in roots:
        if groups and (groups[-1][-1] - root) * 2 ** (ROOT_BITS // 2) < root:
            groups[-1].append(root)
        else:
            groups.append([root])
    return groups


def null_vectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> list[list[float]]:
    """Compute orthonormal eigenvectors for one group from ``group_roots``.

    Uses inverse iteration: solving with ``matrix - root * I`` amplifies a vector's component in
    its null space. Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    rng = random.Random(0)
    vectors = []
    with localcontext(prec=SOLVER_DIGITS):
        for i, root in enumerate(roots):
            if not i or root != roots[i - 1]:
                shift = Decimal(root.numerator) / root.denominator
                lu, perm = _lu_factorize(
                    matrix - np.identity(size, object) * shift, shift
                )
            vector = np.array([Decimal(rng.gauss()) for _ in range(size)])
            for _ in range(INVERSE_ITERATIONS):
                vector = _solve(lu, vector[perm])
                for basis_vector in vectors:
                    vector -= (basis_vector @ vector) * basis_vector
                vector /= (vector @ vector).sqrt()
            vectors.append(vector if max(vector, key=abs) > 0 else -vector)
    return np.array(vectors, float).tolist()


def _lu_factorize(lu: np.ndarray, magnitude: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Factorize in place, returning the LU factors and the row permutation.

    Near-zero pivots are replaced with a small epsilon relative to ``magnitude``.
    """
    perm = np.arange(len(lu))
    epsilon = magnitude.scaleb(-SOLVER_DIGITS * 2 // 3)
    for row in range(len(lu)):
        pivot = row + np.abs(lu[row:, row]).argmax()
        lu[[row, pivot]], perm[[row, pivot]] = lu[[pivot, row]], perm[[pivot, row]]
        if abs(lu[row, row]) < epsilon:
            lu[row, row] = epsilon
        lu[row + 1 :, row] /= lu[row, row]
        lu[row + 1 :, row + 1 :] -= np.outer(lu[row + 1 :, row], lu[row, row + 1 :])
    return lu, perm


def _solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
