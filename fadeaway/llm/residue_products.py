"""Exact integer matrix multiplication at single-precision speed.

NumPy does not use BLAS for integers, and floating-point products introduce rounding errors. Modulo a small prime,
however, every partial sum is an integer that float32 represents exactly. The product is therefore computed modulo
several primes, and the signed result is reconstructed with Garner's algorithm for the Chinese remainder theorem.
"""

import math
from functools import cache

import numpy as np

# Upper bound on the magnitude of an inner product, so that the difference of two fits in 64 bits.
SCORE_LIMIT = 2**61
# Half of float32's exact integer range, so that modular reduction of a sum is also exact.
_EXACT_SUM_LIMIT = 2**23
# Longer vectors are multiplied in batches of this many components.
_COMPONENT_BATCH_SIZE = 512
_PRIME_LIMIT = 2048


@cache
def _get_candidate_primes(components: int) -> list[int]:
    """Return the odd primes, largest first, whose balanced residues give exact inner products at this dimension."""
    limit = min(2 * math.isqrt(_EXACT_SUM_LIMIT // (components + 1)), _PRIME_LIMIT)
    return [
        n
        for n in range(limit, 2, -1)
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    ]


def choose_primes(bound: float, components: int) -> list[int]:
    """Return the fewest primes that uniquely represent every value in ``[-bound, bound]``, with a 2x margin."""
    primes = _get_candidate_primes(min(components, _COMPONENT_BATCH_SIZE))
    return next(
        primes[:count]
        for count in range(1, len(primes))
        if math.prod(primes[:count]) > 4 * bound
    )


def _reduce_modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce integer values in place to balanced residues, with magnitude at most about ``prime / 2``."""
    multiples = values * np.float32(1 / prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
    return values


class ResidueMatrix:
    """A matrix of integer row vectors that caches its residues modulo each requested prime."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.longest = math.sqrt(
            np.square(vectors, dtype=float).sum(axis=1).max(initial=0)
        )
        self._residues = {}

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._residues:
            self._residues[prime] = (
                (self.vectors + prime // 2) % prime - prime // 2
            ).astype(np.float32)
        return self._residues[prime]


def _product_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = _reduce_modulo(
        left[:, :_COMPONENT_BATCH_SIZE] @ right[:, :_COMPONENT_BATCH_SIZE].T, prime
    )
    for start in range(_COMPONENT_BATCH_SIZE, left.shape[1], _COMPONENT_BATCH_SIZE):
        batch = slice(start, start + _COMPONENT_BATCH_SIZE)
        total = _reduce_modulo(total + left[:, batch] @ right[:, batch].T, prime)
    return total


def inner_products(left: ResidueMatrix, right: ResidueMatrix) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of ``left`` and ``right``. Missing components count as 0."""
    components = min(left.vectors.shape[1], right.vectors.shape[1])
    primes = choose_primes(left.longest * right.longest, components)
    digits = []
    for prime in primes:
        digit = _product_modulo(
            left.modulo(prime)[:, :components],
            right.modulo(prime)[:, :components],
            prime,
        )
        for lower_digit, radix in zip(digits, primes):
            digit -= lower_digit
            digit *= pow(radix, -1, prime)
            _reduce_modulo(digit, prime)
        digits.append(digit)
    # The digits are signed, so the mixed-radix reconstruction gives the signed result directly.
    scores = digits.pop().astype(np.int64)
    for digit, radix in reversed(list(zip(digits, primes))):
        scores *= radix
        scores += digit.astype(np.int64)
    return scores
