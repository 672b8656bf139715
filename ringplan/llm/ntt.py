"""Exact matching of integer blocks in windows, by convolution with number-theoretic transforms (Pollard 1971).

Residues are stored as doubles, centred on 0. Every sum of products stays below 2**53, so there is no rounding error,
and a transform takes only a few matrix multiplications. Each matrix column is an independent sequence.
"""

from functools import lru_cache

import numpy as np

# Primes below 2**25 that are congruent to 1 modulo `MAX_SIZE`.
PRIMES = (28_311_553, 26_214_401, 23_068_673, 13_631_489)
MAX_SIZE = 2**20
_RADIX = 32


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    multiples = np.rint(values * (1 / prime))
    multiples *= prime
    return np.subtract(values, multiples, out=multiples)


def _modular_powers(root: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, _reduce_mod(powers * pow(root, len(powers), prime), prime)]
        )
    return powers


class NumberTheoreticTransform:
    """An NTT for a fixed power-of-two size and prime. Spectra are permuted, so only this transform can invert them."""

    def __init__(self, size: int, prime: int):
        self._prime, self._stages = prime, []
        non_residue = next(
            candidate
            for candidate in range(2, prime)
            if pow(candidate, prime // 2, prime) != 1
        )
        while size > 1:
            radix, powers = min(size, _RADIX), _modular_powers(
                pow(non_residue, prime // size, prime), size, prime
            )
            digits, size = np.arange(radix), size // radix
            exponents = np.outer(digits, digits) % radix * size, np.outer(
                digits, np.arange(size)
            ).reshape(-1, 1)
            self._stages.append(
                [
                    [powers[sign * exponent] for exponent in exponents]
                    for sign in (1, -1)
                ]
            )

    def _mixed(self, values: np.ndarray, matrix: np.ndarray, span: int) -> np.ndarray:
        segments = values.reshape(len(values) // span, len(matrix), -1)
        return _reduce_mod(matrix @ segments, self._prime).reshape(values.shape)

    def _turned(self, values: np.ndarray, twiddles: np.ndarray) -> np.ndarray:
        if len(twiddles) <= _RADIX:
            return values
        segments = values.reshape(-1, len(twiddles), values.shape[1])
        return _reduce_mod(segments * twiddles, self._prime).reshape(values.shape)

    def _spectrum(self, values: np.ndarray) -> np.ndarray:
        for (matrix, twiddles), _ in self._stages:
            values = self._turned(self._mixed(values, matrix, len(twiddles)), twiddles)
        return values

    def convolve(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the column-wise cyclic convolution of two residue matrices."""
        values = _reduce_mod(self._spectrum(left) * self._spectrum(right), self._prime)
        for _, (matrix, twiddles) in reversed(self._stages):
            values = self._mixed(self._turned(values, twiddles), matrix, len(twiddles))
        return _reduce_mod(values * pow(len(values), -1, self._prime), self._prime)

    def squared_differences(
        self, blocks: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Compute each block's sum of squared differences from its window at every valid offset, modulo the prime."""
        blocks, windows, length = (
            _reduce_mod(blocks, self._prime),
            _reduce_mod(windows, self._prime),
            len(blocks),
        )
        kernels = np.zeros(windows.shape)
        prefix_sums = np.zeros((len(windows) + 1, windows.shape[1]))
        kernels[:length] = blocks[::-1]
        np.cumsum(_reduce_mod(windows**2, self._prime), axis=0, out=prefix_sums[1:])
        sum_squares = (
            prefix_sums[length:]
            - prefix_sums[:-length]
            + _reduce_mod(blocks**2, self._prime).sum(axis=0)
        )
        return _reduce_mod(
            sum_squares - 2 * self.convolve(kernels, windows)[length - 1 :], self._prime
        )


class BlockMatcher:
    """Locates blocks in windows, caching transforms for reuse."""

    def __init__(self) -> None:
        self._transform = lru_cache(maxsize=None)(NumberTheoreticTransform)

    def occurrences(
        self, blocks: np.ndarray, windows: np.ndarray, n_offsets: int
    ) -> np.ndarray:
        """Return whether each block of integers from 0 to 2**31 matches at each of its window's first `n_offsets`.

        The sum of squared differences is 0 only at a match. The few remaining candidate blocks are rechecked modulo
        additional primes until the product of the primes exceeds any possible sum, so the result is exact.
        """
        matches = np.ones((n_offsets, blocks.shape[1]), bool)
        candidates = slice(None)
        modulus = 1
        max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
        for prime in PRIMES:
            transform = self._transform(len(windows), prime)
            sums = transform.squared_differences(
                blocks[:, candidates], windows[:, candidates]
            )
            matches[:, candidates] &= sums[:n_offsets] == 0
            candidates = np.flatnonzero(matches.any(axis=0))
            modulus = modulus * prime
            if modulus > max_sum or not len(candidates):
                break
        return matches
