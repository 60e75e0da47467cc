"""Hashes of byte strings inside a buffer, vectorised with NumPy.

The hash of a string is a polynomial in its bytes modulo 2**64, mixed at the
end. Sums over a prefix of the buffer are kept, so the hash of any slice costs
one subtraction, wherever the slice stands.
"""

from __future__ import annotations

import numpy as np

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if n > len(_powers):
        size = max(n, 2 * len(_powers), 1 << 16)
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHashes:
    """Hashes of slices of one buffer; equal slices have equal hashes."""

    def __init__(self, buffer: np.ndarray) -> None:
        _grow(len(buffer) + 1)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(
            (buffer.astype(np.uint64) + np.uint64(1)) * _inverse_powers[: len(buffer)],
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every slice of ``length`` bytes, by its start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * _powers[:n])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])
