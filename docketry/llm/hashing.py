"""Vectorized 64-bit hashing of byte ranges."""

import numpy as np

# Must be odd to be invertible modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class RangeHasher:
    """Computes position-independent polynomial hashes of byte ranges from prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``data[start:end]`` for each (start, end) pair."""
        size = len(data) + 1
        if len(self._powers) < size:
            self._powers = np.cumprod(np.full(size + size // 4, BASE, np.uint64))
            inverse = pow(BASE, -1, 1 << 64)
            self._inverses = np.cumprod(np.full_like(self._powers, inverse)) * BASE
        prefix_sums = np.zeros(size, np.uint64)
        np.add(data, 1, out=prefix_sums[1:], dtype=np.uint64)
        prefix_sums *= self._powers[:size]
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[ends] - prefix_sums[starts]
        hashes *= self._inverses[:size][starts]
        return hashes
