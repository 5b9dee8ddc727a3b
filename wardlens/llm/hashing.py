"""Vectorised 64-bit hashes."""

import numpy as np

# Odd multipliers with well-distributed bits: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIER_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Hash an unsigned integer array along its last axis, returning one hash per row."""
    hashes = np.ones(values.shape[:-1], np.uint64)
    for column in range(values.shape[-1]):
        hashes += values[..., column]
        hashes *= np.uint64(GOLDEN_GAMMA)
        hashes ^= hashes >> 32
    return hashes


class RangeHasher:
    """Polynomial rolling hash of arbitrary ranges of a sequence, in O(1) per range. Caches power tables between calls."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        size = len(symbols)
        if len(self._powers) < size:
            self._powers, self._inverse_powers = (
                np.full(size + size // 4, base, np.uint64).cumprod()
                for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 1 << 64))
            )
        prefix_sums = np.ones(size + 1, np.uint64)
        prefix_sums[1:] += symbols
        prefix_sums[1:] *= self._powers[:size]
        prefix_sums.cumsum(out=prefix_sums)
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
