"""Vectorised 64-bit hashing that is deterministic across machines and runs."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = values + _INCREMENT
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of values into an order-sensitive hash."""
    return mix64(first * _INCREMENT + second)
