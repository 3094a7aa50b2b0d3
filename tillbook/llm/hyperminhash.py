"""HyperMinHash sketches: MinHash with 16 bits per bucket.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (TKDE 2022). The high bits of a hash
select a bucket. Each register encodes its bucket's minimum hash like a small float: the leading-zero
count and the ten bits after the first set bit. To support LSH banding of small sets, empty buckets are
densified by copying a non-empty bucket's register (Shrivastava, ICML 2017) and are flagged as such.
"""

import numpy as np

from tillbook.llm import hashing, ragged

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = np.uint16(2**15)

N_REGISTERS = 2**_BUCKET_BITS

# For each bucket, the fixed pseudo-random order in which donor buckets are probed during densification.
_DONOR_ORDER = (
    hashing.mix64(np.arange(N_REGISTERS**2, dtype=np.uint64))
    .reshape(N_REGISTERS, -1)
    .argsort(axis=1)
)
_DONOR_RANKS = np.ascontiguousarray(_DONOR_ORDER.argsort(axis=1).T, np.uint8)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. Each set must be sorted in ascending order."""
    rows = ragged.row_indices(offsets)
    buckets = hashes >> np.uint64(64 - _BUCKET_BITS)
    min_indices = np.flatnonzero(ragged.run_start_mask(rows, buckets))
    fraction, exponent = np.frexp(
        (hashes[min_indices] << np.uint64(_BUCKET_BITS) >> np.uint64(11)) / 2.0**53
    )
    mantissa = (fraction * 2 ** (_MANTISSA_BITS + 1)).astype(
        np.int32
    ) % 2**_MANTISSA_BITS

    registers = np.full((len(offsets) - 1, N_REGISTERS), _DENSIFIED_FLAG)
    registers[rows[min_indices], buckets[min_indices]] = (
        np.minimum(-exponent, _MAX_ZEROS) << _MANTISSA_BITS | mantissa
    )
    is_filled = registers < _DENSIFIED_FLAG
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        empty = np.flatnonzero(~is_filled[row])
        registers[row, empty] |= registers[
            row, _DONOR_ORDER[empty, _DONOR_RANKS[is_filled[row]].min(axis=0)[empty]]
        ]
    return registers


def estimate_jaccard(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each pair of non-empty sketches.

    Short registers can collide by chance, so the collisions expected between disjoint sets are subtracted.
    """
    n_matches = np.count_nonzero((first == second) & (first < _DENSIFIED_FLAG), axis=1)
    n_filled = np.count_nonzero((first & second) < _DENSIFIED_FLAG, axis=1)
    n_collisions = expected_collisions(first_sizes, second_sizes)
    return (n_matches - n_collisions) / (n_filled - n_collisions), n_filled


def expected_collisions(
    first_sizes: np.ndarray, second_sizes: np.ndarray
) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponential, with rate equal to the set size per bucket. The collision
    probability is the integral of the product of the two densities, weighted by the register's quantisation step.
    """
    totals, inverse = np.unique(first_sizes + second_sizes, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    survival = np.exp(-np.outer(totals / N_REGISTERS, lower_bounds))
    integrals = (survival - survival**2) @ (lower_bounds / 2**_MANTISSA_BITS)
    return first_sizes * second_sizes * (integrals / totals)[inverse]


def band_width(similarity: float, miss_rate: float = 1e-7) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate`` at ``similarity``, or 1."""
    widths = range(1, N_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (N_REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


def first_shared_band(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first matching band for each pair of sketches. Each pair must share at least one."""
    n_bands = N_REGISTERS // width
    matches = (first == second)[:, : n_bands * width]
    return np.logical_and.reduce(
        [matches[:, offset::width] for offset in range(width)]
    ).argmax(axis=1)
