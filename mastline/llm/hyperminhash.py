"""Vectorized HyperMinHash sketches (Yu and Weber, 2020) for sets of 64-bit hashes.

The top bits of a hash select a bucket, and each bucket stores its minimum in a floating-point encoding: six bits
for the leading zero count and ten for the mantissa. This takes a quarter of the space of standard MinHash but
introduces random collisions, so the estimator subtracts the expected collision count.
"""

from __future__ import annotations

import numpy as np

from mastline.llm.arrays import GOLDEN, RaggedArray, mix64, run_start_mask

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# Number of hash bits that a float64 can represent exactly.
_VALUE_BITS = 53


def compute_registers(sorted_hashes: RaggedArray) -> np.ndarray:
    """Compute one row of 16-bit registers per list of hashes. Each list must be sorted in ascending order."""
    register_indices = sorted_hashes.owners() * BUCKETS + (
        sorted_hashes.values >> 64 - BUCKET_BITS
    ).astype(np.int64)
    min_indices = np.flatnonzero(run_start_mask(register_indices))
    values = sorted_hashes.values[min_indices] << BUCKET_BITS >> 64 - _VALUE_BITS
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(sorted_hashes.sizes), BUCKETS), EMPTY_REGISTER, np.uint16)
    registers.put(
        register_indices[min_indices], (leading_zeros + 1) << MANTISSA_BITS | mantissa
    )
    return registers


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of ``band_width`` compressed registers to a 64-bit key."""
    n_bands = BUCKETS // band_width
    densified = _densify(registers)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN
    for offset in range(0, n_bands * band_width, n_bands):
        keys = mix64(keys + densified[:, offset : offset + n_bands])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and number of buckets used for every left-right sketch pair."""
    both_empty = (left == EMPTY_REGISTER).astype(np.float32) @ (
        right == EMPTY_REGISTER
    ).astype(np.float32).T
    matches = (
        np.array([(right == sketch).sum(axis=1, dtype=np.uint16) for sketch in left])
        - both_empty
    )
    # Two unrelated minima collide when they have the same leading zero count and the same mantissa.
    collisions = (
        BUCKETS
        * (
            _leading_zero_probabilities(left_sizes)
            @ _leading_zero_probabilities(right_sizes).T
        )
        / (1 << MANTISSA_BITS)
    )
    used_buckets = BUCKETS - both_empty
    return (matches - collisions) / (used_buckets - collisions), used_buckets


def _leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """For each set size, return the probability that a bucket's minimum has 0, 1, 2, ... leading zeros."""
    thresholds = 0.5 ** np.arange(_VALUE_BITS + 1) / BUCKETS
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-thresholds))), axis=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence (Shrivastava, 2017).

    Without densification, short texts would share band keys just because the same buckets are empty.
    """
    buckets = np.arange(BUCKETS, dtype=np.uint64)
    densified = registers | buckets << 16
    rows, empty_buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        found = registers[rows, source_buckets[empty_buckets]] != EMPTY_REGISTER
        densified[rows[found], empty_buckets[found]] = densified[
            rows[found], source_buckets[empty_buckets[found]]
        ]
        rows = rows[~found]
        empty_buckets = empty_buckets[~found]
    return densified


_DENSIFICATION_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort(axis=0)
    .astype(np.uint8)
)
