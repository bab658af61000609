"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

The leading bits of a hash select a bucket. Each bucket's register encodes its minimum hash like a
floating-point number: a leading-zero count and a few mantissa bits, using 16 bits instead of 64. Short
texts leave buckets empty. Densification fills them from other buckets, in the same probe order for all
texts (Shrivastava, 2017), so that registers match at a rate equal to the sets' Jaccard similarity.
"""

from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from onefold.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    mix64,
)

_BUCKET_BITS = 8
_ZERO_COUNT_BITS = 5
_MANTISSA_BITS = 10
BUCKETS = 1 << _BUCKET_BITS

# The top bit marks a register filled by densification.
_DENSIFIED_FLAG = 1 << (_ZERO_COUNT_BITS + _MANTISSA_BITS)
_REGISTER_BYTES = 2


def compute_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per sorted set of 64-bit hashes. The row for an empty set is undefined."""
    sizes = np.array([len(hashes) for hashes in hash_sets])
    hashes = np.concatenate(hash_sets)
    register_indices = offsets_to_parent_indices(
        lengths_to_offsets(sizes)
    ) * BUCKETS + (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    min_indices = np.flatnonzero(is_run_start(register_indices))

    fraction, exponent = np.frexp(
        ((hashes[min_indices] << _BUCKET_BITS) >> 11 | 1) / 2.0**53
    )
    leading_zeros = np.minimum(-exponent, (1 << _ZERO_COUNT_BITS) - 1)
    sparse_registers = np.full(len(hash_sets) * BUCKETS, _DENSIFIED_FLAG, np.uint16)
    sparse_registers[register_indices[min_indices]] = (
        leading_zeros << _MANTISSA_BITS
        | ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    )

    registers = sparse_registers.copy()
    empty_indices = np.flatnonzero(
        (sparse_registers == _DENSIFIED_FLAG) & np.repeat(sizes > 0, BUCKETS)
    )
    for probe_offsets in _densification_offsets():
        probed_values = sparse_registers[
            empty_indices + probe_offsets[empty_indices % BUCKETS]
        ]
        registers[empty_indices] = probed_values | _DENSIFIED_FLAG
        empty_indices = empty_indices[probed_values == _DENSIFIED_FLAG]
    return registers.reshape(len(hash_sets), BUCKETS)


def band_key(registers: Column, band: Column, rows_per_band: int) -> Column:
    """Hash one LSH band of `rows_per_band` registers from a serialized sketch."""
    band_bytes = rows_per_band * _REGISTER_BYTES
    return F.xxhash64(band, F.substring(registers, band * band_bytes + 1, band_bytes))


def choose_bands(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) with a false negative rate <= `miss_rate` at `similarity`."""
    for rows_per_band in range(16, 0, -1):
        for num_bands in range(1, BUCKETS // rows_per_band + 1):
            if (1 - similarity**rows_per_band) ** num_bands <= miss_rate:
                return num_bands, rows_per_band
    raise ValueError(
        f"{BUCKETS} registers cannot find pairs of similarity {similarity} that surely."
    )


class Sketches:
    """Sketches of non-empty sets with known cardinalities, prepared for similarity estimation."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray):
        self._registers = registers
        self._rates = sizes / BUCKETS
        self._filled = np.packbits(registers < _DENSIFIED_FLAG, axis=1).view(np.uint64)

    def jaccard(
        self, index: int, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one set's estimated Jaccard similarity to each of the others, and the bucket count per estimate."""
        is_match = (self._registers[other_indices] == self._registers[index]) & (
            self._registers[index] < _DENSIFIED_FLAG
        )
        match_counts = np.bitwise_count(is_match.view(np.uint64)).sum(axis=1)
        occupied_buckets = np.bitwise_count(
            self._filled[other_indices] | self._filled[index]
        ).sum(axis=1)
        expected_collisions = self._chance_matches(
            self._rates[index], self._rates[other_indices]
        )
        return (match_counts - expected_collisions) / (
            occupied_buckets - expected_collisions
        ), occupied_buckets

    @staticmethod
    def _chance_matches(rate: float, other_rates: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets, given their hashes per bucket.

        A bucket's minimum hash is exponential with that rate, and a register quantizes values around x
        into a bin about x / (2 ln 2) / 2^mantissa wide. The result is the integral over both densities.
        """
        combined_rates = rate + other_rates
        bin_width = 1 / (2 * np.log(2)) / (1 << _MANTISSA_BITS)
        return (
            BUCKETS
            * bin_width
            * rate
            * other_rates
            / combined_rates**2
            * (1 - np.exp(-combined_rates) * (1 + combined_rates))
        )


@cache
def _densification_offsets() -> np.ndarray:
    """Return the probe offsets: row k holds the offset from each bucket to the k-th bucket it probes."""
    sort_keys = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    return np.argsort(sort_keys, axis=0) - np.arange(BUCKETS)
