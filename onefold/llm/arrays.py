"""NumPy helpers for hashing and for ragged arrays (lists flattened into one array with offsets)."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes values evenly across all 64 bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(hashes: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """Update each sequence hash with the next element of its sequence."""
    return mix64(hashes * GOLDEN_RATIO + following)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on high-cardinality integers."""
    values = np.sort(values)
    return values[is_run_start(values)]


class HashIndex:
    """Lookup index over a sorted array of 64-bit hashes. A prefix bitmap rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._known = sorted_hashes
        self._shift = 64 - min(len(sorted_hashes).bit_length() + 6, 24)
        self._leading = np.zeros(1 << (64 - self._shift), bool)
        self._leading[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in `hashes` and their corresponding positions in the index."""
        candidates = np.flatnonzero(
            self._leading[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._known, hashes[candidates]), len(self._known) - 1
        )
        is_match = self._known[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
