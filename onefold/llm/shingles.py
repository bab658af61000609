"""Build word shingle sets for a batch of texts. A text shorter than the shingle size becomes a single shingle."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from onefold.llm.arrays import chain, lengths_to_offsets, concat_ranges, sorted_distinct
from onefold.llm.words import split_on_whitespace


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes that are stable across batches."""
    words = split_on_whitespace(texts)
    return _build_shingle_sets(
        words.spelling_hashes()[words.codes], words.offsets, shingle_size, chain
    )


def dictionary_encode_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted dictionary codes, which are collision-free but local to the batch."""
    words = split_on_whitespace(texts)

    def encode_pairs(
        prefix_codes: np.ndarray, next_word_codes: np.ndarray
    ) -> np.ndarray:
        pair_keys = (
            prefix_codes.astype(np.int64) * (len(words.spellings) + 1) + next_word_codes
        )
        return pa.array(pair_keys).dictionary_encode().indices.to_numpy()

    return _build_shingle_sets(
        words.codes + 1, words.offsets, shingle_size, encode_pairs
    )


def _build_shingle_sets(
    word_ids: np.ndarray, offsets: np.ndarray, shingle_size: int, combine: Callable
) -> list[np.ndarray]:
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded_ids = np.zeros(padded_offsets[-1], word_ids.dtype)
    padded_ids[concat_ranges(padded_offsets[:-1], lengths)] = word_ids

    shingle_counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingle_starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    shingles = padded_ids[shingle_starts]
    for position in range(1, shingle_size):
        shingles = combine(shingles, padded_ids[position:][shingle_starts])
    return [
        sorted_distinct(shingles[start:stop])
        for start, stop in pairwise(lengths_to_offsets(shingle_counts))
    ]
