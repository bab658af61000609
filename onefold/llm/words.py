"""Tokenize texts into dictionary-encoded words with Arrow and numpy, so each distinct word is processed once."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from onefold.llm.arrays import chain, list_sums, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class WhitespaceWords:
    """Words delimited by ASCII whitespace. Text i has the words `spellings[codes[offsets[i]:offsets[i + 1]]]`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spelling_hashes(self) -> np.ndarray:
        encoded = self.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def split_on_whitespace(texts: pa.Array) -> WhitespaceWords:
    """Split non-null texts on ASCII whitespace (space, and tab through carriage return), lowercasing only A to Z."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return WhitespaceWords(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Spellings:
    """Words as code points: word i is `points[offsets[i]:offsets[i + 1]]`."""

    points: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "Spellings":
        lengths = np.diff(self.offsets)[indices]
        return Spellings(
            self.points[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self, prefix_length: int = sys.maxsize) -> np.ndarray:
        """Hash each word, or only its first `prefix_length` code points."""
        positions = concat_ranges(0, np.diff(self.offsets)).astype(np.uint64)
        return list_sums(
            chain(positions, self.points) * (positions < prefix_length),
            self.offsets,
            np.uint64,
        )


@dataclass(frozen=True)
class LetterWords:
    """Runs of letters, laid out as in `WhitespaceWords`. `starts` holds each word's code point offset in its text."""

    spellings: Spellings
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def passages(self, stride: int) -> tuple["LetterWords", np.ndarray]:
        """Return sliding windows of up to `2 * stride` words as separate texts, and each text's first window index."""
        counts = np.maximum((np.diff(self.offsets) - 1) // stride, 1)
        window_starts = (
            np.repeat(self.offsets[:-1], counts) + concat_ranges(0, counts) * stride
        )
        lengths = np.minimum(
            np.repeat(self.offsets[1:], counts) - window_starts, 2 * stride
        )
        indices = concat_ranges(window_starts, lengths)
        windows = LetterWords(
            self.spellings,
            self.codes[indices],
            lengths_to_offsets(lengths),
            self.starts[indices],
        )
        return windows, lengths_to_offsets(counts)[:-1]


def extract_letter_words(texts: pa.Array) -> LetterWords:
    """Tokenize non-null texts into lowercased runs of Unicode letters and combining marks."""
    joined = "\n".join(texts.to_pylist()).encode("utf-32-le")
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    lowercased = _build_lowercase_table().take(np.frombuffer(joined, "<u4"))
    in_word = lowercased != 0
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts) * 4),
        pa.py_buffer(lowercased[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    dictionary_offsets = lengths_to_offsets(
        pc.binary_length(encoded.dictionary).to_numpy() // 4
    )
    code_points = np.frombuffer(
        encoded.dictionary.buffers()[2] or b"", np.uint32, dictionary_offsets[-1]
    )

    offsets = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return LetterWords(
        Spellings(code_points, dictionary_offsets),
        encoded.indices.to_numpy(),
        offsets,
        relative_starts,
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase, and everything else to zero."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(code_points)
    for run in regex.finditer(r"[\p{L}\p{M}]+", characters):
        table[run.start() : run.end()] = code_points[run.start() : run.end()]
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table
