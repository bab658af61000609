"""Vectorized pre-tokenization: split texts into matches of `SPLIT_PATTERN`, within which BPE merges bytes.

Apart from contractions and whitespace that attaches to the next run, each match is a run of a single
character class, so a few array operations find them all. Which characters count as letters, numbers
and whitespace depends on the Unicode version, so the character classes are derived from tiktoken.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from onefold.llm.arrays import lengths_to_offsets, is_run_start

# Pre-tokenization pattern for the BPE rank files: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of characters the pattern reads past a pre-token to determine where it ends.
LOOKAHEAD = 2

ENCODING = "utf-32-le"

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SYMBOL, _LETTER, _NUMBER, _WHITE = range(4)


@dataclass(frozen=True)
class PreTokens:
    """Pre-tokens for a batch of texts, stored as a flat array of code points.

    Pre-token j is `points[bounds[j]:bounds[j + 1]]`. Text i spans pre-tokens `offsets[i]:offsets[i + 1]`.
    """

    points: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def pieces(self) -> pa.Array:
        """Return a zero-copy view of each pre-token's bytes in `ENCODING`."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.points.itemsize),
            pa.py_buffer(self.points),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(ENCODING), "<u4")


def split(texts: Sequence[str]) -> PreTokens:
    """Split each text into pre-tokens. An empty text produces none."""
    code_points = to_code_points("".join(texts))
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    char_classes = _build_char_class_table()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_token_start = is_text_boundary | np.append(is_run_start(char_classes), True)

    # Split off the last character of a whitespace run unless it ends the text. A space attaches to the
    # next run; any other whitespace character becomes its own pre-token.
    is_last_whitespace = (
        (char_classes == _WHITE) & is_token_start[1:] & ~is_text_boundary[1:]
    )
    is_token_start[:-1] |= is_last_whitespace
    is_token_start[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))

    apostrophes = np.flatnonzero(is_token_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_token_start[ends - len(suffix)] = False
        is_token_start[ends] = True

    bounds = np.flatnonzero(is_token_start)
    return PreTokens(code_points, bounds, np.searchsorted(bounds, text_offsets))


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    A tiktoken encoding skips characters its pattern does not match, so an encode/decode round trip
    returns exactly the members of a class.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode(ENCODING)
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        tokenizer = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            to_code_points(tokenizer.decode(tokenizer.encode_ordinary(all_chars)))
        ] = char_class
    return char_classes
