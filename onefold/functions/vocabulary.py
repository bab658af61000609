"""Map source-specific values to standard warehouse codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column

from onefold.functions.logic import case_when


def translate_exact(word: Column, vocabulary: Mapping[str, str]) -> Column:
    """Map values to codes by exact lookup in `vocabulary`. Unmatched values pass through unchanged."""
    return case_when(
        ((word == source_value, code) for source_value, code in vocabulary.items()),
        otherwise=word,
    )


def translate_like(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the code of the first matching LIKE pattern, ignoring case. Unmatched values pass through unchanged."""
    return case_when(
        ((text.ilike(pattern), code) for pattern, code in patterns.items()),
        otherwise=text,
    )


def position_in(word: Column, ordered_values: Sequence[str]) -> Column:
    """Return the 1-based position of `word` in `ordered_values`, or `len(ordered_values) + 1` if it is not listed."""
    cases = (
        (word == value, position)
        for position, value in enumerate(ordered_values, start=1)
    )
    return case_when(cases, otherwise=len(ordered_values) + 1)
