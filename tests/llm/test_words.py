"""Test word tokenization and batch slicing against plain Python, using randomly generated texts."""

import random

import numpy as np
import pyarrow as pa
import regex

from onefold.llm.arrays import HashIndex, list_sums
from onefold.llm.tasks import bounded_slices, map_groups
from onefold.llm.words import extract_letter_words, split_on_whitespace
from onefold.session import settings
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tests.support.rows import values


def generate_random_texts() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices("aB É𠮷́\n\x0b\x1c 7.", k=rng.randrange(12)))
        for _ in range(500)
    ] + EDGE_CASE_TEXTS


def test_split_on_whitespace_uses_ascii_whitespace_and_lowercases_only_ascii():
    texts = generate_random_texts()
    tokens = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    for text, codes in zip(
        texts, np.split(tokens.codes, tokens.offsets[1:-1]), strict=True
    ):
        assert tokens.spellings.take(codes).to_pylist() == split_words(
            text.encode().lower().decode()
        )


def test_extract_letter_words_returns_spellings_and_positions():
    for texts in (generate_random_texts(), ["", "1"]):
        tokens = extract_letter_words(pa.array(texts))
        spellings = [
            "".join(map(chr, code_points))
            for code_points in np.split(
                tokens.spellings.points, tokens.spellings.offsets[1:-1]
            )
        ]
        for text, start, stop in zip(texts, tokens.offsets, tokens.offsets[1:]):
            expected = [
                (word.start(), word[0].replace("İ", "i").lower())
                for word in regex.finditer(r"[\pL\pM]+", text)
            ]
            assert [
                (tokens.starts[i], spellings[tokens.codes[i]])
                for i in range(start, stop)
            ] == expected


def test_slices_cover_all_rows_and_respect_the_soft_size_limit():
    sizes = np.array([0, 3, 9, 50, 0, 4, 4, 4, 1])
    slices = [
        sizes[row_slice] for row_slice in bounded_slices(pa.array(sizes), limit=10)
    ]
    assert np.concatenate(slices).tolist() == sizes.tolist()
    assert all(chunk[1:].sum() <= 10 for chunk in slices)


def test_empty_lists_sum_to_zero_and_missing_hashes_are_not_found():
    assert list_sums(np.arange(5), np.array([0, 0, 2, 2, 5, 5])).tolist() == [
        0,
        1,
        0,
        9,
        0,
    ]
    hashes = np.array([5, 2**64 - 1, 6, 5], np.uint64)
    assert [indices.tolist() for indices in HashIndex(hashes[:2]).find(hashes)] == [
        [0, 1, 3],
        [0, 1, 0],
    ]
    assert not HashIndex(hashes[:0]).find(hashes)[0].size


def test_map_groups_passes_complete_groups_across_batch_boundaries(spark):
    def count_group_rows(group):
        yield pa.record_batch({"key": group["key"][:1], "size": [len(group)]})

    df = spark.range(50).selectExpr("id % 3 AS key", "id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        sizes_df = map_groups(
            df, ["key"], ["id"], count_group_rows, "key long, size long", tasks=2
        )
        assert values(sizes_df, "key", "size") == [(0, 17), (1, 17), (2, 16)]
