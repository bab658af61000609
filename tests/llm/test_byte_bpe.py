"""Test that chunked encoding matches unchunked encoding and round-trips exactly, using random texts."""

import hashlib
import random
import struct
import sys
from collections import Counter
from itertools import pairwise

import pytest
import regex
import tiktoken

from onefold.llm import queries
from onefold.llm.byte_bpe import (
    Chunk,
    Vocabulary,
    split_into_chunks,
    decode,
    encode,
    pre_token_lengths,
    merge_chunks,
)
from onefold.llm.pre_tokens import ENCODING, SPLIT_PATTERN, PreTokens, split
from onefold.session import create_local_dataframe
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support.comparison import to_multiset

FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    "\n\n",
    "7",
    "é",
    "𠮷",
    "!",
    " ",
    "\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def in_one_go(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )


def group_by_text(pre_tokens: PreTokens) -> list[list[str]]:
    pieces = [piece.decode(ENCODING) for piece in pre_tokens.pieces().to_pylist()]
    return [pieces[start:stop] for start, stop in pairwise(pre_tokens.offsets)]


def test_batch_split_matches_per_text_regex_split():
    rng = random.Random(2)
    fragments = [*FRAGMENTS, *"stmdvreS\t\x00"]
    for _ in range(3000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            for _ in range(rng.randrange(6))
        ]
        assert group_by_text(split(texts)) == [
            regex.findall(SPLIT_PATTERN, text) for text in texts
        ]


def test_merge_chunks_restores_pre_tokens_for_any_chunk_size_and_overlap():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
        chunks = split_into_chunks(text, rng.randint(1, 12), rng.randrange(9))
        merged = merge_chunks(
            [Chunk(*chunk, pre_token_lengths(chunk[1])) for chunk in chunks]
        )
        assert group_by_text(merged) == [regex.findall(SPLIT_PATTERN, text)]


def test_character_classes_match_tiktoken(spark, vocabulary, in_one_go):
    # A contraction stays one pre-token after a letter but is split after a symbol.
    characters = regex.findall(r"\P{C}", "".join(map(chr, range(sys.maxunicode + 1))))
    rows = [
        (start, "'s".join(characters[start : start + 500]))
        for start in range(0, len(characters), 500)
    ]
    encoded = dict(encode(create_documents_df(spark, rows), vocabulary).collect())
    assert [
        doc_id
        for doc_id, text in rows
        if encoded[doc_id] != in_one_go.encode_ordinary(text)
    ] == []


def test_edge_case_and_duplicate_rows_match_unchunked_encoding_and_round_trip(
    spark, vocabulary, in_one_go
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(100)]
    rows = list(
        enumerate(
            [
                generate_text(rng, 30_000),
                "a" * 3000,
                " " * 3000 + "x",
                *texts,
                *NON_ALPHABETIC_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [rows[1], rows[1], (1, "b" * 3000), (None, "c" * 300), (None, "c")]

    encoded_df = encode(
        create_documents_df(spark, rows).selectExpr("*", "0 AS ids", "0 AS start"),
        vocabulary,
        chunk_chars=64,
        overlap=16,
    )
    expected = Counter(
        (doc_id, tuple(in_one_go.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        to_multiset(encoded_df.withColumn("decoded", decode("ids", vocabulary)))
        == expected
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_token_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks()[b"\xc3"]
    ids_df = create_local_dataframe(
        spark,
        [([lead_byte_id],), ([],), (None,), ([1, None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.coalesce(1).select(decode("ids", vocabulary)).collect()
    ] == [b"\xc3", b""] + [None] * 4


def test_sample_document_digests_match_reference(spark, sample_dir, in_one_go):
    expected = Counter()
    for row in read_sample_rows(sample_dir, "documents"):
        ids = in_one_go.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected[row["doc_id"], len(ids), *digests] += 1
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == expected
