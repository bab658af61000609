"""Test sketches against exact Jaccard similarity and near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from onefold.llm import hyperminhash, queries
from onefold.llm.near_duplicates import NearDuplicateConfig, find_near_duplicate_groups
from onefold.llm.shingles import hash_shingles, dictionary_encode_shingles
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
    words,
)
from tests.support.brute_force import find_connected_components
from tests.support.comparison import to_multiset


def compute_shingles(text: str | None) -> frozenset:
    tokens = split_words((text or "").encode().lower().decode())
    return frozenset(
        " ".join(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    )


def brute_force_deduplicate(rows: list[tuple]) -> Counter:
    doc_shingles = [(doc_id, compute_shingles(text)) for doc_id, text in rows]
    candidates = sorted(
        (
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ),
        key=lambda row: len(row[1]),
    )
    groups = find_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if 4 * len(a) >= 3 * len(b) and 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    canonical_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return Counter(
        (
            doc_id,
            len(shingles),
            canonical_ids.get(doc_id, doc_id),
            canonical_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    )


def replace_words(tokens: list[str], positions, prefix: str) -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(tokens)
    )


def test_hashed_and_dictionary_encoded_shingles_preserve_overlap():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("aAb", k=rng.randrange(14))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    for shingle_sets in (
        hash_shingles(pa.array(texts), 5),
        dictionary_encode_shingles(pa.array(texts), 5),
    ):
        for (text_a, a), (text_b, b) in combinations(zip(texts, shingle_sets), 2):
            assert (len(a), len(set(a) & set(b))) == (
                len(compute_shingles(text_a)),
                len(compute_shingles(text_a) & compute_shingles(text_b)),
            )


@pytest.mark.parametrize(
    ("union", "similarity"), [(8, 0.75), (200, 0.75), (4000, 0.5), (4000, 0.0)]
)
def test_jaccard_estimates_are_unbiased_and_register_match_rate_equals_similarity(
    union, similarity
):
    num_exclusive = round(union * (1 - similarity) / 2)
    estimates = []
    match_rates = []
    for hashes in np.random.default_rng(1).integers(
        0, 2**64, (8, 50, union), np.uint64
    ):
        registers = hyperminhash.compute_sketches(
            [*np.sort(hashes[:, num_exclusive:]), *np.sort(hashes[:, :-num_exclusive])]
        )
        sketches = hyperminhash.Sketches(registers, np.full(100, union - num_exclusive))
        estimates += [
            sketches.jaccard(row, np.array([row + 50]))[0] for row in range(50)
        ]
        match_rates.append((registers[:50] == registers[50:]).mean())
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.01 if similarity else 1e-4
    )
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.01)


def test_pairs_at_similarity_threshold_share_an_lsh_band():
    num_bands, rows_per_band = hyperminhash.choose_bands(
        0.75, NearDuplicateConfig().miss_rate
    )
    for union in (4, 40, 400):
        hashes = np.random.default_rng(2).integers(0, 2**64, (300, union), np.uint64)
        matches = hyperminhash.compute_sketches(
            list(np.sort(hashes))
        ) == hyperminhash.compute_sketches(list(np.sort(hashes[:, union // 4 :])))
        assert (
            matches[:, : num_bands * rows_per_band]
            .reshape(-1, num_bands, rows_per_band)
            .all(axis=2)
            .any(axis=1)
            .all()
        )


def test_groups_match_brute_force_when_much_larger_than_tile_size(spark):
    rng = random.Random(3)
    base_words = words(rng, 120)
    sliding_window_words = words(rng, 400)
    shared_prefix = generate_text(rng, 80)
    unique_words = [f"w{i}" for i in range(104)]
    long_text = generate_text(rng, 60_000)
    texts = [
        *(
            replace_words(base_words, rng.sample(range(120), 2), f"x{variant}_")
            for variant in range(60)
        ),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 12)
        ),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(8, 30))}"
            for _ in range(40)
        ),
        *[generate_text(rng, 50)] * 80,
        *(
            " ".join(tokens)
            for tokens in (unique_words, unique_words[:79], unique_words[26:])
        ),
        *(
            long_text,
            f"{long_text} more",
            "Few Words",
            "few\twords",
            "few words é",
            "few words É",
        ),
        *(NON_ALPHABETIC_TEXTS + EDGE_CASE_TEXTS) * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (rows[70][0], texts[130]), (None, texts[130])]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS component", "'x' AS kept", "2 AS n_shingles"
    )
    assert to_multiset(
        find_near_duplicate_groups(docs_df, NearDuplicateConfig(tile_size=4))
    ) == brute_force_deduplicate(rows)


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_deduplicate(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        ]
    )
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == expected
    assert not all(is_canonical for *_, is_canonical in expected)
