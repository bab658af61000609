"""Fuzzy matching tests where many members share a last name, birth date and SSN. All names are synthetic."""

import random
from collections import Counter

from onefold.matching.clustering import build_fuzzy_clusters, build_identity_clusters
from onefold.matching.nearest import find_nearest_golden_records
from onefold.model.tables import GOLD, SILVER
from tests.support.brute_force import edit_distance
from tests.support.comparison import to_multiset
from tests.support.rows import SAMPLE_MEMBER, create_table_df, staged, values


def test_expanding_search_matches_brute_force_top_three(spark):
    rng = random.Random(0)
    query_names, gold_names = (
        ["".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(150)]
        for _ in range(2)
    )
    golden_ids = [rng.randrange(120) for _ in gold_names]

    expected = Counter()
    for row_id, query_name in enumerate(query_names):
        best_scores = {}
        for golden_id, gold_name in zip(golden_ids, gold_names):
            distance = edit_distance(query_name, gold_name)
            max_length = max(len(query_name), len(gold_name)) + len(" lindberg")
            if 4 * distance <= max_length:
                best_scores[golden_id] = max(
                    best_scores.get(golden_id, 0), 1 - distance / max_length
                )
        ranked = enumerate(
            sorted(
                best_scores, key=lambda golden_id: (-best_scores[golden_id], golden_id)
            )[:3],
            start=1,
        )
        expected.update(
            (row_id, golden_id, rank, round(best_scores[golden_id], 10))
            for rank, golden_id in ranked
        )

    shared_fields = {**SAMPLE_MEMBER, "last_name": "Lindberg"}
    silver_df = create_table_df(
        spark,
        SILVER,
        *(
            {**shared_fields, "id": row_id, "first_name": name}
            for row_id, name in enumerate(query_names)
        )
    )
    golden_records = (
        {**shared_fields, "golden_id": record_id, "first_name": name}
        for record_id, name in zip(golden_ids, gold_names)
    )
    assert (
        to_multiset(
            find_nearest_golden_records(
                silver_df,
                create_table_df(spark, GOLD, *golden_records),
                crowded_block=10,
            )
        )
        == expected
    )


def test_long_chain_of_fuzzy_matches_forms_one_cluster(spark):
    chain = [
        staged(row_id, last_name="xo" * row_id, match_key=None)
        for row_id in [*range(1, 40), 41]
    ]
    assert values(
        build_fuzzy_clusters(create_table_df(spark, SILVER, *chain)), "cluster_id"
    ) == [1] * 39 + [41]


def test_conflicting_ssns_are_linked_only_through_record_with_null_ssn(spark):
    rows = [
        staged(1),
        staged(2, ssn_last4="9876", match_key="other"),
        staged(3, ssn_last4=None, match_key=""),
    ]
    assert values(
        build_fuzzy_clusters(create_table_df(spark, SILVER, *rows[:2])), "cluster_id"
    ) == [1, 2]
    assert values(
        build_fuzzy_clusters(create_table_df(spark, SILVER, *rows)), "cluster_id"
    ) == [1, 1, 1]


def test_null_and_blank_values_never_match(spark):
    rows = [
        staged(row_id, first_name=name, match_key="")
        for row_id, name in enumerate([" ", " ", None, None])
    ]
    clusters_df = build_identity_clusters(create_table_df(spark, SILVER, *rows))
    assert values(clusters_df, "cluster_id", "cluster_size", "key_count") == [
        (row_id, 1, 0) for row_id in range(4)
    ]
