"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from onefold.llm import queries
from onefold.llm.exact_search import (
    SegmentIndex,
    exact_top_k,
    quantize,
    choose_segment_lengths,
    compute_segment_statistics,
)
from onefold.llm.graph_search import (
    GraphIndexConfig,
    build_graph_index,
    robust_prune,
    search_graph_index,
)
from onefold.session import create_local_dataframe
from tests.llm.corpora import read_sample_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [9.0]),
]


def create_vectors_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "0 AS shard", "'x' AS score")


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return neighbours


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_segment_bounds_never_exceed_the_distance_and_tighten_monotonically():
    left, right = np.random.default_rng(0).integers(-1000, 1000, (2, 300, 70))
    bounds = [
        (
            (compute_segment_statistics(left, n) - compute_segment_statistics(right, n))
            ** 2
        ).sum(axis=1)
        for n in choose_segment_lengths(70)
    ]
    assert len(bounds) == 3
    assert (
        np.diff([*bounds, ((left - right) ** 2).sum(axis=1)], axis=0) >= -1e-6
    ).all()


def test_segment_bounds_prune_most_candidates_on_smooth_vectors():
    random_walks = np.random.default_rng(1).integers(-50, 51, (3000, 64)).cumsum(axis=1)
    for query, candidates in zip(
        random_walks, SegmentIndex(random_walks).survivors(random_walks[:20], 10)
    ):
        assert (
            set(np.argsort(-(random_walks @ query))[:10]) <= set(candidates)
            and len(candidates) < 100
        )


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflowing_scores(spark):
    vectors_df = quantize(
        create_vectors_df(spark, [(1, [1e30]), (2, [1e30]), (3, [-1.0]), (4, [0.0])])
    )
    assert collect_sorted_rows(
        exact_top_k(vectors_df.filter("vec_id = 1"), vectors_df)
    ) == [(1, 1, 2, 2**63 - 1), (1, 2, 4, 0), (1, 3, 3, 1 - 2**63)]


def test_pruning_keeps_the_nearest_neighbour_in_each_direction():
    points = np.array(
        [[0, 0], [1, 0], [2, 0], [3, 0.1], [0, 5], [-9, 0], [0, 0]], float
    )
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 0, 2, 1, 6, 5, 4]]), degree=4, alpha=1.2
    )
    assert sorted(neighbours[0]) == [1, 4, 5, 6]


def test_graph_search_recall_with_clusters_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(700, 24)) * rng.lognormal(0, 0.4, (700, 1))
    clustered = rng.normal(size=(6, 24)).repeat(120, axis=0) * 1.5 + rng.normal(
        0, 0.01, (720, 24)
    )
    vectors = dict(
        enumerate(np.vstack([scattered, clustered, np.full((700, 24), 1.5)]).tolist())
    )
    vectors_df = create_vectors_df(spark, list(vectors.items()))

    index = build_graph_index(vectors_df, GraphIndexConfig(shard_rows=1100))
    actual = collect_sorted_rows(
        search_graph_index(index, vectors_df.filter("vec_id % 40 = 0"))
    )
    expected = brute_force_knn(vectors, list(vectors)[::40], 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert actual[-20:] == expected[-20:]


def test_graph_search_is_exact_on_small_edge_case_input(spark):
    vectors = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-4.0], 4: [0.0, 0.5, 7.0]}
    vectors_df = create_vectors_df(
        spark,
        [
            *vectors.items(),
            (1, vectors[1]),
            (5, [0.0, -0.0]),
            (6, []),
            *INVALID_VECTORS,
        ],
    )
    actual_df = search_graph_index(
        build_graph_index(vectors_df, GraphIndexConfig(shard_rows=1)), vectors_df
    )
    assert collect_sorted_rows(actual_df) == brute_force_knn(vectors, list(vectors), 20)


def test_empty_tables_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [])
    assert exact_top_k(quantize(vectors_df), quantize(vectors_df)).collect() == []
    assert search_graph_index(build_graph_index(vectors_df), vectors_df).collect() == []


def test_exact_and_approximate_search_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert collect_sorted_rows(
        queries.exact_neighbours(spark, sample_dir)
    ) == brute_force_knn(
        quantized, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )

    actual = collect_sorted_rows(queries.approximate_neighbours(spark, sample_dir))
    assert (
        recall(
            actual,
            brute_force_knn(
                vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
            ),
        )
        >= 0.95
    )
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual], abs=1e-14
    )
