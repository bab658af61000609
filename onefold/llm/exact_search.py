"""Exact top-k search by integer inner product, pruned with segment statistics at several resolutions.

Split two vectors into the same segments. Adding the squared differences of their means and standard
deviations, weighted by segment length and summed over all segments, gives a lower bound on the squared
distance (Hwang, Han and Ahn, 2012) that tightens as the segments get shorter. Since the inner product
is (|q|^2 + |x|^2 - distance^2) / 2, each such bound gives an upper bound on the score.

From coarse to fine, the candidates with the highest upper bounds are scored to raise a lower bound on
the k-th best score, and those with an upper bound below it are pruned. The rest are scored exactly.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.vector_shards import (
    QUERY_BLOCK_ROWS,
    Arrays,
    search_top_k,
    filter_finite_vectors,
    build_sharded_index,
)
from onefold.session import run_concurrently

_MAX_SCORE = 2**63 - 1
_QUERY_BATCH_SIZE = 32

# Upper bounds are computed in floating point. This fraction of |q| |x| far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Keep finite vectors and quantize each component x to floor(scale * x), clamped to the bigint range."""
    quantized = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return filter_finite_vectors(vectors).withColumn("embedding", quantized)


def exact_top_k(
    queries: DataFrame, corpus: DataFrame, k: int = 10, shard_rows: int = 8192
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs hold integer vectors, e.g. from `quantize`. Ties go to the lower id, and a query never
    matches its own id. Rows with a null id, vector or component are dropped, duplicate ids keep their
    smallest vector, and shorter vectors are zero-padded. Scores that overflow bigint are clamped.
    """

    def build_index(vectors: DataFrame, rows_per_shard: int):
        return build_sharded_index(
            filter_finite_vectors(vectors).withColumn(
                "embedding", F.col("embedding").cast("array<long>")
            ),
            rows_per_shard,
        )

    index_jobs = partial(build_index, queries, QUERY_BLOCK_ROWS), partial(
        build_index, corpus, shard_rows
    )
    return search_top_k(
        *run_concurrently(corpus.sparkSession, *index_jobs), _search_shard, k
    )


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each vector's segment means and standard deviations, scaled by sqrt(segment_length).

    The distance between two output rows is a lower bound on the true distance. Each row has the same
    norm as its vector, so the inner product of two rows is an upper bound on the score.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(len(vectors), -1, segment_length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        segment_length
    )


def choose_segment_lengths(dimension: int) -> list[int]:
    """Return segment lengths from coarse to fine: powers of four that give at least four segments, then 2."""
    return [
        4**power
        for power in range(dimension.bit_length(), 0, -1)
        if 4 ** (power + 1) <= dimension
    ] + [2]


class SegmentIndex:
    """One shard's integer vectors and their segment statistics at every resolution."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._levels = {
            length: compute_segment_statistics(vectors, length)
            for length in choose_segment_lengths(vectors.shape[1])
        }
        self._largest_norm = np.linalg.norm(vectors, axis=1).max()

    def survivors(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the row indices of each query's top-`k` candidates after pruning."""
        rows = np.arange(len(self._vectors))
        candidate_mask = np.ones((len(queries), len(rows)), bool)
        lower_bounds = np.full(len(queries), -np.inf)
        tolerance = (
            _ROUNDING_TOLERANCE * self._largest_norm * np.linalg.norm(queries, axis=1)
        )
        for length, statistics in self._levels.items():
            if len(rows) <= k:
                break
            upper_bounds = np.maximum(
                compute_segment_statistics(queries, length) @ statistics[rows].T,
                -_MAX_SCORE,
            )
            top_candidates = rows[np.argpartition(upper_bounds, -k, axis=1)[:, -k:]]
            lower_bounds = np.maximum(
                lower_bounds,
                [
                    self.scores(query, top_rows).min()
                    for query, top_rows in zip(queries, top_candidates)
                ],
            )
            candidate_mask &= upper_bounds >= (lower_bounds - tolerance)[:, None]
            row_mask = candidate_mask.any(axis=0)
            rows, candidate_mask = rows[row_mask], candidate_mask.compress(
                row_mask, axis=1
            )
        return [rows[query_mask] for query_mask in candidate_mask]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, falling back to Python integers if int64 could overflow."""
        if self._largest_norm * np.linalg.norm(query) < _MAX_SCORE / 2:
            return self._vectors.take(rows, axis=0) @ query
        unclamped_scores = self._vectors[rows].astype(object) @ query.astype(object)
        return np.clip(unclamped_scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _search_shard(
    shard: Arrays, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    index = SegmentIndex(shard["vectors"])
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        for query_index, rows in enumerate(
            index.survivors(queries[start : start + _QUERY_BATCH_SIZE], k), start
        ):
            scores = index.scores(queries[query_index], rows)
            candidates = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            results.append(
                (
                    np.full(len(top_k), query_index),
                    shard["ids"][rows[top_k]],
                    scores[top_k],
                )
            )
    return tuple(map(np.concatenate, zip(*results)))
