"""Estimate per-column match weights from unlabeled pairs.

This is the model of Fellegi and Sunter (1969), fitted by expectation maximisation (EM). Pairs that agree
on the same columns are interchangeable, so one Spark job aggregates any number of pairs into at most 64
agreement patterns, and EM iterates over those.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import empty_to_null
from onefold.matching.records import join_pair_records
from onefold.matching.reviews import canonicalize_pairs
from onefold.model.tables import MEMBER_COLUMNS
from onefold.session import create_local_dataframe
from onefold.sources.scratch import materialize

_PROBABILITY_BOUNDS = (0.000001, 0.999999)
_RESULT_SCHEMA = (
    "column_name string, pair_count bigint, agreeing_pairs bigint, "
    "m_probability double, u_probability double, match_share double"
)


@dataclass(frozen=True)
class MatchWeights:
    """Per-column agreement probabilities for matches (`m`) and non-matches (`u`), and the proportion of matches."""

    m: np.ndarray
    u: np.ndarray
    match_share: float


def count_agreement_patterns(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the `count` of distinct pairs for each agreement pattern, with one boolean per member column."""
    pairs = materialize(
        canonicalize_pairs(reviews).select("left_id", "right_id").distinct()
    )
    record = F.struct(
        *(
            empty_to_null(F.lower(F.col(name).cast("string"))).alias(name)
            for name in MEMBER_COLUMNS
        )
    )
    agreements = (
        F.expr(f"(left.{name} = right.{name}) IS TRUE").alias(name)
        for name in MEMBER_COLUMNS
    )
    return join_pair_records(pairs, silver, record).groupBy(*agreements).count()


def fit_weights(
    agreements: np.ndarray, counts: np.ndarray, iterations: int
) -> MatchWeights:
    """Fit the model with EM, given a boolean matrix of agreement patterns and the pair count of each."""
    column_count = agreements.shape[1]
    weights = MatchWeights(np.full(column_count, 0.9), np.full(column_count, 0.1), 0.5)
    for _ in range(iterations):
        match_likelihood = weights.match_share * np.where(
            agreements, weights.m, 1 - weights.m
        ).prod(axis=1)
        non_match_likelihood = (1 - weights.match_share) * np.where(
            agreements, weights.u, 1 - weights.u
        ).prod(axis=1)
        matches, non_matches = (
            counts * likelihood / (match_likelihood + non_match_likelihood)
            for likelihood in (match_likelihood, non_match_likelihood)
        )
        weights = MatchWeights(
            m=np.clip(matches @ agreements / matches.sum(), *_PROBABILITY_BOUNDS),
            u=np.clip(
                non_matches @ agreements / non_matches.sum(), *_PROBABILITY_BOUNDS
            ),
            match_share=float(
                np.clip(matches.sum() / counts.sum(), *_PROBABILITY_BOUNDS)
            ),
        )
    return weights


def estimate_match_weights(
    reviews: DataFrame, silver: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return the fitted parameters, one row per member column, or an empty DataFrame if there are no pairs."""
    spark = silver.sparkSession
    patterns = np.array(
        sorted(count_agreement_patterns(reviews, silver).collect()), dtype=np.int64
    )
    if not len(patterns):
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    agreements = patterns[:, :-1].astype(bool)
    counts = patterns[:, -1]
    weights = fit_weights(agreements, counts, iterations)
    rows = [
        (
            name,
            int(counts.sum()),
            int(agreeing_pairs),
            float(m),
            float(u),
            weights.match_share,
        )
        for name, agreeing_pairs, m, u in zip(
            MEMBER_COLUMNS, counts @ agreements, weights.m, weights.u
        )
    ]
    return create_local_dataframe(spark, rows, _RESULT_SCHEMA)
