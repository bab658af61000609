"""Tests for the learned matchers, evaluated on held-out reviews."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from onefold.matching.classifier import (
    Matcher,
    run_backtest,
    build_matcher_record,
    train_matcher,
)
from onefold.matching.records import join_pair_records
from onefold.matching.resolution import RESOLVED_TABLES, REVIEW_QUEUE, resolve
from onefold.matching.reviews import filter_unseen_pairs
from onefold.model.identity import PLACEHOLDER_BIRTH_DATE, PLACEHOLDER_SSN
from onefold.model.tables import MEMBER_COLUMNS, REVIEWS, SILVER
from onefold.queries import matching
from onefold.queries.inputs import read, read_tables
from tests.support.rows import day, create_table_df, staged, append_rows, values
from tests.support.spark import (
    before_each_write,
    enforce_scalable_writes,
    get_query_plan,
)


@pytest.fixture(scope="module")
def matcher(spark, sample_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("matcher") / "model")
    train_matcher(*read_tables(spark, sample_dir, REVIEWS, SILVER), path)
    return Matcher(path)


def test_classifier_makes_at_most_half_the_errors_of_match_key_baseline(
    spark, sample_dir
):
    match_keys = dict(values(read(spark, sample_dir, SILVER), "id", "match_key"))
    holdout_reviews = [
        review
        for review in read(spark, sample_dir, REVIEWS).collect()
        if review.reviewed_at >= matching.HOLDOUT_CUTOFF
        and {review.left_id, review.right_id} <= match_keys.keys()
    ]
    predictions = dict(
        values(
            matching.match_classifier(spark, sample_dir), "review_id", "predicted_match"
        )
    )
    assert sorted(predictions) == sorted(review.review_id for review in holdout_reviews)

    labeled_reviews = [
        review for review in holdout_reviews if review.is_match is not None
    ]
    classifier_errors = sum(
        predictions[review.review_id] != review.is_match for review in labeled_reviews
    )
    baseline_predictions = [
        match_keys[review.left_id] == match_keys[review.right_id] is not None
        for review in labeled_reviews
    ]
    baseline_errors = sum(
        prediction != review.is_match
        for prediction, review in zip(baseline_predictions, labeled_reviews)
    )
    assert len(labeled_reviews) >= 500 and 2 * classifier_errors <= baseline_errors


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    reviews_df, silver_df = read_tables(spark, sample_dir, REVIEWS, SILVER)
    flipped_reviews_df = reviews_df.withColumn(
        "is_match", F.expr("is_match <> (reviewed_at >= TIMESTAMP_NTZ '2024-12-24')")
    )
    original = run_backtest(
        reviews_df, silver_df, matching.HOLDOUT_CUTOFF, str(tmp_path / "honest")
    )
    flipped = run_backtest(
        flipped_reviews_df, silver_df, matching.HOLDOUT_CUTOFF, str(tmp_path / "misled")
    )

    scores = [
        dict(values(result.scored, "review_id", "match_probability"))
        for result in (original, flipped)
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert min(original.precision, original.recall) > 0.9 and flipped.precision < 0.1


def test_scores_are_symmetric_and_valid_for_all_pairs(spark, odd_dir, matcher):
    pairs_df = join_pair_records(
        *read_tables(spark, odd_dir, REVIEWS, SILVER), build_matcher_record()
    )
    swapped_df = pairs_df.withColumns({"left": F.col("right"), "right": F.col("left")})
    scores = values(matcher.score(pairs_df), "review_id", "match_probability")
    assert scores == values(matcher.score(swapped_df), "review_id", "match_probability")
    assert all(0 <= probability <= 1 for _, probability in scores)


def test_resolution_merges_variants_but_not_non_matches_or_placeholders(
    warehouse, matcher
):
    unidentified = {
        "last_name": "Unknown",
        "date_of_birth": PLACEHOLDER_BIRTH_DATE,
        "ssn_last4": PLACEHOLDER_SSN,
    }
    append_rows(
        warehouse,
        SILVER,
        staged(1, source_system="source_b"),
        staged(2, last_name="Burg"),
        staged(3, ssn_last4=None),
        staged(4, first_name="Tom", date_of_birth=day(1).date(), ssn_last4="9876"),
        *(staged(row_id, **unidentified) for row_id in (5, 6)),
        *(staged(row_id, **unidentified | {"ssn_last4": None}) for row_id in (7, 8)),
    )
    resolve(warehouse, matcher)
    golden_records = values(
        warehouse.read(RESOLVED_TABLES.golden),
        "cluster_id",
        "winner_id",
        "source_count",
    )
    assert golden_records == [
        (1, 2, 3),
        *((row_id, row_id, 1) for row_id in range(4, 9)),
    ]
    queued = values(warehouse.read(REVIEW_QUEUE), "reason", "left_id")
    assert queued == [("unidentified", row_id) for row_id in range(5, 9)]


def test_exact_duplicates_resolve_without_joining_on_full_records(warehouse, matcher):
    other_member = {
        "first_name": "Tom",
        "date_of_birth": day(1).date(),
        "ssn_last4": "9876",
        "zip_code": None,
    }
    append_rows(
        warehouse,
        SILVER,
        staged(1),
        staged(2, **other_member),
        staged(3),
        staged(4, **other_member),
    )
    plans = []
    with before_each_write(lambda df: plans.append(get_query_plan(df))):
        resolve(warehouse, matcher)
    assert values(
        warehouse.read(RESOLVED_TABLES.lineage), "staged_id", "cluster_id"
    ) == [(1, 1), (2, 2), (3, 1), (4, 2)]
    assert not re.search(r"Join \[.*\brecord#", "".join(plans))


def test_low_confidence_pair_is_queued_for_review_instead_of_merged(warehouse, matcher):
    append_rows(
        warehouse,
        SILVER,
        staged(1),
        staged(2, first_name="Arno", ssn_last4="9876", zip_code="94152"),
    )
    resolve(warehouse, matcher, merge_from=0.9, review_from=0)
    assert values(warehouse.read(RESOLVED_TABLES.lineage), "cluster_id") == [1, 2]
    assert values(warehouse.read(REVIEW_QUEUE), "reason", "left_id", "right_id") == [
        ("possible_match", 1, 2)
    ]


def test_training_pairs_are_excluded_from_evaluation(spark):
    def create_reviews_df(*pairs):
        return create_table_df(
            spark,
            REVIEWS,
            *({"left_id": left, "right_id": right} for left, right in pairs),
        )

    assert values(
        filter_unseen_pairs(
            create_reviews_df((2, 1), (1, 2), (3, 1)), create_reviews_df((1, 2))
        ),
        "left_id",
        "right_id",
    ) == [(1, 3)]


def test_resolved_clusters_outperform_match_key_on_holdout_reviews(spark, sample_dir):
    accuracy_df = matching.entity_resolution_accuracy(spark, sample_dir)
    baseline, resolved = accuracy_df.orderBy("rule_name").collect()
    assert resolved.match_precision > max(0.93, baseline.match_precision)
    assert resolved.match_recall > max(0.93, baseline.match_recall)


def test_resolution_assigns_every_edge_case_row_to_a_cluster(
    spark, odd_dir, as_if_large
):
    with enforce_scalable_writes():
        rows = matching.learned_entity_resolution(spark, odd_dir).collect()
    cluster_by_id = {row.staged_id: row.cluster_id for row in rows}
    cluster_sizes = Counter(row.cluster_id for row in rows)
    assert sorted(row.staged_id for row in rows) == values(
        read(spark, odd_dir, SILVER), "id"
    )
    assert all(row.source_count == cluster_sizes[row.cluster_id] for row in rows)
    assert all(
        cluster_by_id[row.winner_id] == row.cluster_id <= row.staged_id for row in rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_unsupervised_weights_match_reference_em_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_id = {
        row.id: [str(row[column] or "").lower() for column in MEMBER_COLUMNS]
        for row in read(spark, data_dir, SILVER).collect()
    }
    pairs = {
        frozenset(pair)
        for pair in values(read(spark, data_dir, REVIEWS), "left_id", "right_id")
    }
    patterns = [
        [
            left == right != ""
            for left, right in zip(*(rows_by_id[row_id] for row_id in pair))
        ]
        for pair in pairs
        if len(pair) == 2 and pair <= rows_by_id.keys()
    ]

    def likelihood(pattern, probs):
        return math.prod(
            prob if agrees else 1 - prob for agrees, prob in zip(pattern, probs)
        )

    def estimate_agreement_probs(weights):
        weighted_counts = (
            sum(weight for weight, agrees in zip(weights, column) if agrees)
            for column in zip(*patterns)
        )
        return [
            min(max(count / sum(weights), 1e-6), 1 - 1e-6) for count in weighted_counts
        ]

    m, u, prior = [0.9] * 6, [0.1] * 6, 0.5
    for _ in range(20):
        joint_probs = [
            (prior * likelihood(pattern, m), (1 - prior) * likelihood(pattern, u))
            for pattern in patterns
        ]
        posteriors = [
            p_match / (p_match + p_non_match) for p_match, p_non_match in joint_probs
        ]
        m, u, prior = (
            estimate_agreement_probs(posteriors),
            estimate_agreement_probs([1 - prob for prob in posteriors]),
            sum(posteriors) / len(posteriors),
        )

    fitted = {
        name: stats
        for name, *stats in matching.match_weights_unsupervised(
            spark, data_dir
        ).collect()
    }
    for name, column, *probs in zip(MEMBER_COLUMNS, zip(*patterns), m, u):
        assert fitted[name] == pytest.approx(
            [len(patterns), sum(column), *probs, prior], rel=1e-9
        )


@pytest.mark.parametrize(
    "query",
    [
        matching.match_classifier,
        matching.match_weights_unsupervised,
        matching.learned_entity_resolution,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
