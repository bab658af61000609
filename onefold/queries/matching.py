"""Queries for running and evaluating fuzzy and model-based matching."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.matching import (
    adjudication,
    classifier,
    clustering,
    fuzzy,
    nearest,
    resolution,
    reviews,
    weights,
)
from onefold.model.tables import GOLD, REVIEWS, SILVER
from onefold.queries.inputs import read, read_tables, create_scratch_warehouse
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.warehouse import Snapshot

logger = logging.getLogger(__name__)

# Reviews at or after this timestamp are held out of training and used to evaluate the matcher.
HOLDOUT_CUTOFF = datetime(2024, 12, 24)


def fuzzy_surname_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surname pairs with an edit distance of 1 or 2 that likely split one person's records."""
    return fuzzy.find_surname_variants(read(spark, data_dir, SILVER))


def missing_ssn_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record without an SSN to the most likely person with one."""
    return fuzzy.find_missing_ssn_matches(read(spark, data_dir, SILVER))


def fuzzy_match_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar golden records for each silver row that has no match in gold."""
    return nearest.find_nearest_golden_records(
        *read_tables(spark, data_dir, SILVER, GOLD)
    )


def first_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nicknames, initials and typos among the first names recorded for the same person."""
    return fuzzy.find_first_name_variants(read(spark, data_dir, SILVER))


def approx_similar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden record pairs with at least 75% trigram similarity. The approximate search may miss a few."""
    return fuzzy.find_similar_members(read(spark, data_dir, GOLD))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each silver row to an identity cluster by applying the exact match rules transitively."""
    return clustering.build_identity_clusters(read(spark, data_dir, SILVER))


def fuzzy_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build golden records, also merging records with a misspelled surname or a missing SSN."""
    return clustering.publish_fuzzy_golden_records(
        create_scratch_warehouse(spark, data_dir, SILVER)
    )


def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-match verdicts contradicted by a transitive chain of confirmed matches."""
    return reviews.find_conflicts(read(spark, data_dir, REVIEWS))


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build golden records with manual reviews applied, merging confirmed pairs and splitting rejected ones."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER)
    return adjudication.publish_reviewed_golden_records(
        warehouse, read(spark, data_dir, REVIEWS)
    )


def match_key_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the match key and three alternative rules on manually reviewed pairs."""
    return reviews.evaluate_rules(*read_tables(spark, data_dir, REVIEWS, SILVER))


def match_weights_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match weight for agreement on each column, without using the review labels."""
    return weights.estimate_match_weights(
        *read_tables(spark, data_dir, REVIEWS, SILVER)
    )


def match_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_CUTOFF
) -> DataFrame:
    """Score the holdout reviews with a matcher trained on reviews before `cutoff`."""
    result = classifier.run_backtest(
        *read_tables(spark, data_dir, REVIEWS, SILVER),
        cutoff,
        new_scratch_folder(spark, "matcher")
    )
    logger.info(
        "On reviews from %s on: precision %s, recall %s.",
        cutoff,
        result.precision,
        result.recall,
    )
    return result.scored


def _run_entity_resolution(
    spark: SparkSession, data_dir: str, training: DataFrame
) -> Snapshot:
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER)
    model_path = warehouse.root.locate("matcher")
    classifier.train_matcher(training, warehouse.read(SILVER), model_path)
    resolution.resolve(warehouse, classifier.Matcher(model_path))
    return warehouse.snapshot()


def learned_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every silver row to a golden record using a matcher trained on all reviews."""
    return resolution.get_resolved_rows(
        _run_entity_resolution(spark, data_dir, read(spark, data_dir, REVIEWS))
    )


def entity_resolution_accuracy(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_CUTOFF
) -> DataFrame:
    """Compare model-based entity resolution with the match key, end to end, on pairs unseen in training."""
    reviews_df = read(spark, data_dir, REVIEWS)
    is_before_cutoff = F.col("reviewed_at") < timestamp_ntz_literal(cutoff)
    training_df = reviews_df.filter(is_before_cutoff)
    holdout_df = reviews_df.filter(~is_before_cutoff)
    resolved_snapshot = _run_entity_resolution(spark, data_dir, training_df)
    return resolution.compare_with_match_key(
        resolved_snapshot, reviews.filter_unseen_pairs(holdout_df, training_df)
    )
