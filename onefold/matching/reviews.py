"""Check manual review verdicts for conflicts and use them to evaluate match rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.matching.records import comparable_record, join_pair_records
from onefold.operators.components import connected_components
from onefold.operators.ranking import (
    first_per_key,
    integer_desc_key,
    timestamp_desc_key,
)
from onefold.operators.skew import find_unmatched_rows
from onefold.sources.scratch import materialize

# The match key and alternative rules, each mapped to the columns on which two rows must agree.
MATCH_RULES = {
    "match_key": ("match_key",),
    "surname_dob": ("last_name", "date_of_birth"),
    "name_dob": ("first_name", "last_name", "date_of_birth"),
    "dob_ssn": ("date_of_birth", "ssn_last4"),
}


def canonicalize_pairs(reviews: DataFrame) -> DataFrame:
    """Drop self-pairs and order each pair so that `left_id` is the lower id."""
    ordered_ids = {
        "left_id": F.least("left_id", "right_id"),
        "right_id": F.greatest("left_id", "right_id"),
    }
    return reviews.filter("left_id <> right_id").withColumns(ordered_ids)


def filter_unseen_pairs(reviews: DataFrame, seen_reviews: DataFrame) -> DataFrame:
    """Return the reviews whose pair does not appear in `seen_reviews` in either order."""
    return find_unmatched_rows(
        canonicalize_pairs(reviews),
        canonicalize_pairs(seen_reviews),
        ["left_id", "right_id"],
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each pair's latest non-null verdict, materialized as `left_id`, `right_id`, `review_id` and `is_match`."""
    labeled = canonicalize_pairs(reviews).filter("is_match IS NOT NULL")
    latest_first = [timestamp_desc_key("reviewed_at"), integer_desc_key("review_id")]
    return materialize(
        first_per_key(
            labeled, ["left_id", "right_id"], latest_first, ["review_id", "is_match"]
        )
    )


def find_conflicts(reviews: DataFrame) -> DataFrame:
    """Return pairs labeled as non-matches that are transitively connected by confirmed matches."""
    verdicts = get_latest_verdicts(reviews)
    matches = verdicts.filter("is_match").select("left_id", "right_id")
    clusters = connected_components(matches).withColumnRenamed("node", "id")
    non_matches = join_pair_records(
        verdicts.filter("NOT is_match"),
        clusters,
        F.struct("component", "component_size"),
    )
    return non_matches.filter("left.component = right.component").selectExpr(
        "left_id AS low_id",
        "right_id AS high_id",
        "review_id",
        "left.component AS cluster_id",
        "left.component_size AS cluster_size",
    )


def compute_confusion_counts(predictions: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return one row of confusion matrix counts, precision and recall per rule, even for empty input.

    `predictions` has the ground truth in `is_match` and a boolean prediction column named after each rule.
    """
    count_structs = (
        F.expr(f"""struct(
                '{rule}' AS rule_name,
                count_if({rule} AND is_match) AS true_positives,
                count_if({rule} AND NOT is_match) AS false_positives,
                count_if(NOT {rule} AND is_match) AS false_negatives,
                count_if(NOT {rule} AND NOT is_match) AS true_negatives)""")
        for rule in rules
    )
    return (
        predictions.agg(F.array(*count_structs).alias("tallies"))
        .select(F.inline("tallies"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS match_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
        )
    )


def evaluate_rules(
    reviews: DataFrame,
    silver: DataFrame,
    rules: Mapping[str, Sequence[str]] = MATCH_RULES,
) -> DataFrame:
    """Compute precision and recall for each match rule, using the review verdicts as ground truth."""
    columns = list(dict.fromkeys(column for rule in rules.values() for column in rule))
    pairs = join_pair_records(
        get_latest_verdicts(reviews), silver, comparable_record(columns)
    )
    prediction_columns = {
        name: F.expr(
            " AND ".join(f"(left.{column} = right.{column}) IS TRUE" for column in rule)
        )
        for name, rule in rules.items()
    }
    return compute_confusion_counts(pairs.withColumns(prediction_columns), list(rules))
