"""Run entity resolution over the full silver table with a trained matcher.

1. Group rows with the same identity values into one profile. Placeholders, and profiles that the
   matcher would not match with themselves, count as unidentified. Their rows are never merged.
2. Generate candidate pairs from all profiles that share a blocking key, with no cap on block size.
3. Score the candidates and cluster the high-confidence matches transitively.
4. Publish the golden records, lineage and review queue in one transaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.matching.classifier import Matcher, build_matcher_record
from onefold.matching.clustering import ClusterTables, with_cluster_id
from onefold.matching.records import join_pair_records
from onefold.matching.reviews import compute_confusion_counts, get_latest_verdicts
from onefold.model.schema import Field, Table
from onefold.model.tables import SILVER
from onefold.operators.blocking import generate_candidate_pairs
from onefold.operators.reshape import union_by_name, union_with_labels
from onefold.operators.skew import salted_join
from onefold.operators.windows import build_ordered_groups, group_aggregate
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Snapshot, Warehouse

RESOLVED_TABLES = ClusterTables.named("resolved")

REVIEW_QUEUE = Table(
    "review_queue",
    "gold",
    (
        Field("reason", required=True),
        Field("left_id", "bigint", required=True),
        Field("right_id", "bigint"),
        Field("left_cluster_id", "bigint", required=True),
        Field("right_cluster_id", "bigint"),
        Field("match_probability", "double"),
    ),
)

# A false merge mixes two people's records and propagates transitively, so the merge threshold is
# above 0.5. Pairs that score between the two thresholds go to manual review.
MERGE_THRESHOLD = 0.7
REVIEW_THRESHOLD = 0.3

# Profiles are candidates if they agree on all columns of a key. Every column is omitted from at least one key,
# so no single typo, address change or name change causes a pair to be missed.
BLOCKING_KEYS = (
    ("date_of_birth", "ssn_last4", "last_name"),
    ("date_of_birth", "ssn_last4", "initial"),
    ("date_of_birth", "ssn_last4", "zip_code"),
    ("date_of_birth", "last_name", "initial"),
    ("date_of_birth", "zip_code", "initial"),
    ("last_name", "ssn_last4", "initial"),
    ("last_name", "zip_code", "first_name"),
    ("birth_year", "zip_code", "first_name"),
)
_DERIVED_BLOCKING_COLUMNS = (
    "substring(record.first_name, 1, 1) AS initial",
    "year(record.date_of_birth) AS birth_year",
)


def resolve(
    warehouse: Warehouse,
    matcher: Matcher,
    merge_from: float = MERGE_THRESHOLD,
    review_from: float = REVIEW_THRESHOLD,
) -> None:
    """Rebuild the resolved golden records, their lineage and the review queue from silver."""
    probability = F.col("match_probability")
    with warehouse.transaction() as transaction:
        silver = transaction.read(SILVER)
        records = silver.select("id", build_matcher_record().alias("record"))
        anchored = materialize(_assign_anchors(records, matcher, merge_from))
        profiles = anchored.filter("identified AND id = anchor")
        scored_pairs = materialize(
            _score_candidates(profiles, matcher).filter(probability >= review_from)
        )
        matches = scored_pairs.filter(probability >= merge_from).select(
            "left_id", "right_id"
        )
        clustered = materialize(
            with_cluster_id(anchored.drop("record"), matches).drop("anchor")
        )
        run_concurrently(
            warehouse.spark,
            lambda: RESOLVED_TABLES.publish(transaction, silver.join(clustered, "id")),
            lambda: transaction.replace(
                REVIEW_QUEUE,
                _build_review_queue(
                    clustered, scored_pairs.filter(probability < merge_from)
                ),
            ),
        )


def _score_candidates(profiles: DataFrame, matcher: Matcher) -> DataFrame:
    flattened = profiles.selectExpr("id", "record.*", *_DERIVED_BLOCKING_COLUMNS)
    record = F.struct(*profiles.schema["record"].dataType.names)
    return matcher.score(
        generate_candidate_pairs(flattened, BLOCKING_KEYS, record)
    ).drop("left", "right")


def _assign_anchors(df: DataFrame, matcher: Matcher, merge_from: float) -> DataFrame:
    """Set each row's `anchor` to the lowest `id` in its profile, or to its own `id` if it is not `identified`."""
    fields = df.schema["record"].dataType.names
    non_placeholders = df.select("id", "record.*").filter("NOT is_placeholder")
    grouped = (
        build_ordered_groups(non_placeholders, fields, ["id"])
        .with_columns(lowest=group_aggregate(F.min, F.col("id")))
        .rows
    )
    records = grouped.select("id", "lowest", F.struct(*fields).alias("record"))
    self_match_scores = matcher.score(
        records.selectExpr("*", "record AS left", "record AS right")
    )
    flagged = self_match_scores.withColumn(
        "identified", F.col("match_probability") >= merge_from
    )
    placeholders = df.filter("record.is_placeholder").selectExpr(
        "id", "id AS anchor", "false AS identified"
    )
    anchored = flagged.selectExpr(
        "id", "if(identified, lowest, id) AS anchor", "identified", "record"
    )
    return union_by_name([anchored, placeholders])


def _build_review_queue(clustered: DataFrame, uncertain_pairs: DataFrame) -> DataFrame:
    """Build the review queue from unidentified rows and uncertain pairs that span two clusters."""
    cross_cluster_pairs = join_pair_records(
        uncertain_pairs, clustered, F.col("cluster_id")
    ).filter("left <> right")
    cases_by_reason = {
        "possible_match": cross_cluster_pairs.withColumnsRenamed(
            {"left": "left_cluster_id", "right": "right_cluster_id"}
        ),
        "unidentified": clustered.filter("NOT identified").selectExpr(
            "id AS left_id", "cluster_id AS left_cluster_id"
        ),
    }
    return union_with_labels(cases_by_reason, "reason")


def get_resolved_rows(snapshot: Snapshot) -> DataFrame:
    """Return each silver row's lineage joined to its resolved golden record, with a `needs_review` flag."""
    queued_ids = (
        snapshot.read(REVIEW_QUEUE)
        .select(F.explode(F.array("left_id", "right_id")).alias("staged_id"))
        .distinct()
    )
    lineage = snapshot.read(RESOLVED_TABLES.lineage)
    # Flag the narrow lineage rows first, so that golden records are shuffled only once.
    flagged = lineage.join(
        queued_ids.withColumn("is_queued", F.lit(True)), "staged_id", "left"
    )
    joined = salted_join(
        flagged,
        snapshot.read(RESOLVED_TABLES.golden),
        ["cluster_id"],
        skewed_like=lineage,
    )
    detail_columns = joined.drop("staged_id", "is_queued").columns
    return joined.select(
        "staged_id", *detail_columns, F.isnotnull("is_queued").alias("needs_review")
    )


def compare_with_match_key(snapshot: Snapshot, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall for the resolved clusters and the match key, given reviews held out from training."""
    match_keys = snapshot.read(SILVER).select("id", "match_key")
    resolved = match_keys.join(
        snapshot.read(RESOLVED_TABLES.lineage).withColumnRenamed("staged_id", "id"),
        "id",
    )
    predictions = join_pair_records(
        get_latest_verdicts(reviews), resolved, F.struct("cluster_id", "match_key")
    ).selectExpr(
        "is_match",
        "left.cluster_id = right.cluster_id AS resolved_clusters",
        "(left.match_key = right.match_key AND left.match_key <> '') IS TRUE AS match_key",
    )
    return compute_confusion_counts(predictions, ["resolved_clusters", "match_key"])
