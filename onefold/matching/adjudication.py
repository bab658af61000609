"""Override the match key with manual reviews: merge confirmed pairs and split rejected pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import empty_to_null
from onefold.matching.clustering import ClusterTables, with_anchor, with_cluster_id
from onefold.matching.records import join_pair_records
from onefold.matching.reviews import get_latest_verdicts
from onefold.model.identity import survivorship_order
from onefold.model.tables import SILVER
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Warehouse

REVIEWED_TABLES = ClusterTables.named("reviewed", "key_count", "open_conflicts")


def publish_reviewed_golden_records(
    warehouse: Warehouse, reviews: DataFrame
) -> DataFrame:
    """Rebuild the reviewed golden records and their lineage in one transaction, and return the stored records.

    `open_conflicts` counts the rejected pairs that are still connected transitively through other links.
    """
    with warehouse.transaction() as txn:
        silver = txn.read(SILVER)
        REVIEWED_TABLES.publish(
            txn,
            silver.join(build_reviewed_clusters(silver, reviews), "id"),
            key_count=F.count_distinct(empty_to_null("match_key")),
            open_conflicts=F.sum("denials"),
        )
        return txn.read(REVIEWED_TABLES.golden)


def build_reviewed_clusters(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each silver `id`, its `cluster_id` and `denials`, its count of rejected pairs with higher ids in the cluster.

    When a rejected pair shares a match key, the row with lower survivorship priority is detached from
    that key. A confirmed match can still link it to any row.
    """
    key_and_rank = F.struct(
        empty_to_null("match_key").alias("key"),
        F.struct(*survivorship_order()).alias("place"),
    )
    detached_id_expr = "if(NOT is_match AND left.key = right.key, if(left.place < right.place, right_id, left_id), NULL) AS id"
    pairs = join_pair_records(get_latest_verdicts(reviews), silver, key_and_rank)
    pairs = materialize(
        pairs.selectExpr("left_id", "right_id", "is_match", detached_id_expr)
    )

    detached = pairs.select("id", F.lit(True).alias("detached")).dropna().distinct()
    keys = silver.select("id", "match_key").join(detached, "id", "left")
    anchored = with_anchor(
        materialize(keys.selectExpr("id", "if(detached, NULL, match_key) AS match_key"))
    )
    confirmed_edges = join_pair_records(
        pairs.filter("is_match"), anchored, F.col("anchor")
    ).select("left", "right")
    clusters = materialize(
        with_cluster_id(anchored, confirmed_edges).select("id", "cluster_id")
    )

    rejected = join_pair_records(
        pairs.filter("NOT is_match"), clusters, F.col("cluster_id")
    )
    conflicts = (
        rejected.filter("left = right")
        .groupBy(F.col("left_id").alias("id"))
        .agg(F.count("*").alias("denials"))
    )
    return clusters.join(conflicts, "id", "left").fillna({"denials": 0})
