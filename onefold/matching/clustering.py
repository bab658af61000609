"""Cluster silver rows into people using the connected components of the match graph.

All rows with the same match key start as one node, their `anchor`, identified by their lowest id. The
graph therefore contains only people with several keys, and the placeholder is a single node in it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.matching.fuzzy import MISSPELLING_TOLERANCE
from onefold.matching.records import IDENTITY_COLUMNS, comparable
from onefold.model.identity import survivorship_order
from onefold.model.schema import Table, required_integer_fields
from onefold.model.tables import (
    CHANGES,
    IDENTIFIER,
    IDENTIFIER_FIELDS,
    MEMBER_COLUMNS,
    SILVER,
)
from onefold.operators.components import connected_components, edges_within
from onefold.operators.edit_join import edit_distance_join
from onefold.operators.pairs import filter_multi_value_groups
from onefold.operators.ranking import first_per_key
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Transaction, Warehouse

# Rows are the same person if they share a match key or agree on all columns of any of these rules.
# The rules tolerate a changed surname, SSN and birth date respectively.
IDENTITY_RULES = (
    ("first_name", "date_of_birth", "ssn_last4"),
    ("first_name", "last_name", "date_of_birth", "zip_code"),
    ("first_name", "last_name", "ssn_last4", "zip_code"),
)


@dataclass(frozen=True)
class ClusterTables:
    """The golden record and lineage tables of one clustering strategy."""

    golden: Table
    lineage: Table

    @classmethod
    def named(cls, prefix: str, *count_columns: str) -> "ClusterTables":
        """Define both tables with a common name prefix, adding `count_columns` to the golden schema."""
        golden_fields = (
            *required_integer_fields("cluster_id", "winner_id"),
            *CHANGES.pick(*MEMBER_COLUMNS),
            *required_integer_fields("source_count", *count_columns),
        )
        lineage_fields = (
            *required_integer_fields("cluster_id", "staged_id"),
            *IDENTIFIER_FIELDS,
        )
        return cls(
            Table(
                f"{prefix}_members_golden", "gold", golden_fields, key=("cluster_id",)
            ),
            Table(
                f"{prefix}_member_sources", "gold", lineage_fields, key=("staged_id",)
            ),
        )

    def publish(
        self, txn: Transaction, clustered: DataFrame, **aggregates: Column
    ) -> None:
        """Overwrite both tables from silver rows with a `cluster_id`. Survivorship order picks each golden record."""
        golden = first_per_key(
            clustered.withColumn("winner_id", F.col("id")),
            ["cluster_id"],
            survivorship_order(),
            ["winner_id", *MEMBER_COLUMNS],
            source_count=F.count("*"),
            **aggregates,
        )
        lineage = clustered.select(
            "cluster_id", F.col("id").alias("staged_id"), *IDENTIFIER
        )
        run_concurrently(
            txn.spark,
            lambda: txn.replace(self.golden, golden),
            lambda: txn.replace(self.lineage, lineage),
        )


FUZZY_TABLES = ClusterTables.named("fuzzy", "key_count")


def with_cluster_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `cluster_id` to a materialized DataFrame: the lowest anchor in the connected component of each `anchor`."""
    joined = salted_join(df, _cluster_anchors(edges), ["anchor"], "left")
    return joined.withColumn("cluster_id", F.coalesce("cluster_id", "anchor"))


def _cluster_anchors(edges: DataFrame) -> DataFrame:
    return connected_components(edges).selectExpr(
        "node AS anchor", "component AS cluster_id"
    )


def with_anchor(silver: DataFrame) -> DataFrame:
    """Add `anchor`, its row count `anchor_rows` and the `keyed` flag. A row without a match key is its own anchor."""
    has_key = F.expr("(match_key <> '') IS TRUE")
    anchors = silver.filter(has_key).groupBy("match_key").agg(F.min("id"), F.count("*"))
    anchored = salted_join(
        silver,
        anchors.toDF("match_key", "anchor", "anchor_rows"),
        ["match_key"],
        "left",
    )
    filled = anchored.fillna({"anchor_rows": 1}).withColumns(
        {"anchor": F.coalesce("anchor", "id"), "keyed": has_key}
    )
    return materialize(filled)


def build_identity_clusters(
    silver: DataFrame, rules: Sequence[Sequence[str]] = IDENTITY_RULES
) -> DataFrame:
    """Return each silver row's `cluster_id` under the exact-match rules, with the cluster's row and key counts."""
    anchored = with_anchor(
        silver.select("id", "match_key", *map(comparable, IDENTITY_COLUMNS))
    )
    edges = union_by_name(
        run_concurrently(
            anchored.sparkSession,
            *(partial(edges_within, anchored, rule, "anchor") for rule in rules),
        )
    )
    clusters = _cluster_anchors(edges)
    sizes = (
        clusters.join(anchored.filter("id = anchor"), "anchor")
        .groupBy("cluster_id")
        .agg(
            F.sum("anchor_rows").alias("cluster_size"),
            F.count_if("keyed").alias("key_count"),
        )
    )
    linked = materialize(salted_join(clusters, sizes, ["cluster_id"]))
    return salted_join(
        anchored.select("id", "anchor", "anchor_rows", "keyed"),
        linked,
        ["anchor"],
        "left",
    ).selectExpr(
        "id",
        "coalesce(cluster_id, anchor) AS cluster_id",
        "coalesce(cluster_size, anchor_rows) AS cluster_size",
        "coalesce(key_count, bigint(keyed)) AS key_count",
    )


def build_fuzzy_clusters(silver: DataFrame) -> DataFrame:
    """Return silver rows with a `cluster_id` that also tolerates misspelled surnames and missing SSNs.

    Rows with the same birth date and similar surnames are linked if they share their SSN, or if
    either lacks one and they share first name and ZIP. Both cases use the same logic: within a block,
    each probe spelling (flagged by `reaches`) is linked to all rows of all spellings within the edit
    distance limit, including its own. In an SSN block every spelling is a probe; in an address block,
    only those with a row that lacks an SSN. This compares distinct spellings rather than rows, and
    each matched row needs only one edge.
    """
    anchored = with_anchor(silver)
    identities = anchored.select(
        "anchor",
        F.isnull("ssn_last4").alias("no_ssn"),
        *map(comparable, IDENTITY_COLUMNS),
    )
    blocking_keys = ["date_of_birth", "shared"]

    def build_blocks(columns: list[str], is_probe: Column) -> DataFrame:
        candidates = filter_multi_value_groups(
            identities.filter("last_name IS NOT NULL"),
            ["date_of_birth", *columns],
            "anchor",
        )
        blocked = candidates.withColumns(
            {"shared": F.array(*columns), "reaches": is_probe}
        )
        return materialize(
            blocked.select("anchor", *blocking_keys, "last_name", "reaches").distinct()
        )

    block_by_ssn = partial(build_blocks, ["ssn_last4"], F.lit(True))
    block_by_address = partial(
        build_blocks, ["first_name", "zip_code"], F.col("no_ssn")
    )
    block_members = union_by_name(
        run_concurrently(anchored.sparkSession, block_by_ssn, block_by_address)
    )
    spellings = block_members.groupBy(*blocking_keys, "last_name").agg(
        F.min("anchor").alias("hub"),
        F.max("anchor").alias("last_anchor"),
        F.max("reaches").alias("reaches"),
    )
    probes = spellings.filter("reaches").selectExpr(
        *blocking_keys, "last_name AS from_name", "hub AS from_hub"
    )
    fuzzy_matches = edit_distance_join(
        probes,
        spellings.drop("reaches"),
        blocking_keys,
        ("from_name", "last_name"),
        MISSPELLING_TOLERANCE,
    )
    links = materialize(fuzzy_matches.filter("from_hub <> hub OR hub < last_anchor"))

    matched_spellings = (
        links.filter("hub < last_anchor")
        .select(*blocking_keys, "last_name", "hub")
        .distinct()
    )
    star_edges = salted_join(
        block_members, matched_spellings, [*blocking_keys, "last_name"]
    ).select("hub", "anchor")
    return with_cluster_id(anchored, star_edges.union(links.select("from_hub", "hub")))


def publish_fuzzy_golden_records(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fuzzy golden records and their lineage from silver, and return the stored records."""
    with warehouse.transaction() as txn:
        FUZZY_TABLES.publish(
            txn,
            build_fuzzy_clusters(txn.read(SILVER)),
            key_count=F.expr("count_if(keyed AND id = anchor)"),
        )
        return txn.read(FUZZY_TABLES.golden)
