"""Map old golden ids to their successors for downstream consumers, since a full refresh reassigns the ids."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.model.schema import Field, Table, required_integer_fields
from onefold.model.tables import GOLD, IDENTIFIER, LINEAGE
from onefold.operators.ranking import first_per_key, integer_desc_key
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join, find_unmatched_rows
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Snapshot, Transaction

# Pre-refresh snapshots of gold and lineage, retained until the id mapping is published.
PREVIOUS_GOLD = replace(GOLD, name="previous_members_golden")
PREVIOUS_LINEAGE = replace(LINEAGE, name="previous_member_sources", foreign_keys=())

SUCCESSION = Table(
    "golden_id_succession",
    "gold",
    (
        *required_integer_fields("old_golden_id"),
        Field("new_golden_id", "bigint"),
        Field("new_match_key"),
        Field("status", required=True),
        *required_integer_fields("shared_identifiers"),
        Field("is_primary", "boolean", required=True),
    ),
)

_SUCCESSION_PENDING_KEY = "awaits_succession"


def save_previous_ids(tables: Transaction) -> None:
    """Snapshot gold and lineage before a reset.

    Snapshots from an interrupted refresh are not overwritten, because consumers still use those ids.
    """
    if not is_succession_pending(tables):
        tables.adopt(PREVIOUS_GOLD, tables, GOLD)
        tables.adopt(PREVIOUS_LINEAGE, tables, LINEAGE)
        tables.marks[PREVIOUS_GOLD.name][_SUCCESSION_PENDING_KEY] = 1


def is_succession_pending(tables: Snapshot) -> bool:
    """Check whether previous ids were saved and their mapping has not been published yet."""
    return _SUCCESSION_PENDING_KEY in tables.marks[PREVIOUS_GOLD.name]


def publish_succession(tables: Transaction) -> None:
    """Write the mapping from previous to current golden ids, then clear the pre-refresh snapshots."""
    layers = map(tables.read, (PREVIOUS_GOLD, PREVIOUS_LINEAGE, GOLD, LINEAGE))
    tables.replace(SUCCESSION, succession(*layers))
    tables.clear(PREVIOUS_GOLD)
    tables.clear(PREVIOUS_LINEAGE)


def succession(
    old_gold: DataFrame,
    old_lineage: DataFrame,
    new_gold: DataFrame,
    new_lineage: DataFrame,
) -> DataFrame:
    """Return one row per old id and successor, matching on source identifier and falling back to match key.

    `status` is `split` if an id has several successors, `merged` if its only successor is shared with
    another old id, `retired` if it has none, and `kept` otherwise. `is_primary` flags the successor
    that shares the most identifiers, with ties broken by the lowest match key.
    """
    old_keys = materialize(
        old_gold.select(
            F.col("golden_id").alias("old_golden_id"), "match_key"
        ).distinct()
    )
    old_ids = old_keys.select("old_golden_id").distinct()
    new_keys = new_gold.select(F.col("golden_id").alias("new_golden_id"), "match_key")
    old_links = old_lineage.select(
        F.col("golden_id").alias("old_golden_id"), *IDENTIFIER
    )
    new_links = new_lineage.select(
        F.col("golden_id").alias("new_golden_id"), *IDENTIFIER
    )

    shared_links = salted_join(
        old_links.distinct(), new_links, IDENTIFIER, skewed_like=old_links
    )
    shared_counts = materialize(
        shared_links.groupBy("old_golden_id", "new_golden_id").agg(
            F.count("*").alias("shared_identifiers")
        )
    )
    known_id_pairs = salted_join(shared_counts, old_ids, ["old_golden_id"], "left_semi")
    identifier_matches = salted_join(
        known_id_pairs, new_keys, ["new_golden_id"], skewed_like=shared_counts
    )
    unmatched = find_unmatched_rows(old_keys, shared_counts, ["old_golden_id"])
    key_matches = salted_join(unmatched, new_keys, ["match_key"], skewed_like=old_keys)
    pairs = union_by_name([identifier_matches, key_matches]).fillna(
        {"shared_identifiers": 0}
    )
    pairs = materialize(pairs.withColumnRenamed("match_key", "new_match_key"))

    primary_order = [integer_desc_key("shared_identifiers"), "new_match_key"]
    primary_successors = first_per_key(
        pairs,
        ["old_golden_id"],
        primary_order,
        ["new_golden_id"],
        successors=F.count("*"),
    )
    predecessor_counts = pairs.groupBy("new_golden_id").agg(
        F.count("*").alias("predecessors")
    )
    pairs_with_primary = salted_join(
        pairs,
        primary_successors.withColumnRenamed("new_golden_id", "primary_id"),
        ["old_golden_id"],
    )
    mapped = salted_join(
        pairs_with_primary, predecessor_counts, ["new_golden_id"], skewed_like=pairs
    ).selectExpr(
        *pairs.columns,
        "CASE WHEN successors > 1 THEN 'split' WHEN predecessors > 1 THEN 'merged' ELSE 'kept' END AS status",
        "new_golden_id = primary_id AS is_primary",
    )
    retired = find_unmatched_rows(old_ids, pairs, ["old_golden_id"]).selectExpr(
        "old_golden_id",
        "'retired' AS status",
        "0L AS shared_identifiers",
        "false AS is_primary",
    )
    return union_by_name([mapped, retired]).select(SUCCESSION.columns)
