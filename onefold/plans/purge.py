"""Purge records deleted at the source from every layer, and write an audit receipt that contains no PII.

After a purge, no table references the data files that held those records. As with all replaced
files, physical deletion is left to the storage retention policy.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.model.feeds import FEEDS, Feed
from onefold.model.schema import Field, Table, required_integer_fields
from onefold.model.tables import (
    BRONZE,
    GOLD,
    IDENTIFIER,
    LINEAGE,
    MEMBER_COLUMNS,
    SILVER,
)
from onefold.operators.reshape import union_by_name, union_with_labels
from onefold.operators.skew import (
    prefilter_by_batch_keys,
    salted_join,
    find_unmatched_rows,
)
from onefold.plans.changes import APPLIED_CHANGES, latest_states, record_states
from onefold.plans.conform import is_known_source, with_raw_fields
from onefold.plans.silver import QUARANTINE
from onefold.plans.survivorship import select_survivors
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize, materialize_with_count
from onefold.sources.warehouse import Transaction, Warehouse

PURGE_RECEIPTS = Table(
    "purge_receipts",
    "dq",
    (
        Field("table_name", required=True),
        *required_integer_fields("row_id"),
        Field("action", required=True),
        Field("winner_id", "bigint"),
        Field("source_count", "bigint"),
        Field("purged_at", "timestamp_ntz", required=True),
    ),
)


def purge_deleted(
    warehouse: Warehouse,
    changes: DataFrame,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Atomically purge the identifiers whose latest change is a delete from all tables.

    An affected golden record is rebuilt under the same id from the remaining silver rows, or removed
    with its lineage if none remain. Returns the receipt: one row per stored row that was `removed` or
    `rebuilt`. A table with nothing to purge is not rewritten.
    """
    with warehouse.transaction() as tables:
        deletes = (
            latest_states(record_states(changes))
            .filter("is_deleted")
            .select(APPLIED_CHANGES.columns)
        )
        deletes = materialize(deletes)
        purged = deletes.select(IDENTIFIER)
        deleted_bronze, deleted_silver, deleted_links, _ = run_concurrently(
            tables.spark,
            partial(_purge_bronze, tables, purged, feeds),
            partial(_purge_silver, tables, purged),
            lambda: materialize(
                salted_join(tables.read(LINEAGE), purged, IDENTIFIER, "left_semi")
            ),
            lambda: tables.append(
                APPLIED_CHANGES, tables.lacking(APPLIED_CHANGES, deletes)
            ),
        )
        affected_gold, orphaned_links = _purge_gold(
            tables, purged, deleted_silver, deleted_links
        )
        affected = {
            BRONZE: deleted_bronze,
            SILVER: deleted_silver,
            GOLD: affected_gold,
            LINEAGE: union_by_name([deleted_links, orphaned_links]),
        }
        rows_by_table = {
            table.name: rows.withColumn("row_id", F.col(table.columns[0]))
            for table, rows in affected.items()
        }
        action = F.expr("if(winner_id IS NULL, 'removed', 'rebuilt')")
        receipt = union_with_labels(rows_by_table, "table_name").withColumns(
            {"action": action, "purged_at": timestamp_ntz_literal(run_at)}
        )
        return tables.append(
            PURGE_RECEIPTS, receipt.select(PURGE_RECEIPTS.columns)
        ).rows


def _delete_rows(
    tables: Transaction, rows_to_delete: DataFrame, *target_tables: Table
) -> DataFrame:
    """Delete rows by id from the target tables and return the materialized `rows_to_delete`."""
    rows_to_delete, count = materialize_with_count(rows_to_delete)
    for table in target_tables if count else ():
        tables.replace(
            table,
            tables.read(table).join(rows_to_delete.select("id"), "id", "left_anti"),
        )
    return rows_to_delete


def _purge_bronze(
    tables: Transaction, purged: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    parsed = with_raw_fields(tables.read(BRONZE).filter(is_known_source(feeds)), feeds)
    identifiers = materialize(
        parsed.select("id", "source_system", "raw.source_member_id").dropna()
    )
    return _delete_rows(
        tables,
        salted_join(identifiers, purged, IDENTIFIER, "left_semi").select("id"),
        BRONZE,
        QUARANTINE,
    )


def _purge_silver(tables: Transaction, purged: DataFrame) -> DataFrame:
    rows = tables.read(SILVER).select("id", "match_key", *IDENTIFIER)
    return _delete_rows(
        tables,
        salted_join(rows, purged, IDENTIFIER, "left_semi").select("id", "match_key"),
        SILVER,
    )


def _purge_gold(
    tables: Transaction,
    purged: DataFrame,
    deleted_silver: DataFrame,
    deleted_links: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Cascade deletes to gold and lineage. Return the rebuilt or removed records and the orphaned links deleted."""
    gold = tables.read(GOLD)
    lineage = tables.read(LINEAGE)
    flagged = gold
    for deleted_rows, join_key in (
        (deleted_links, "golden_id"),
        (deleted_silver, "match_key"),
    ):
        flags = deleted_rows.select(
            join_key, F.lit(True).alias(f"lost_{join_key}")
        ).distinct()
        flagged = salted_join(flagged, flags, [join_key], "left", skewed_like=gold)
    is_affected = F.expr("(lost_golden_id OR lost_match_key) IS TRUE")
    affected = flagged.filter(is_affected).select(
        "golden_id", "match_key", "created_at"
    )
    affected, affected_count = materialize_with_count(affected)

    remaining = salted_join(
        tables.read(SILVER),
        affected.select("match_key").distinct(),
        ["match_key"],
        "left_semi",
    )
    survivors = select_survivors(remaining, ["id", *MEMBER_COLUMNS]).withColumnRenamed(
        "id", "winner_id"
    )
    recomputed = materialize(salted_join(affected, survivors, ["match_key"], "left"))
    if affected_count:
        rebuilt = recomputed.filter("winner_id IS NOT NULL")
        tables.replace(
            GOLD,
            union_by_name([flagged.filter(~is_affected), rebuilt]).select(GOLD.columns),
        )

    removed_ids = recomputed.filter("winner_id IS NULL").select("golden_id").distinct()
    orphaned_ids = materialize(
        find_unmatched_rows(
            removed_ids,
            prefilter_by_batch_keys(tables.read(GOLD), recomputed, ["golden_id"]),
            ["golden_id"],
        )
    )
    remaining_links = salted_join(lineage, purged, IDENTIFIER, "left_anti")
    if affected_count or not deleted_links.isEmpty():
        tables.replace(
            LINEAGE,
            salted_join(
                remaining_links,
                orphaned_ids,
                ["golden_id"],
                "left_anti",
                skewed_like=lineage,
            ),
        )
    return recomputed, salted_join(
        remaining_links, orphaned_ids, ["golden_id"], "left_semi", skewed_like=lineage
    )
