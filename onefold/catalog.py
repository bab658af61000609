"""Catalog of all warehouse tables, used for ad hoc SQL and maintenance."""

from onefold.matching.adjudication import REVIEWED_TABLES
from onefold.matching.clustering import FUZZY_TABLES
from onefold.matching.resolution import RESOLVED_TABLES, REVIEW_QUEUE
from onefold.model.schema import Table
from onefold.model.tables import BRONZE, GOLD, LINEAGE, QUALITY_LOG, SILVER
from onefold.plans.changes import (
    APPLIED_CHANGES,
    GOLD_CHANGES,
    HISTORY,
    REJECTED_CHANGES,
)
from onefold.plans.crosswalk import build_crosswalk_table
from onefold.plans.deliveries import DELIVERED_RECORDS, DELIVERY_LEDGER, REJECTED_FILES
from onefold.plans.gold_history import GOLD_HISTORY
from onefold.plans.purge import PURGE_RECEIPTS
from onefold.plans.silver import QUARANTINE
from onefold.plans.succession import PREVIOUS_GOLD, PREVIOUS_LINEAGE, SUCCESSION
from onefold.plans.watermarks import WATERMARKS
from onefold.sources.warehouse import Snapshot, Warehouse
from onefold.streaming.changes import MEMBER_STATE, RESOLVED_CHANGES
from onefold.streaming.layers import LIVE_GOLD, LIVE_LINEAGE, STREAMED_ROWS_METRIC
from onefold.streaming.monitor import DAILY_QUALITY

LIVE_TABLES = {
    live_table.log: live_table
    for live_table in (LIVE_GOLD, MEMBER_STATE, DAILY_QUALITY)
}

_BRONZE_TABLES = (BRONZE, DELIVERED_RECORDS, DELIVERY_LEDGER)
_SILVER_TABLES = (SILVER, WATERMARKS, HISTORY, APPLIED_CHANGES)
_GOLD_TABLES = (
    GOLD,
    LINEAGE,
    GOLD_CHANGES,
    GOLD_HISTORY,
    SUCCESSION,
    build_crosswalk_table(),
)
_STREAMING_TABLES = (*LIVE_TABLES, LIVE_LINEAGE, RESOLVED_CHANGES)
_MATCHING_TABLES = (
    *(
        table
        for outputs in (FUZZY_TABLES, RESOLVED_TABLES, REVIEWED_TABLES)
        for table in (outputs.golden, outputs.lineage)
    ),
    REVIEW_QUEUE,
)
_AUDIT_TABLES = (
    QUALITY_LOG,
    PURGE_RECEIPTS,
    QUARANTINE,
    REJECTED_CHANGES,
    REJECTED_FILES,
)

TABLES = {
    table.name: table
    for table in (
        *_BRONZE_TABLES,
        *_SILVER_TABLES,
        *_GOLD_TABLES,
        *_STREAMING_TABLES,
        *_MATCHING_TABLES,
        *_AUDIT_TABLES,
    )
}

# A reset preserves run logs, tables derived only from the change log, and old golden ids not yet mapped to new ones.
TABLES_PRESERVED_ON_RESET = (
    *(QUALITY_LOG, DAILY_QUALITY.log, PURGE_RECEIPTS),
    *(HISTORY, MEMBER_STATE.log, APPLIED_CHANGES, REJECTED_CHANGES),
    *(PREVIOUS_GOLD, PREVIOUS_LINEAGE),
)


def create_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a temp view of the same name."""
    for name, table in TABLES.items():
        snapshot.read(table).createOrReplaceTempView(name)
    for live_table in LIVE_TABLES.values():
        live_table.read(snapshot).createOrReplaceTempView(live_table.current.name)


def compact_table(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's small files into evenly sized ones. For a streaming log, also drop superseded rows."""
    with warehouse.transaction() as txn:
        df = LIVE_TABLES[table].newest(txn) if table in LIVE_TABLES else txn.read(table)
        write_result = txn.replace(table, df.hint("rebalance"))
        if STREAMED_ROWS_METRIC in txn.marks[table.name]:
            txn.marks[table.name][STREAMED_ROWS_METRIC] += write_result.count
