"""Ingest raw source exports into the bronze layer.

A bronze row is identified by its source and its row number in the export, never by its content.
Re-ingesting an export appends only the missing row numbers and never overwrites existing rows.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.functions.json_text import to_json_object
from onefold.model.feeds import FEEDS, Feed
from onefold.model.tables import BRONZE
from onefold.operators.numbering import NumberedRows, number_rows_in_order
from onefold.session import submit_concurrently
from onefold.sources.exports import read_export
from onefold.sources.scratch import scratch_scope
from onefold.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Counts of records read from an export and of new records appended to bronze."""

    rows_read: int
    rows_added: int


def ingest_feed(
    warehouse: Warehouse, feed: Feed, path: str, run_at: datetime
) -> IngestResult:
    """Ingest a single export atomically."""
    return _ingest_exports(
        warehouse,
        {feed.source: partial(_read_feed_export, warehouse.spark, feed, path)},
        run_at,
    )[feed.source]


def ingest_feeds(
    warehouse: Warehouse,
    input_dir: str,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, IngestResult]:
    """Ingest each feed's export from a directory. If one cannot be read, earlier feeds remain committed."""
    readers = {
        feed.source: partial(
            _read_feed_export, warehouse.spark, feed, f"{input_dir}/{feed.file_name}"
        )
        for feed in feeds
    }
    return _ingest_exports(warehouse, readers, run_at)


def ingest_export_tables(
    warehouse: Warehouse, exports: Sequence[tuple[Feed, DataFrame]], run_at: datetime
) -> dict[str, IngestResult]:
    """Ingest exports from DataFrames, producing the same row numbers and payloads as the equivalent files."""
    return _ingest_exports(
        warehouse,
        {feed.source: partial(_to_raw_payloads, feed, rows) for feed, rows in exports},
        run_at,
    )


def _ingest_exports(
    warehouse: Warehouse,
    readers: dict[str, Callable[[], NumberedRows]],
    run_at: datetime,
) -> dict[str, IngestResult]:
    """Read the exports concurrently, then write them sequentially, each in its own transaction."""
    results = {}
    with scratch_scope(warehouse.spark):
        for source, future in zip(
            readers, submit_concurrently(warehouse.spark, *readers.values())
        ):
            export = future.result()
            with warehouse.transaction() as txn:
                results[source] = IngestResult(
                    export.count, _append_new_records(txn, source, export, run_at)
                )
            logger.info(
                "Bronze: read %d rows of %s and added %d.",
                export.count,
                source,
                results[source].rows_added,
            )
    return results


def _read_feed_export(spark: SparkSession, feed: Feed, path: str) -> NumberedRows:
    return read_export(spark, path, feed.file_format, feed.quoted_line_breaks)


def _to_raw_payloads(feed: Feed, rows: DataFrame) -> NumberedRows:
    if feed.file_format == "csv":
        rows = rows.fillna("")
    numbered = number_rows_in_order(rows, ["export_seq"], "source_row_number")
    payload = to_json_object(
        {field: F.col(field.lower()) for field in feed.fields.values()}
    )
    return NumberedRows(
        numbered.rows.select("source_row_number", payload.alias("raw_payload")),
        numbered.count,
    )


def _append_new_records(
    txn: Transaction, source: str, export: NumberedRows, run_at: datetime
) -> int:
    """Append new records and return their count. Loads leave no gaps, so only rows above the high-water mark are checked."""
    high_water_mark = txn.marks[BRONZE.name].get(source, 0)
    if export.count <= high_water_mark:
        return 0
    txn.marks[BRONZE.name][source] = export.count

    row_number = F.col("source_row_number")
    records = export.rows.filter(row_number > high_water_mark)
    if txn.row_count(BRONZE):
        existing = txn.read(BRONZE).filter(
            (F.col("source_system") == source) & (row_number > high_water_mark)
        )
        if not existing.isEmpty():
            records = records.join(
                existing.select(row_number).distinct(), "source_row_number", "left_anti"
            )
    metadata_cols = {
        "id": row_number + txn.max_id(BRONZE),
        "source_system": F.lit(source),
        "ingested_at": timestamp_ntz_literal(run_at),
    }
    return txn.append(BRONZE, records.withColumns(metadata_cols)).count
