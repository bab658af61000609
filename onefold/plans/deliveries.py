"""Ingest correction files that are delivered as a table with one whole file per row.

Unlike a full export, each of these small files has its own header or keys and may be malformed.
Their records go to a separate bronze table, because record numbers are only meaningful within a
file. A ledger holds one row per file, and unparseable files are quarantined with their bodies.

The silver load ignores existing identifiers, so corrections are applied as CDC records instead.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions import csv_text, json_text
from onefold.functions.dates import timestamp_ntz_literal
from onefold.functions.logic import case_when
from onefold.model.feeds import FEEDS, Feed
from onefold.model.schema import Field, Table
from onefold.model.tables import (
    BRONZE,
    DELIVERIES,
    IDENTIFIER,
    MEMBER_COLUMNS,
    MEMBER_FIELDS,
    SILVER,
)
from onefold.operators.numbering import with_new_ids
from onefold.operators.ranking import (
    first_per_key,
    first_row,
    integer_desc_key,
    timestamp_desc_key,
)
from onefold.operators.skew import salted_join
from onefold.plans.changes import apply_changes
from onefold.plans.conform import is_known_source, per_feed, get_valid_rows
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Transaction, Warehouse, WriteResult

DELIVERED_RECORDS = Table(
    "members_raw_delivered",
    "bronze",
    (
        *BRONZE.pick("id", "source_system"),
        *DELIVERIES.pick("file_id", "delivered_at"),
        Field("record_no", "bigint", required=True),
        *BRONZE.pick("raw_payload", "ingested_at"),
    ),
    key=("file_id", "record_no"),
    id_column="id",
)

DELIVERY_LEDGER = Table(
    "delivery_ledger",
    "bronze",
    (
        *DELIVERIES.pick("file_id", "source_system", "file_name"),
        Field("status", required=True),
        Field("landed_rows", "bigint", required=True),
    ),
    key=("file_id",),
)

REJECTED_FILES = Table(
    "rejected_files",
    "quarantine",
    (*DELIVERIES.fields, Field("reason", required=True)),
    key=("file_id",),
)


def ingest_deliveries(
    tables: Transaction,
    files: DataFrame,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> WriteResult:
    """Ingest the files that are not yet in the ledger and return the appended records."""
    parsed = materialize(_parse_files(tables.lacking(DELIVERY_LEDGER, files), feeds))

    exploded_payloads = F.posexplode("payloads").alias("record_no", "raw_payload")
    records = parsed.select(
        "source_system", "file_id", "delivered_at", exploded_payloads
    )
    records = records.withColumns(
        {
            "record_no": F.col("record_no") + 1,
            "ingested_at": timestamp_ntz_literal(run_at),
        }
    )
    records = with_new_ids(records, "id", tables.max_id(DELIVERED_RECORDS))
    ledger = parsed.withColumns(
        {
            "status": F.when(F.isnull("reason"), "landed").otherwise("rejected"),
            "landed_rows": F.coalesce(F.array_size("payloads"), F.lit(0)),
        }
    )
    ingested, *_ = run_concurrently(
        tables.spark,
        lambda: tables.append(DELIVERED_RECORDS, records),
        lambda: tables.append(DELIVERY_LEDGER, ledger.select(DELIVERY_LEDGER.columns)),
        lambda: tables.append(
            REJECTED_FILES, parsed.filter("reason IS NOT NULL").drop("payloads")
        ),
    )
    return ingested


def apply_corrections(
    warehouse: Warehouse,
    files: DataFrame,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Ingest new files and merge their records into silver in one transaction. Return the changed silver rows.

    Corrections are partial updates. An omitted SSN, ZIP or plan keeps its existing value, while
    an empty value or an explicit JSON null clears it.
    """
    with warehouse.transaction() as tables:
        ingested = ingest_deliveries(tables, files, run_at, feeds)
        return apply_changes(
            tables, _to_change_records(ingested.rows, tables.read(SILVER), feeds)
        ).filter("action <> 'kept'")


def _to_change_records(
    records: DataFrame, silver: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Convert each identifier's latest valid record to an update at delivery time, carrying omitted fields forward."""
    latest_first = [
        timestamp_desc_key("delivered_at"),
        integer_desc_key("file_id"),
        integer_desc_key("record_no"),
    ]
    optional_columns = [field.name for field in MEMBER_FIELDS if not field.required]
    latest_sent_aggs = {
        f"sent_{name}": first_row(
            latest_first, [name, "delivered_at"], _has_field(name, feeds)
        )
        for name in optional_columns
    }
    value_columns = ["file_id", *MEMBER_COLUMNS, "delivered_at", "ingested_at"]
    latest = materialize(
        first_per_key(
            get_valid_rows(records, feeds),
            IDENTIFIER,
            latest_first,
            value_columns,
            **latest_sent_aggs,
        )
    )

    matched_silver = salted_join(
        silver, latest.select(IDENTIFIER), IDENTIFIER, "left_semi"
    )
    latest_stored = first_row(
        [timestamp_desc_key("staged_at"), "id"], [*optional_columns, "staged_at"]
    )
    joined = latest.join(
        matched_silver.groupBy(*IDENTIFIER).agg(latest_stored.alias("stored")),
        IDENTIFIER,
        "left",
    )

    def resolve_value(name: str) -> Column:
        sent = F.col(f"sent_{name}")
        stored = F.col("stored")
        is_current = F.isnotnull(sent) & (
            F.isnull(stored) | (sent["delivered_at"] >= stored["staged_at"])
        )
        return (
            F.when(is_current, sent[name])
            .when(F.isnotnull(stored), stored[name])
            .otherwise(F.col(name))
        )

    return joined.withColumns(
        {name: resolve_value(name) for name in optional_columns}
    ).selectExpr(
        "file_id AS change_id",
        *IDENTIFIER,
        "'update' AS change_type",
        *MEMBER_COLUMNS,
        "delivered_at AS changed_at",
        "ingested_at AS received_at",
    )


def _has_field(column: str, feeds: Sequence[Feed]) -> Column:
    """Check whether the payload has a field for `column`. CSV has no nulls, so a null there means a missing field."""

    def has_json_key(feed: Feed) -> Column:
        has_key = F.array_contains(
            F.json_object_keys("raw_payload"), feed.fields[column]
        )
        return F.lit(False) if feed.file_format == "csv" else has_key

    return F.isnotnull(f"raw.{column}") | per_feed(feeds, has_json_key)


def _parse_files(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse each file into `payloads`. Only rejected files get a `reason` and retain their `body`."""
    body = F.col("body")
    formats = dict.fromkeys(feed.file_format for feed in feeds)
    payloads = case_when(
        (
            is_known_source([feed for feed in feeds if feed.file_format == name]),
            _extract_payloads(body, name),
        )
        for name in formats
    )
    reason = (
        F.when(~is_known_source(feeds), "unknown_source")
        .when(F.isnull(body), "no_body")
        .when(F.isnull("payloads"), "not_a_json_array")
    )
    parsed = files.withColumn("payloads", payloads)
    return parsed.withColumns(
        {"reason": reason, "body": F.when(F.isnull("payloads"), body)}
    )


def _extract_payloads(body: Column, file_format: str) -> Column:
    readers = {
        "csv": csv_text.file_payloads,
        "json": json_text.array_elements,
        "jsonl": json_text.lines,
    }
    return readers[file_format](body)
