"""Row factories with defaults, so tests specify only the relevant fields. All personal data is synthetic."""

import csv
import json
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from onefold.model.feeds import FEEDS, LEGACY_FEED, Feed
from onefold.model.schema import Table
from onefold.session import create_local_dataframe
from onefold.sources.warehouse import Warehouse


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_month - 1)


SAMPLE_MEMBER = {
    "first_name": "Ana",
    "last_name": "Berg",
    "date_of_birth": date(1985, 6, 15),
    "ssn_last4": "1234",
    "zip_code": "02134",
    "plan_code": "PPO_GOLD",
}
SAMPLE_MATCH_KEY = "berg|1985-06-15|1234"


def record(feed: Feed, member_id: str | None, **changed) -> dict:
    """Return the sample member record with overrides applied, keyed by the feed's source field names."""
    values = {
        **SAMPLE_MEMBER,
        "date_of_birth": "1985-06-15",
        "source_member_id": member_id,
        **changed,
    }
    return {field: values[column] for column, field in feed.fields.items()}


def make_raw_row(
    row_id: int,
    member_id: str | None,
    feed: Feed = LEGACY_FEED,
    at: datetime = day(1),
    **changed,
) -> dict:
    return {
        "id": row_id,
        "source_system": feed.source,
        "source_row_number": row_id,
        "raw_payload": json.dumps(record(feed, member_id, **changed)),
        "ingested_at": at,
    }


def staged(row_id: int, **changed) -> dict:
    source_key = {"source_system": "source_a", "source_member_id": f"m{row_id}"}
    return {
        "id": row_id,
        **source_key,
        **SAMPLE_MEMBER,
        "match_key": SAMPLE_MATCH_KEY,
        "staged_at": day(1),
        **changed,
    }


def change(
    change_id: int, member_id: str, change_type: str, at: datetime, **changed
) -> dict:
    values = {} if change_type == "delete" else SAMPLE_MEMBER
    source_key = {"source_system": "source_a", "source_member_id": member_id}
    timestamps = {"changed_at": at, "received_at": day(31)}
    return {
        "change_id": change_id,
        **source_key,
        "change_type": change_type,
        **values,
        **timestamps,
        **changed,
    }


def make_delivery_row(
    file_id: int, source: str, body: str | None, at: datetime = day(5)
) -> dict:
    return {
        "file_id": file_id,
        "source_system": source,
        "file_name": f"f{file_id}",
        "delivered_at": at,
        "body": body,
    }


def create_table_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    return create_local_dataframe(
        spark,
        [[row.get(column) for column in table.columns] for row in rows],
        table.ddl,
    )


def append_rows(warehouse: Warehouse, table: Table, *rows: dict) -> None:
    with warehouse.transaction() as txn:
        txn.append(table, create_table_df(warehouse.spark, table, *rows).coalesce(1))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_feeds(output_dir: Path, **records_by_source: list[dict]) -> str:
    """Write one export file per feed from records keyed by source system."""
    output_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        with open(
            output_dir / feed.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            if feed.file_format == "json":
                json.dump(records_by_source.get(feed.source, []), file, indent=2)
            else:
                writer = csv.DictWriter(file, list(feed.fields.values()))
                writer.writeheader()
                writer.writerows(records_by_source.get(feed.source, []))
    return str(output_dir)
