"""Queries for ingesting exports and deliveries, and for auditing the ingested data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.csv_text import get_extra_fields
from onefold.functions.json_text import object_keys
from onefold.model.feeds import (
    API_FEED,
    EXPORT_TABLES,
    FEEDS,
    LEGACY_FEED,
    PARTNER_FEED,
    Feed,
)
from onefold.model.tables import BRONZE, DELIVERIES
from onefold.plans.bronze import ingest_export_tables
from onefold.plans.conform import is_known_source, with_raw_fields
from onefold.plans.deliveries import DELIVERED_RECORDS, ingest_deliveries
from onefold.queries.inputs import (
    RUN_AT,
    read,
    create_scratch_warehouse,
    with_stored_id,
)
from onefold.reports import intake

# Maps output column names to the raw (uncleansed) fields of delivered records.
_DELIVERED_FIELDS = {
    "member_id": "source_member_id",
    "first_name": "first_name",
    "last_name": "last_name",
    "birth_date": "date_of_birth",
    "ssn": "ssn_last4",
    "zip": "zip_code",
    "plan": "plan_code",
}


def bronze_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after ingesting the current exports. Previously ingested row numbers keep their payloads."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    max_stored_id = warehouse.snapshot().max_id(BRONZE)
    exports = [
        (feed, read(spark, data_dir, EXPORT_TABLES[feed.source])) for feed in FEEDS
    ]
    ingest_export_tables(warehouse, exports, RUN_AT)
    bronze_df = with_raw_fields(warehouse.read(BRONZE)).selectExpr(
        "id",
        "source_system",
        "source_row_number",
        "raw.source_member_id AS member_id",
        "ingested_at",
    )
    return with_stored_id(bronze_df, BRONZE, max_stored_id)


def _ingest_and_read_deliveries(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as tables:
        ingest_deliveries(
            tables,
            read(spark, data_dir, DELIVERIES).filter(is_known_source(feeds)),
            RUN_AT,
            feeds,
        )
    return with_raw_fields(warehouse.read(DELIVERED_RECORDS), feeds)


def _delivered_fields() -> list[Column]:
    return [
        F.col(f"raw.{column}").alias(name) for name, column in _DELIVERED_FIELDS.items()
    ]


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and return their records, parsing each file with its own header."""
    records_df = _ingest_and_read_deliveries(spark, data_dir, LEGACY_FEED, API_FEED)
    extra_fields = get_extra_fields(F.col("raw_payload")).alias("surplus")
    return records_df.select(
        "file_id", "record_no", "source_system", *_delivered_fields(), extra_fields
    )


def ingest_json_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered JSON files and return each element with its keys. Malformed files are quarantined."""
    payload_keys = F.coalesce(object_keys(F.col("raw_payload")), F.array()).alias(
        "payload_keys"
    )
    return _ingest_and_read_deliveries(spark, data_dir, PARTNER_FEED).select(
        "file_id", "record_no", payload_keys, *_delivered_fields()
    )


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected payload keys per source."""
    return intake.payload_key_audit(read(spark, data_dir, BRONZE))


def raw_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of birth date, SSN and ZIP code formats per source."""
    return intake.format_profile(read(spark, data_dir, BRONZE))
