"""Queries that cleanse bronze and load silver."""

import logging

from pyspark.sql import DataFrame, SparkSession

from onefold.model.feeds import API_FEED, FEEDS, LEGACY_FEED, PARTNER_FEED, Feed
from onefold.model.tables import BRONZE, GOLD, IDENTIFIER, MEMBER_COLUMNS, SILVER
from onefold.operators.skew import salted_join
from onefold.plans.conform import (
    SOURCE_COLUMNS,
    conform,
    is_known_source,
    find_schema_violations,
)
from onefold.plans.silver import QUARANTINE, load_silver, reprocess_quarantine
from onefold.plans.watermarks import load_since_watermarks
from onefold.quality.constraints import LoadRefused
from onefold.queries.inputs import (
    RUN_AT,
    read,
    read_tables,
    create_scratch_warehouse,
    with_stored_id,
)
from onefold.reports import intake

logger = logging.getLogger(__name__)

_STAGED_COLUMNS = [*IDENTIFIER, *MEMBER_COLUMNS, "match_key"]


def _conform_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    feed_df = read(spark, data_dir, BRONZE).filter(is_known_source([feed]))
    return conform(feed_df, [feed]).select("id", *SOURCE_COLUMNS, "bad_date")


def conform_source_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy feed's bronze rows to the common schema, parsing ISO and US date formats."""
    return _conform_feed(spark, data_dir, LEGACY_FEED)


def conform_source_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the partner feed's bronze rows to the common schema, truncating ZIP+4 and mapping plan tiers."""
    return _conform_feed(spark, data_dir, PARTNER_FEED)


def conform_source_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the API feed's bronze rows to the common schema, parsing epochs, padding ZIPs and mapping plan names."""
    return _conform_feed(spark, data_dir, API_FEED)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after an initial load into an empty table: the first valid record per identifier."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    load_silver(warehouse, RUN_AT)
    return warehouse.read(SILVER).select(_STAGED_COLUMNS)


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after appending new identifiers from bronze. The load runs twice to show it is idempotent."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, SILVER)
    max_existing_id = warehouse.snapshot().max_id(SILVER)
    load_silver(warehouse, RUN_AT)
    load_silver(warehouse, RUN_AT)
    return with_stored_id(
        warehouse.read(SILVER).select("id", *_STAGED_COLUMNS, "staged_at"),
        SILVER,
        max_existing_id,
    )


def silver_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations that make a strict load reject all of bronze, or no rows if validation passes."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    try:
        load_silver(warehouse, RUN_AT, strict=True)
    except LoadRefused as error:
        logger.warning("%s", error)
        return error.violations
    return find_schema_violations(warehouse.read(BRONZE))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows quarantined by a silver load, with their full payload and rejection reason."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    load_silver(warehouse, RUN_AT)
    return warehouse.read(QUARANTINE)


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows released to silver once the feeds accept epoch birth dates before 1970."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, SILVER)
    load_silver(warehouse, RUN_AT)
    updated_feeds = [feed.accepting_negative_epochs() for feed in FEEDS]
    return reprocess_quarantine(warehouse, RUN_AT, updated_feeds).added.select(
        *_STAGED_COLUMNS, "bronze_id"
    )


def watermark_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a watermark-based load adds to silver, with their source's old and new watermarks.

    The load is rerun from the saved watermarks to show that it adds no further rows.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, SILVER)
    first_run = load_since_watermarks(warehouse, RUN_AT)
    rerun = load_since_watermarks(warehouse, RUN_AT)
    added_df = salted_join(
        first_run.added.unionByName(rerun.added),
        first_run.watermarks,
        ["source_system"],
    )
    return added_df.select(*_STAGED_COLUMNS, "old_watermark", "new_watermark")


def recover_pre1970_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover API records rejected for a negative epoch birth date, with their matching golden ids."""
    return intake.recover_negative_epochs(*read_tables(spark, data_dir, BRONZE, GOLD))


def source_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows by load outcome, per source and day."""
    return intake.load_funnel(*read_tables(spark, data_dir, BRONZE, SILVER))


def ignored_source_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source updates that were never applied to silver."""
    return intake.find_ignored_edits(*read_tables(spark, data_dir, BRONZE, SILVER))
