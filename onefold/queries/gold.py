"""Queries for golden records, golden IDs and lineage."""

from pyspark.sql import DataFrame, SparkSession

from onefold.model.tables import BRONZE, CHANGES, GOLD, LINEAGE, SILVER
from onefold.plans import gold, refresh, survivorship
from onefold.plans.crosswalk import publish_crosswalk
from onefold.quality.constraints import LoadRefused
from onefold.queries.inputs import (
    RUN_AT,
    read,
    read_tables,
    create_scratch_warehouse,
    with_stored_id,
)
from onefold.reports import drift, lookups
from onefold.session import create_local_dataframe
from onefold.sources.warehouse import open_tables


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of gold and lineage, and return one golden record per silver match key."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER)
    gold.load_gold(warehouse, RUN_AT)
    return warehouse.read(GOLD).drop("created_at")


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the surviving silver records into gold and return each row with its merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER, GOLD)
    max_stored_id = warehouse.snapshot().max_id(GOLD)
    merged_df = gold.load_gold(warehouse, RUN_AT).rows
    return with_stored_id(
        merged_df.select("action", *GOLD.columns), GOLD, max_stored_id
    )


def gold_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations that fail a strict gold load, or an empty DataFrame if the load succeeds."""
    try:
        gold.load_gold(
            create_scratch_warehouse(spark, data_dir, SILVER, GOLD, LINEAGE),
            RUN_AT,
            strict=True,
        )
    except LoadRefused as error:
        return error.violations
    return create_local_dataframe(spark, [], gold.GOLD_VIOLATIONS.ddl)


def lineage_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return lineage, linking every silver row to its existing golden record."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER, GOLD, LINEAGE)
    with warehouse.transaction() as tables:
        gold.relink(tables, RUN_AT)
    return warehouse.read(LINEAGE)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh silver and gold from bronze, and return gold with its lineage link counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, SILVER, GOLD, LINEAGE)
    max_stored_id = warehouse.snapshot().max_id(GOLD)
    refresh.incremental_refresh(warehouse, RUN_AT)
    tables = warehouse.snapshot()
    return with_stored_id(
        gold.with_link_count(tables.read(GOLD), tables.read(LINEAGE)),
        GOLD,
        max_stored_id,
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the silver rows within each match key."""
    return survivorship.rank_candidates(read(spark, data_dir, SILVER))


def golden_field_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build golden records, filling missing fields from lower-priority rows."""
    return survivorship.apply_field_survivorship(read(spark, data_dir, SILVER))


def assign_golden_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match key's golden ID, reusing existing IDs and assigning new ones sequentially in key order."""
    return gold.assign_golden_ids(*read_tables(spark, data_dir, SILVER, GOLD))


def member_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the crosswalk from golden IDs to source member IDs."""
    return publish_crosswalk(create_scratch_warehouse(spark, data_dir, GOLD, LINEAGE))


def lookup_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the silver and golden records for every identifier in the change log."""
    return lookups.look_up_identifiers(
        *read_tables(spark, data_dir, CHANGES, SILVER, GOLD)
    )


def trace_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every golden record's lineage links back to the upstream silver and bronze rows."""
    return lookups.build_audit_trail(open_tables(spark, data_dir))


def gold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the stored gold table and one rebuilt from silver."""
    return drift.gold_drift(*read_tables(spark, data_dir, SILVER, GOLD))


def lineage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the identifiers that a lineage rebuild would add, drop or reassign."""
    return drift.lineage_drift(*read_tables(spark, data_dir, SILVER, GOLD, LINEAGE))
