"""Streaming jobs that incrementally update the bronze, silver and gold layers.

The silver and gold jobs keep per-key state in Spark's state store. A micro-batch does not reread
their previous output, and writes only new or updated rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal, utc_now
from onefold.model.feeds import FEEDS, Feed
from onefold.model.identity import survivorship_order
from onefold.model.schema import Table
from onefold.model.tables import (
    BRONZE,
    DELIVERIES,
    GOLD,
    IDENTIFIER,
    LINEAGE,
    MEMBER_COLUMNS,
    SILVER,
)
from onefold.operators.ranking import first_row
from onefold.operators.skew import salted_join
from onefold.plans.deliveries import DELIVERY_LEDGER, ingest_deliveries
from onefold.plans.silver import QUARANTINE, append_staged, prepare_staging_rows
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Transaction, Warehouse
from onefold.streaming.batches import StreamJob
from onefold.streaming.state import (
    LiveTable,
    deduplicate_by_first_arrival,
    is_first_batch,
    with_arrival_time,
)

Clock = Callable[[], datetime]

LIVE_GOLD = LiveTable(replace(GOLD, name="live_members_golden"))
LIVE_LINEAGE = replace(LINEAGE, name="live_member_sources", foreign_keys=())

# Key in a table's marks for the number of written rows tracked by the silver stream's state.
STREAMED_ROWS_METRIC = "streamed_rows"


def file_ingestion_job(
    feeds: Sequence[Feed] = FEEDS, clock: Clock = utc_now
) -> StreamJob:
    """Build a job that ingests each delivered file once and records it in the delivery ledger."""
    return StreamJob(
        DELIVERIES,
        DELIVERY_LEDGER,
        lambda txn, files_df: ingest_deliveries(txn, files_df, clock(), feeds),
    )


def silver_job(feeds: Sequence[Feed] = FEEDS, clock: Clock = utc_now) -> StreamJob:
    """Build a job that stages the first valid row per identifier and quarantines each invalid row once.

    Rows are deduplicated by arrival order, with ties broken by the lowest id.
    """

    def validate_and_deduplicate(bronze_df: DataFrame) -> DataFrame:
        validated_df = prepare_staging_rows(bronze_df, feeds)
        keyed_df = validated_df.withColumn(
            "rejected_id", F.when(F.isnotnull("reason"), F.col("id"))
        )
        value_columns = [
            name for name in validated_df.columns if name not in IDENTIFIER
        ]
        return deduplicate_by_first_arrival(
            keyed_df, [*IDENTIFIER, "rejected_id"], ["id"], value_columns
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        valid_df = batch_df.filter("reason IS NULL").selectExpr(
            *IDENTIFIER, *MEMBER_COLUMNS, "match_key", "id AS bronze_id"
        )
        rejected_df = batch_df.filter("reason IS NOT NULL").select(QUARANTINE.columns)
        write_results = run_concurrently(
            txn.spark,
            lambda: append_staged(
                txn, _exclude_existing_rows(txn, SILVER, valid_df), clock()
            ),
            lambda: txn.append(
                QUARANTINE, _exclude_existing_rows(txn, QUARANTINE, rejected_df)
            ),
        )
        for table, result in zip((SILVER, QUARANTINE), write_results):
            txn.marks[table.name][STREAMED_ROWS_METRIC] = (
                txn.marks[table.name].get(STREAMED_ROWS_METRIC, 0) + result.count
            )

    return StreamJob(BRONZE, SILVER, write_batch, validate_and_deduplicate)


def _exclude_existing_rows(txn: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Drop rows already in `table` if other jobs have also written to it.

    Spark's state tracks only rows from this stream, so it cannot deduplicate against other writers.
    """
    has_other_writers = txn.rows_written(table) != txn.marks[table.name].get(
        STREAMED_ROWS_METRIC, 0
    )
    return txn.lacking(table, df) if has_other_writers else df


def gold_job(clock: Clock = utc_now) -> StreamJob:
    """Build a job that merges incoming silver rows into `LIVE_GOLD` and `LIVE_LINEAGE`.

    Each silver row must have a unique id. Unlike the batch upsert, a higher-ranked row replaces all
    member columns, so the result does not depend on arrival order. A key's golden id is derived from
    its first row to arrive, so it never changes.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        gold_df = batch_df.filter("link IS NULL")
        links_df = batch_df.filter("link IS NOT NULL").select("match_key", "link.*")
        lineage_df = salted_join(
            links_df, gold_df.select("match_key", "golden_id"), ["match_key"]
        ).drop("match_key")
        run_concurrently(
            txn.spark,
            lambda: LIVE_GOLD.upsert(txn, gold_df),
            lambda: txn.append(
                LIVE_LINEAGE,
                lineage_df.withColumn("linked_at", timestamp_ntz_literal(clock())),
            ),
        )

    return StreamJob(
        SILVER, LIVE_GOLD.log, write_batch, _aggregate_records_and_new_links
    )


def publish_live_gold(warehouse: Warehouse) -> None:
    """Overwrite the gold and lineage tables read by batch jobs and reports with the current streaming output."""
    with warehouse.transaction() as txn:
        txn.replace(GOLD, LIVE_GOLD.read(txn))
        txn.adopt(LINEAGE, txn, LIVE_LINEAGE)


def _aggregate_records_and_new_links(silver: DataFrame) -> DataFrame:
    """Aggregate silver rows into golden records (null `link`) and new lineage links.

    The streaming query supports only one aggregation, so each row is exploded into two: one for its
    match key's golden record and one for its `link`.
    """
    exploded_link = F.explode(F.array(F.lit(None), F.struct(*IDENTIFIER)))
    exploded_df = with_arrival_time(silver.filter("match_key IS NOT NULL")).withColumn(
        "link", exploded_link
    )
    positive_id = F.expr("if(id > 0, 2 * id, 1 - 2 * id)").alias("golden_id")
    created_at = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col("arrived_at").cast("timestamp_ntz")
    )
    aggregated_df = exploded_df.groupBy("match_key", "link").agg(
        first_row(survivorship_order(), MEMBER_COLUMNS, where=F.isnull("link")).alias(
            "winner"
        ),
        first_row(
            ["arrived_at", "id"],
            [positive_id, created_at.alias("created_at")],
            F.isnull("link"),
        ).alias("birth"),
        F.count("*").alias("source_count"),
        F.min("staged_at").alias("first_seen"),
        F.max("staged_at").alias("last_seen"),
        is_first_batch().alias("is_new"),
    )
    updates_df = aggregated_df.filter("link IS NULL OR is_new")
    return updates_df.select(
        "match_key",
        "link",
        "winner.*",
        "birth.*",
        "source_count",
        "first_seen",
        "last_seen",
    )
