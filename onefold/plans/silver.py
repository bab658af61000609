"""Stage bronze into silver: one cleansed row per source identifier.

Deduplication keeps the first valid record for each identifier and ignores later ones, so loads
are idempotent. Invalid rows are quarantined with a rejection reason.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.model.feeds import FEEDS, Feed
from onefold.model.schema import Field, Table
from onefold.model.tables import BRONZE, IDENTIFIER, MEMBER_COLUMNS, SILVER
from onefold.operators.numbering import with_new_ids
from onefold.operators.ranking import first_per_key
from onefold.plans.conform import find_schema_violations, validate_rows
from onefold.quality.constraints import LoadRefused
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize, materialize_with_count
from onefold.sources.warehouse import Snapshot, Transaction, Warehouse, WriteResult

logger = logging.getLogger(__name__)

QUARANTINE = Table(
    "members_quarantine",
    "quarantine",
    (
        *BRONZE.pick("id", "source_system", "source_row_number"),
        Field("raw_payload"),
        Field("reason", required=True),
    ),
    key=("id",),
)

# Sort order used to pick the first record per identifier within a load.
EXPORT_ORDER = ("source_row_number", "id")

_LAST_BRONZE_ID = "last_bronze_id"


@dataclass(frozen=True)
class SilverLoad:
    """Result of a silver load. `added` holds the new rows as stored, and `row_count` is the table total."""

    added: DataFrame
    rows_added: int
    rows_quarantined: int
    row_count: int

    @classmethod
    def of_nothing(cls, tables: Snapshot) -> "SilverLoad":
        """Return the result of a load with no rows to process."""
        return cls(
            tables.read(SILVER).filter(F.lit(False)), 0, 0, tables.row_count(SILVER)
        )


def load_silver(
    warehouse: Warehouse,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
    strict: bool = False,
) -> SilverLoad:
    """Atomically stage the unprocessed bronze rows into silver.

    A `strict` load raises `LoadRefused` for an invalid date, a missing id or a value that
    exceeds its length limit. Otherwise, these rows are quarantined and the load continues.
    """
    if strict:
        violations, count = materialize_with_count(
            find_schema_violations(
                _read_unprocessed_bronze(warehouse.snapshot()), feeds
            )
        )
        if count:
            raise LoadRefused(violations, count)

    with warehouse.transaction() as tables:
        checkpoint = tables.marks[SILVER.name]
        max_bronze_id = tables.max_id(BRONZE)
        if checkpoint.get(_LAST_BRONZE_ID) == max_bronze_id:
            result = SilverLoad.of_nothing(tables)
        else:
            result = stage_batch(
                tables, _read_unprocessed_bronze(tables), run_at, feeds
            )
            checkpoint[_LAST_BRONZE_ID] = max_bronze_id
    logger.info(
        "Silver: added %d, quarantined %d, holds %d.",
        result.rows_added,
        result.rows_quarantined,
        result.row_count,
    )
    return result


def _read_unprocessed_bronze(tables: Snapshot) -> DataFrame:
    """Read bronze rows after the last processed id. Ids increase with each ingest, so the scan can skip older files."""
    last_processed_id = tables.marks[SILVER.name].get(_LAST_BRONZE_ID)
    return (
        tables.read(BRONZE)
        if last_processed_id is None
        else tables.read(BRONZE).filter(F.col("id") > last_processed_id)
    )


def stage_batch(
    tables: Transaction,
    bronze: DataFrame,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> SilverLoad:
    """Append the batch's new identifiers to silver and its invalid rows to quarantine."""
    valid, rejected = _split_valid_and_rejected(bronze, feeds)
    staged, quarantined = run_concurrently(
        tables.spark,
        lambda: _append_new_identifiers(tables, valid, run_at),
        lambda: tables.append(QUARANTINE, tables.lacking(QUARANTINE, rejected)),
    )
    return SilverLoad(
        staged.rows, staged.count, quarantined.count, tables.row_count(SILVER)
    )


def reprocess_quarantine(
    warehouse: Warehouse, run_at: datetime, feeds: Sequence[Feed] = FEEDS
) -> SilverLoad:
    """Revalidate quarantined rows after a feed is added or its rules change.

    Rows that now pass validation are removed from quarantine and staged as usual. The rest remain
    quarantined with an updated reason.
    """
    with warehouse.transaction() as tables:
        valid, rejected = _split_valid_and_rejected(
            tables.read(QUARANTINE).drop("reason"), feeds
        )
        staged, quarantined = run_concurrently(
            tables.spark,
            lambda: _append_new_identifiers(tables, valid, run_at),
            lambda: tables.replace(QUARANTINE, rejected),
        )
        return SilverLoad(
            staged.rows, staged.count, quarantined.count, tables.row_count(SILVER)
        )


def prepare_staging_rows(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate bronze rows and select the silver and quarantine columns. Only rejected rows retain `raw_payload`."""
    payload_if_rejected = F.when(F.isnotnull("reason"), F.col("raw_payload")).alias(
        "raw_payload"
    )
    return validate_rows(bronze, feeds).select(
        "id",
        "source_row_number",
        *IDENTIFIER,
        *MEMBER_COLUMNS,
        "match_key",
        "reason",
        payload_if_rejected
    )


def append_staged(
    tables: Transaction, new_rows: DataFrame, run_at: datetime
) -> WriteResult:
    """Append cleansed rows for identifiers not yet in silver, adding new ids and the load timestamp."""
    timestamped = new_rows.withColumn("staged_at", timestamp_ntz_literal(run_at))
    return tables.append(SILVER, with_new_ids(timestamped, "id", tables.max_id(SILVER)))


def _split_valid_and_rejected(
    bronze: DataFrame, feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into valid and rejected rows, parsing each payload only once."""
    validated = materialize(prepare_staging_rows(bronze, feeds))
    return validated.filter("reason IS NULL"), validated.filter(
        "reason IS NOT NULL"
    ).select(QUARANTINE.columns)


def _append_new_identifiers(
    tables: Transaction, valid: DataFrame, run_at: datetime
) -> WriteResult:
    with_bronze_id = valid.withColumn("bronze_id", F.col("id"))
    deduplicated = first_per_key(
        with_bronze_id,
        IDENTIFIER,
        EXPORT_ORDER,
        [*MEMBER_COLUMNS, "match_key", "bronze_id"],
    )
    return append_staged(tables, tables.lacking(SILVER, deduplicated), run_at)
