"""Load silver incrementally, using per-source watermarks to avoid rescanning old bronze data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.functions.logic import all_of
from onefold.model.feeds import FEEDS, Feed
from onefold.model.schema import Field, Table
from onefold.model.tables import BRONZE, SILVER, SOURCE_SYSTEM
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join
from onefold.plans.conform import is_known_source
from onefold.plans.silver import SilverLoad, stage_batch
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Snapshot, Warehouse

WATERMARKS = Table(
    "source_watermarks",
    "silver",
    (
        SOURCE_SYSTEM,
        Field("old_watermark", "timestamp_ntz"),
        Field("new_watermark", "timestamp_ntz", required=True),
    ),
    key=("source_system",),
)


@dataclass(frozen=True)
class WatermarkLoadResult:
    """Result of an incremental load: the added silver rows, their count, and each source's old and new watermark."""

    added: DataFrame
    rows_added: int
    watermarks: DataFrame


def load_since_watermarks(
    warehouse: Warehouse, run_at: datetime, feeds: Sequence[Feed] = FEEDS
) -> WatermarkLoadResult:
    """Stage each source's rows that are newer than its watermark, then advance the watermark.

    The watermarks are written after the rows in the same transaction, so a failure between the two
    writes commits neither, and the next run retries the same batch.
    """
    with warehouse.transaction() as tables:
        old_watermarks = _get_current_watermarks(tables)
        batch = _filter_after_watermarks(tables.read(BRONZE), old_watermarks, feeds)
        result = (
            SilverLoad.of_nothing(tables)
            if batch.isEmpty()
            else stage_batch(tables, batch, run_at, feeds)
        )

        timestamps = union_by_name(
            [old_watermarks, batch.select("source_system", "ingested_at")]
        )
        new_watermarks = timestamps.groupBy("source_system").agg(
            F.max("old_watermark").alias("old_watermark"),
            F.greatest(F.max("old_watermark"), F.max("ingested_at")).alias(
                "new_watermark"
            ),
        )
        return WatermarkLoadResult(
            result.added,
            result.rows_added,
            tables.replace(WATERMARKS, new_watermarks).rows,
        )


def _get_current_watermarks(tables: Snapshot) -> DataFrame:
    """Return the saved watermarks, or each source's latest `staged_at` in silver if none have been saved."""
    if tables.row_count(WATERMARKS):
        return tables.read(WATERMARKS).selectExpr(
            "source_system", "new_watermark AS old_watermark"
        )
    return materialize(
        tables.read(SILVER)
        .groupBy("source_system")
        .agg(F.max("staged_at").alias("old_watermark"))
    )


def _filter_after_watermarks(
    bronze: DataFrame, watermarks: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    # Inline the known feeds' watermarks (one value each) as literals so predicate pushdown skips old files.
    # The join then applies the watermarks of any other sources.
    pushdown_filter = all_of(
        (F.col("source_system") != source)
        | (F.col("ingested_at") > timestamp_ntz_literal(watermark))
        for source, watermark in watermarks.filter(is_known_source(feeds)).collect()
    )
    joined = salted_join(
        bronze.filter(pushdown_filter), watermarks, ["source_system"], "left"
    )
    return joined.filter("old_watermark IS NULL OR ingested_at > old_watermark").drop(
        "old_watermark"
    )
