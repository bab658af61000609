"""Run the pipeline stages end to end.

Every stage commits independently and is idempotent, so an interrupted refresh can be resumed by
running it again with `reset=False`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from onefold.catalog import TABLES_PRESERVED_ON_RESET
from onefold.model.feeds import FEEDS, Feed
from onefold.model.tables import BRONZE
from onefold.plans.bronze import IngestResult, ingest_feeds
from onefold.plans.gold import load_gold
from onefold.plans.silver import QUARANTINE, load_silver
from onefold.plans.succession import (
    is_succession_pending,
    publish_succession,
    save_previous_ids,
)
from onefold.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Per-feed ingestion results and table row counts after a refresh."""

    landings: dict[str, IngestResult]
    bronze_rows: int
    quarantined_rows: int
    silver_rows: int
    gold_rows: int
    lineage_rows: int

    @property
    def reduction_ratio(self) -> float | None:
        """Bronze rows per golden record, or None if gold is empty."""
        return self.bronze_rows / self.gold_rows if self.gold_rows else None

    def __str__(self) -> str:
        counts = {
            **{
                f"read from {source}": result.rows_read
                for source, result in self.landings.items()
            },
            "bronze": self.bronze_rows,
            "quarantine": self.quarantined_rows,
            "silver": self.silver_rows,
            "gold": self.gold_rows,
            "lineage": self.lineage_rows,
        }
        lines = [f"{label:24}{count:16,}" for label, count in counts.items()]
        if self.reduction_ratio is not None:
            lines.append(f"{'records per person':24}{self.reduction_ratio:16.2f}")
        return "\n".join(lines)


def reset_layers(warehouse: Warehouse, succession: bool = False) -> None:
    """Truncate the four layers and all tables loaded with or derived from them, and reset their id sequences.

    Logs are preserved. With `succession`, the old golden ids and lineage are retained until a refresh completes.
    """
    with warehouse.transaction() as tables:
        if succession:
            save_previous_ids(tables)
        tables.clear_all_but(TABLES_PRESERVED_ON_RESET)


def full_refresh(
    warehouse: Warehouse,
    feed_folder: str,
    run_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
    reset: bool = True,
    succession: bool = False,
) -> RefreshReport:
    """Rebuild every layer from the exports in a folder. With `succession`, publish the old-to-new golden id mapping."""
    if reset:
        reset_layers(warehouse, succession)
    report = _load_silver_and_gold(
        warehouse, run_at, feeds, ingest_feeds(warehouse, feed_folder, run_at, feeds)
    )
    if is_succession_pending(warehouse.snapshot()):
        with warehouse.transaction() as tables:
            publish_succession(tables)
    return report


def incremental_refresh(
    warehouse: Warehouse, run_at: datetime, feeds: Sequence[Feed] = FEEDS
) -> RefreshReport:
    """Load the current bronze data into silver, gold and lineage, preserving existing rows and ids."""
    return _load_silver_and_gold(warehouse, run_at, feeds, landings={})


def _load_silver_and_gold(
    warehouse: Warehouse,
    run_at: datetime,
    feeds: Sequence[Feed],
    landings: dict[str, IngestResult],
) -> RefreshReport:
    silver_result = load_silver(warehouse, run_at, feeds)
    gold_result = load_gold(warehouse, run_at)
    tables = warehouse.snapshot()
    return RefreshReport(
        landings=landings,
        bronze_rows=tables.row_count(BRONZE),
        quarantined_rows=tables.row_count(QUARANTINE),
        silver_rows=silver_result.row_count,
        gold_rows=gold_result.gold_row_count,
        lineage_rows=gold_result.lineage_row_count,
    )
