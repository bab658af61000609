"""Merge silver into gold, one record per person, and link every source identifier to its golden record."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.model.schema import Field, Table
from onefold.model.tables import GOLD, IDENTIFIER, LINEAGE, SILVER
from onefold.operators.merge import update_matched
from onefold.operators.numbering import number_rows_in_order, with_new_ids
from onefold.operators.reshape import union_by_name, union_with_labels
from onefold.operators.skew import salted_join
from onefold.plans.survivorship import select_survivors
from onefold.quality.constraints import LoadRefused, find_constraint_violations
from onefold.sources.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_folder,
    write_with_metrics,
)
from onefold.sources.warehouse import Transaction, Warehouse, WriteResult

logger = logging.getLogger(__name__)

# Columns a merge may update on an existing golden record. ZIP, plan and `first_seen` are preserved.
REFRESHED_COLUMNS = ("first_name", "last_name", "source_count", "last_seen")

# Report schema for a failed strict load. Gold rows are listed by match key and id, lineage rows by source identifier.
GOLD_VIOLATIONS = Table(
    "gold_violations",
    "dq",
    (
        *map(Field, ("table_name", "violation", "match_key")),
        Field("stored_golden_id", "bigint"),
        *map(Field, IDENTIFIER),
    ),
)


@dataclass(frozen=True)
class GoldLoadResult:
    """Result of a gold load. `rows` holds every gold row with an `action`: inserted, updated or kept."""

    rows: DataFrame
    gold_row_count: int
    lineage_row_count: int


def load_gold(
    warehouse: Warehouse,
    run_at: datetime,
    refreshed: Sequence[str] = REFRESHED_COLUMNS,
    strict: bool = False,
) -> GoldLoadResult:
    """Upsert the surviving silver records into gold and rebuild lineage, committing both atomically.

    A `strict` load raises `LoadRefused` and commits neither table if any row, existing
    or new, would violate a constraint of its table.
    """
    report_path = new_scratch_folder(warehouse.spark, "violations")
    with warehouse.transaction() as tables:
        max_existing_id = tables.max_id(GOLD)
        rows = upsert_gold(tables, run_at, refreshed)
        result = GoldLoadResult(
            rows, tables.row_count(GOLD), relink(tables, run_at).count
        )
        if strict:
            violations, metrics = write_with_metrics(
                _find_gold_violations(tables, max_existing_id),
                report_path,
                count=F.count("*"),
            )
            if metrics["count"]:
                raise LoadRefused(violations, metrics["count"])
    logger.info(
        "Gold: holds %d records with %d links.",
        result.gold_row_count,
        result.lineage_row_count,
    )
    return result


def _find_gold_violations(tables: Transaction, max_existing_id: int) -> DataFrame:
    """Return gold and lineage constraint violations. New ids are shown as null, as a failed load never commits them."""
    existing_id = F.when(
        F.col("golden_id") <= max_existing_id, F.col("golden_id")
    ).alias("stored_golden_id")
    violations_by_table = {
        GOLD.name: find_constraint_violations(tables, GOLD).select(
            "violation", "match_key", existing_id
        ),
        LINEAGE.name: find_constraint_violations(tables, LINEAGE).select(
            "violation", *IDENTIFIER
        ),
    }
    return union_with_labels(violations_by_table, "table_name").select(
        GOLD_VIOLATIONS.columns
    )


def upsert_gold(
    tables: Transaction, run_at: datetime, refreshed: Sequence[str] = REFRESHED_COLUMNS
) -> DataFrame:
    """Upsert the surviving silver records into gold and return every gold row with its `action`.

    Existing records keep their ids and are never deleted, so the result can differ from a full refresh.
    """
    survivors = select_survivors(tables.read(SILVER))
    max_existing_id = tables.max_id(GOLD)

    def prepare_inserts(new_rows: DataFrame) -> DataFrame:
        timestamped = new_rows.withColumns(
            {"created_at": timestamp_ntz_literal(run_at), "action": F.lit("inserted")}
        )
        return with_new_ids(timestamped, "golden_id", max_existing_id)

    if not tables.row_count(GOLD):
        return tables.replace(GOLD, prepare_inserts(survivors)).rows
    survivors = materialize(survivors)
    existing = update_matched(tables.read(GOLD), survivors, GOLD.key, refreshed)
    existing = existing.withColumn(
        "action", F.expr("if(matched, 'updated', 'kept')")
    ).drop("matched")
    return tables.replace(
        GOLD, existing.unionByName(prepare_inserts(tables.lacking(GOLD, survivors)))
    ).rows


def relink(tables: Transaction, run_at: datetime) -> WriteResult:
    """Rebuild the lineage table from the transaction's silver and gold tables."""
    links = build_lineage(tables.read(SILVER), tables.read(GOLD)).distinct()
    return tables.replace(
        LINEAGE, links.withColumn("linked_at", timestamp_ntz_literal(run_at))
    )


def build_lineage(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Link the identifier of each silver row, survivor or not, to every golden id with the same match key."""
    golden_ids = gold.select("match_key", "golden_id").distinct()
    return salted_join(
        silver.select("match_key", *IDENTIFIER), golden_ids, ["match_key"]
    ).select("golden_id", *IDENTIFIER)


def with_link_count(gold: DataFrame, lineage: DataFrame) -> DataFrame:
    """Add `link_count`, the number of lineage rows for each golden id."""
    counts = lineage.groupBy("golden_id").agg(F.count("*").alias("link_count"))
    return salted_join(gold, counts, ["golden_id"], "left").fillna({"link_count": 0})


def assign_golden_ids(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Assign an id to every match key, for consumers that need gapless, deterministic ids.

    Existing keys keep their lowest id. New keys are numbered after the highest existing id, in code point order.
    """
    all_keys = union_by_name(
        [gold.select("match_key", "golden_id"), silver.select("match_key").dropna()]
    )
    id_ranges = all_keys.groupBy("match_key").agg(
        F.min("golden_id").alias("golden_id"), F.max("golden_id").alias("top")
    )
    keys, max_existing_id = materialize_with_metric(id_ranges, F.max("top"))
    existing_ids = keys.filter("golden_id IS NOT NULL").select("match_key", "golden_id")
    new_keys = keys.filter("golden_id IS NULL").select("match_key")
    new_ids = number_rows_in_order(
        new_keys, ["match_key"], "golden_id", after=max_existing_id or 0
    ).rows
    return existing_ids.withColumn("is_new", F.lit(False)).unionByName(
        new_ids.withColumn("is_new", F.lit(True))
    )
