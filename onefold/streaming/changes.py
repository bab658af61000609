"""Streaming jobs for change data capture (CDC) events, which may be late, out of order or duplicated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import case_when
from onefold.model.identity import match_key
from onefold.model.schema import Field, Table
from onefold.model.tables import (
    CHANGES,
    GOLD,
    IDENTIFIER,
    IDENTIFIER_FIELDS,
    LINEAGE,
    MEMBER_COLUMNS,
)
from onefold.operators.merge import BucketedLookup
from onefold.operators.skew import salted_join
from onefold.plans.changes import latest_states, record_states
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Snapshot, Transaction
from onefold.streaming.batches import StreamJob
from onefold.streaming.state import LiveTable, deduplicate_by_first_arrival

MEMBER_STATE = LiveTable(
    Table(
        "member_state",
        "silver",
        (
            *IDENTIFIER_FIELDS,
            *CHANGES.pick("change_id", "changed_at"),
            Field("is_deleted", "boolean", required=True),
            *CHANGES.pick(*MEMBER_COLUMNS),
        ),
        key=tuple(IDENTIFIER),
    )
)

RESOLVED_CHANGES = Table(
    "resolved_changes",
    "gold",
    (
        *CHANGES.pick("change_id", *IDENTIFIER),
        Field("golden_id", "bigint"),
        Field("resolved_by", required=True),
    ),
    key=("change_id",),
)


def latest_state_job() -> StreamJob:
    """Maintain each record's latest state. Deletes are kept as tombstones so that older changes cannot undo them."""
    return StreamJob(
        CHANGES,
        MEMBER_STATE.log,
        MEMBER_STATE.upsert,
        lambda df: latest_states(record_states(df)),
    )


def golden_id_job(known: Snapshot) -> StreamJob:
    """Resolve each change once to its golden id in `known`: by `lineage`, then `match_key`, otherwise `unresolved`.

    Gold and lineage are aggregated up front into bucketed lookups with one id per identifier and per match key.
    Each batch reads only the buckets that contain its keys.
    """
    gold_df = known.read(GOLD)
    links_df = known.read(LINEAGE).select(*LINEAGE.key)
    valid_links_df = salted_join(
        links_df, gold_df.select("golden_id").distinct(), ["golden_id"], "left_semi"
    )

    def build_min_id_lookup(
        df: DataFrame, table: Table, keys: list[str], id_column: str
    ) -> BucketedLookup:
        return BucketedLookup(
            df.groupBy(*keys).agg(F.min("golden_id").alias(id_column)),
            keys,
            known.row_count(table),
        )

    lookups = run_concurrently(
        known.spark,
        partial(build_min_id_lookup, valid_links_df, LINEAGE, IDENTIFIER, "linked_id"),
        partial(build_min_id_lookup, gold_df, GOLD, ["match_key"], "keyed_id"),
    )
    resolved_by = case_when(
        [(F.isnotnull("linked_id"), "lineage"), (F.isnotnull("keyed_id"), "match_key")],
        "unresolved",
    )

    def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
        keyed_df = changes_df.withColumn("match_key", match_key())
        return deduplicate_by_first_arrival(
            keyed_df, ["change_id"], IDENTIFIER, [*IDENTIFIER, "match_key"]
        )

    def write_batch(txn: Transaction, changes_df: DataFrame) -> None:
        resolved_df = changes_df = materialize(changes_df)
        for lookup in lookups:
            resolved_df = salted_join(
                resolved_df,
                lookup.rows_for(changes_df),
                lookup.keys,
                "left",
                skewed_like=changes_df,
            )
        resolved_df = resolved_df.withColumns(
            {
                "golden_id": F.coalesce("linked_id", "keyed_id"),
                "resolved_by": resolved_by,
            }
        )
        txn.append(RESOLVED_CHANGES, resolved_df.select(RESOLVED_CHANGES.columns))

    return StreamJob(CHANGES, RESOLVED_CHANGES, write_batch, deduplicate_changes)
