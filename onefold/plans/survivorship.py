"""Apply survivorship rules to choose which silver rows populate each golden record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import is_empty
from onefold.model.identity import source_priority, survivorship_order
from onefold.model.tables import IDENTIFIER, MEMBER_COLUMNS
from onefold.operators.ranking import first_per_key, first_row
from onefold.operators.windows import (
    first_in_group,
    build_ordered_groups,
    running_sum,
    group_aggregate,
)


def select_survivors(
    silver: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS
) -> DataFrame:
    """Return the top-ranked row's `columns` for each match key, with the key's row count and time range.

    Survivorship is record-level, so nulls are not filled from other rows. `source_count` counts
    rows, not sources. This is a single aggregation with map-side partial aggregation, so the
    skewed placeholder key sends only one row per task to the shuffle.
    """
    return first_per_key(
        silver.filter("match_key IS NOT NULL"),
        ["match_key"],
        survivorship_order(),
        columns,
        source_count=F.count("*"),
        first_seen=F.min("staged_at"),
        last_seen=F.max("staged_at"),
    )


def rank_candidates(silver: DataFrame) -> DataFrame:
    """Rank the rows within each non-null match key to explain how the survivor was selected."""
    candidates = silver.filter("match_key IS NOT NULL").select(
        "id", "match_key", *IDENTIFIER, "staged_at"
    )
    ranked = build_ordered_groups(
        candidates, ["match_key"], survivorship_order()
    ).with_columns(
        candidate_rank=running_sum(F.lit(1)),
        cluster_size=group_aggregate(F.sum, F.lit(1)),
        first_seen=group_aggregate(F.min, F.col("staged_at")),
        last_seen=group_aggregate(F.max, F.col("staged_at")),
        winner_id=first_in_group(F.col("id")),
    )
    return ranked.rows.select(
        "id",
        "match_key",
        "source_system",
        source_priority().alias("source_priority"),
        "candidate_rank",
        "cluster_size",
        "first_seen",
        "last_seen",
        "winner_id",
    )


def apply_field_survivorship(silver: DataFrame) -> DataFrame:
    """Build golden records by taking each column from the top-ranked row with a non-empty value.

    `zip_source` and `plan_source` hold the source systems of the ZIP and plan. `filled_columns`
    counts the values that were missing from the record-level survivor and filled from other rows.
    """
    candidates = silver.filter("match_key <> ''").withColumn(
        "_place", F.struct(*survivorship_order())
    )

    def select_first_non_empty(name: str) -> Column:
        value_columns = [F.col(name).alias("value"), "source_system", "id"]
        return first_row(
            ["_place"], value_columns, where=~is_empty(F.col(name).cast("string"))
        ).alias(name)

    survivor = first_row(["_place"], ["id"]).alias("winner")
    field_survivors = candidates.groupBy("match_key").agg(
        survivor, *map(select_first_non_empty, MEMBER_COLUMNS)
    )
    filled_count = sum(
        F.expr(f"if({name}.id <> winner.id, 1, 0)") for name in MEMBER_COLUMNS
    )
    return field_survivors.select(
        "match_key",
        *(F.col(f"{name}.value").alias(name) for name in MEMBER_COLUMNS),
        F.col("zip_code.source_system").alias("zip_source"),
        F.col("plan_code.source_system").alias("plan_source"),
        filled_count.alias("filled_columns"),
    )
