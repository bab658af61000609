"""Read-only drift reports that compare the stored gold and lineage tables with a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import matching_condition_names
from onefold.model.tables import IDENTIFIER, MEMBER_COLUMNS
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join
from onefold.plans.gold import build_lineage
from onefold.plans.survivorship import select_survivors

COMPARED_COLUMNS = [*MEMBER_COLUMNS, "source_count"]


def gold_drift(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Find gold records that are `changed` or `obsolete`, and match keys that are `missing` from gold.

    Upserts never delete members or update their ZIP and plan, so gold drifts between full refreshes.
    """
    rebuilt_df = select_survivors(silver).select(
        "match_key", F.struct(*COMPARED_COLUMNS).alias("rebuilt")
    )
    joined_df = salted_join(
        gold.select("match_key", "golden_id", *COMPARED_COLUMNS),
        rebuilt_df,
        ["match_key"],
        "left",
    )
    changed_columns = matching_condition_names(
        {
            name: F.expr(f"rebuilt IS NOT NULL AND NOT {name} <=> rebuilt.{name}")
            for name in COMPARED_COLUMNS
        }
    )
    stale_df = joined_df.filter(
        ~F.struct(*COMPARED_COLUMNS).eqNullSafe(F.col("rebuilt"))
    ).select(
        "match_key",
        "golden_id",
        F.expr("if(rebuilt IS NULL, 'obsolete', 'changed')").alias("status"),
        changed_columns.alias("changed_columns"),
    )
    silver_keys = silver.select("match_key").dropna().distinct()
    missing_df = silver_keys.join(
        gold.select("match_key").distinct(), "match_key", "left_anti"
    )
    return union_by_name(
        [
            stale_df,
            missing_df.withColumns(
                {"status": F.lit("missing"), "changed_columns": F.array()}
            ),
        ]
    )


def lineage_drift(silver: DataFrame, gold: DataFrame, lineage: DataFrame) -> DataFrame:
    """Find identifiers that would be `added`, `dropped` or `moved` by a lineage rebuild, with their golden ids."""
    stored_df = lineage.select(*IDENTIFIER, F.col("golden_id").alias("old_id"))
    rebuilt_df = build_lineage(silver, gold).withColumnRenamed("golden_id", "new_id")
    comparisons = (
        union_by_name([stored_df, rebuilt_df])
        .groupBy(*IDENTIFIER)
        .agg(
            F.sort_array(F.collect_set("old_id")).alias("old_golden_ids"),
            F.sort_array(F.collect_set("new_id")).alias("new_golden_ids"),
        )
    )
    status = (
        F.when(F.array_size("old_golden_ids") == 0, "added")
        .when(F.array_size("new_golden_ids") == 0, "dropped")
        .otherwise("moved")
    )
    drifted_df = comparisons.filter("old_golden_ids <> new_golden_ids")
    return drifted_df.select(
        *IDENTIFIER, status.alias("status"), "old_golden_ids", "new_golden_ids"
    )
