"""Row count reconciliation, uniqueness and referential integrity checks for the stored layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import rounded_ratio
from onefold.model.feeds import FEEDS, Feed
from onefold.model.tables import BRONZE, GOLD, IDENTIFIER, LINEAGE, QUALITY_LOG, SILVER
from onefold.operators.reshape import union_by_name, union_with_labels
from onefold.operators.skew import find_unmatched_rows
from onefold.plans.conform import is_known_source
from onefold.plans.gold import with_link_count
from onefold.quality.rules import count_duplicate_keys
from onefold.sources.warehouse import Snapshot

ALL = "(all)"

UNIQUE_KEYS = {
    "bronze_position": (BRONZE, BRONZE.key),
    "silver_identifier": (SILVER, SILVER.key),
    "gold_match_key": (GOLD, GOLD.key),
    "gold_id": (GOLD, ("golden_id",)),
    "lineage_link": (LINEAGE, LINEAGE.key),
}


def layer_counts(tables: Snapshot) -> DataFrame:
    """Count the rows in each layer, in total and per source where applicable. Empty layers get a total of 0."""
    counts = []
    for layer, table in {
        "bronze": BRONZE,
        "silver": SILVER,
        "gold": GOLD,
        "lineage": LINEAGE,
    }.items():
        df = tables.read(table)
        table_counts = [df.groupBy().count().withColumn("source_system", F.lit(ALL))]
        if "source_system" in table.columns:
            table_counts.append(df.groupBy("source_system").count())
        counts.append(union_by_name(table_counts).withColumn("layer", F.lit(layer)))
    return union_by_name(counts).select(
        "layer", "source_system", F.col("count").alias("row_count")
    )


def _aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    return df.agg(*(metric.alias(name) for name, metric in metrics.items()))


def _combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, replacing null sums with 0."""
    union_df = union_by_name(metric_dfs)
    return union_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in union_df.columns)
    )


def _reduction_ratio() -> Column:
    return rounded_ratio(F.col("bronze_rows"), F.col("gold_rows"))


def load_summary(tables: Snapshot, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return a single-row summary of records ingested per feed, table row counts and records per member."""
    source_counts = {
        f"{feed.source}_rows": F.count_if(is_known_source([feed])) for feed in feeds
    }
    return _combine_metrics(
        _aggregate_metrics(
            tables.read(BRONZE), **source_counts, bronze_rows=F.count("*")
        ),
        _aggregate_metrics(tables.read(SILVER), silver_rows=F.count("*")),
        _aggregate_metrics(tables.read(GOLD), gold_rows=F.count("*")),
        _aggregate_metrics(tables.read(LINEAGE), lineage_rows=F.count("*")),
        _aggregate_metrics(tables.read(QUALITY_LOG), dq_log_rows=F.count("*")),
    ).withColumn("reduction_ratio", _reduction_ratio())


def reconciliation(tables: Snapshot) -> DataFrame:
    """Return one row reconciling silver match keys with gold rows, and silver rows with lineage and source counts."""
    silver = tables.read(SILVER)
    gold = tables.read(GOLD)
    lineage = tables.read(LINEAGE)
    link_counts = with_link_count(
        gold.select("golden_id", "source_count"),
        lineage.select(*LINEAGE.key).distinct(),
    )
    metrics = _combine_metrics(
        _aggregate_metrics(tables.read(BRONZE), bronze_rows=F.count("*")),
        _aggregate_metrics(
            silver, silver_rows=F.count("*"), silver_keys=F.count_distinct("match_key")
        ),
        _aggregate_metrics(lineage, lineage_rows=F.count("*")),
        _aggregate_metrics(
            link_counts,
            gold_rows=F.count("*"),
            source_count_sum=F.sum("source_count"),
            miscounted_gold_rows=F.expr("count_if(source_count <> link_count)"),
        ),
    )
    return metrics.selectExpr(
        "bronze_rows",
        "silver_rows",
        "gold_rows",
        "lineage_rows",
        "silver_keys",
        "source_count_sum",
        "miscounted_gold_rows",
        "silver_keys = gold_rows AS keys_match",
        "silver_rows = lineage_rows AND silver_rows = source_count_sum AS links_match",
    ).withColumn("reduction_ratio", _reduction_ratio())


def find_duplicate_keys(tables: Snapshot) -> DataFrame:
    """Find unique key violations and their row counts. Columns outside the violated key are null."""
    duplicates = {
        name: count_duplicate_keys(tables.read(table), columns)
        for name, (table, columns) in UNIQUE_KEYS.items()
    }
    key_columns = dict.fromkeys(
        column for _, columns in UNIQUE_KEYS.values() for column in columns
    )
    return union_with_labels(duplicates, "key_name").select(
        "key_name", *key_columns, F.col("count").alias("row_count")
    )


def find_orphaned_rows(tables: Snapshot) -> DataFrame:
    """Find silver, gold and lineage rows that have no matching row in one of the other two tables."""
    silver = tables.read(SILVER).select(
        F.col("id").alias("staged_id"), "match_key", *IDENTIFIER
    )
    gold = tables.read(GOLD).select("golden_id", "match_key")
    lineage = tables.read(LINEAGE).select("golden_id", *IDENTIFIER)
    orphans = {
        "silver_without_gold": find_unmatched_rows(silver, gold, ["match_key"]),
        "silver_without_link": find_unmatched_rows(silver, lineage, IDENTIFIER),
        "gold_without_link": find_unmatched_rows(gold, lineage, ["golden_id"]),
        "gold_without_silver": find_unmatched_rows(gold, silver, ["match_key"]),
        "link_without_gold": find_unmatched_rows(lineage, gold, ["golden_id"]),
        "link_without_silver": find_unmatched_rows(lineage, silver, IDENTIFIER),
    }
    return union_with_labels(orphans, "problem").select(
        "problem", "staged_id", "golden_id", "match_key", *IDENTIFIER
    )
