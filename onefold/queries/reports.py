"""Audit, profiling and approximate queries over the stored layers."""

from pyspark.sql import DataFrame, SparkSession

from onefold.model.tables import CHANGES, GOLD, SILVER
from onefold.queries.inputs import RUN_AT, read
from onefold.reports import clusters, estimates, layers, profiles
from onefold.sources.warehouse import open_tables


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer, in total and per source."""
    return layers.layer_counts(open_tables(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row reconciliation of the counts across the four layers."""
    return layers.reconciliation(open_tables(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations across the four layers."""
    return layers.find_duplicate_keys(open_tables(spark, data_dir))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows in silver, gold and lineage."""
    return layers.find_orphaned_rows(open_tables(spark, data_dir))


def unknown_plan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plan codes in silver that have no mapping yet."""
    return profiles.find_unknown_plans(read(spark, data_dir, SILVER))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and most frequent value of each member column per source."""
    return profiles.column_profile(read(spark, data_dir, SILVER))


def membership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count golden records by plan, ZIP prefix and birth decade, with subtotals."""
    return profiles.membership_rollup(read(spark, data_dir, GOLD), RUN_AT.date())


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by the combination of sources they appear in."""
    return clusters.source_overlap(read(spark, data_dir, SILVER))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement rates for each pair of sources over their shared members."""
    return clusters.source_agreement(read(spark, data_dir, SILVER))


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of record and source counts per member."""
    return clusters.size_distribution(read(spark, data_dir, SILVER))


def suspect_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match keys that may merge different people."""
    return clusters.find_suspect_merges(read(spark, data_dir, SILVER))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 100 merged members per source combination for manual review."""
    return clusters.draw_audit_sample(read(spark, data_dir, SILVER))


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per source and month, with totals."""
    return estimates.estimate_distinct_members(read(spark, data_dir, SILVER))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the matching columns that occur in at least 0.5% of silver rows."""
    return estimates.find_frequent_values(read(spark, data_dir, SILVER))


def approx_change_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival lag of each source's change events."""
    return estimates.change_lag_percentiles(read(spark, data_dir, CHANGES))
