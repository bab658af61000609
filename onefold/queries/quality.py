"""Queries for running data quality checks and reporting on the quality log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.model.feeds import FEEDS
from onefold.model.tables import BRONZE, GOLD, LAYERS, LINEAGE, QUALITY_LOG, SILVER
from onefold.quality import log_reports, member_checks, rules, violations
from onefold.quality.constraints import build_constraint_checks
from onefold.quality.rules import Check
from onefold.quality.suite import run_audit, results_to_dataframe
from onefold.queries.inputs import RUN_AT, read, create_scratch_warehouse
from onefold.sources.warehouse import open_tables

_TODAY = RUN_AT.date()


def _get_check_results(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, *LAYERS)
    run_audit(warehouse, checks, RUN_AT)
    return warehouse.read(QUALITY_LOG).select(
        "test_name", "table_name", "failed_row_count", "passed"
    )


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all standard checks and return the new quality log rows, with each check's total run count."""
    warehouse = create_scratch_warehouse(spark, data_dir, *LAYERS, QUALITY_LOG)
    max_stored_id = warehouse.snapshot().max_id(QUALITY_LOG)
    run_audit(warehouse, member_checks.member_checks(_TODAY), RUN_AT)
    log_df = warehouse.read(QUALITY_LOG)
    run_counts_df = log_df.groupBy("test_name").agg(F.count("*").alias("logged_runs"))
    sample_size = F.coalesce(F.json_array_length("failure_sample"), F.lit(0)).alias(
        "sample_size"
    )
    log_columns = [name for name in QUALITY_LOG.columns if name != "ran_at"]
    current_run_df = log_df.filter(F.col("id") > max_stored_id)
    return current_run_df.join(run_counts_df, "test_name").select(
        *log_columns, sample_size, "ran_at", "logged_runs"
    )


def dq_uniqueness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks for duplicate keys, IDs and lineage links."""
    return _get_check_results(spark, data_dir, member_checks.uniqueness_checks())


def dq_completeness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks for missing values and missing lineage."""
    return _get_check_results(spark, data_dir, member_checks.completeness_checks())


def dq_referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks for orphaned links and keys, unknown plan codes and out-of-range birth dates."""
    return _get_check_results(spark, data_dir, member_checks.referential_checks(_TODAY))


def dq_format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the format checks on SSNs, ZIP codes and names."""
    return _get_check_results(spark, data_dir, member_checks.format_checks())


def dq_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each layer's declared not-null, length and key constraints, which Parquet does not enforce."""
    return _get_check_results(spark, data_dir, build_constraint_checks(*LAYERS))


def dq_custom_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Run the given checks, defaulting to four that monitor known anomalies in the warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir, *LAYERS)
    results_df = results_to_dataframe(
        spark,
        run_audit(
            warehouse, _known_anomaly_checks() if checks is None else checks, RUN_AT
        ),
    )
    return results_df.select(
        "test_name", "expected_failing", "failed_row_count", "passed", "sample_size"
    )


def _known_anomaly_checks() -> list[Check]:
    inverted_seen_range_sql = (
        "SELECT golden_id FROM members_golden WHERE first_seen > last_seen"
    )
    multiple_golden_ids_sql = """
        SELECT source_system, source_member_id FROM member_sources
        GROUP BY ALL HAVING min(golden_id) < max(golden_id)"""
    known_source_rule = rules.one_of("source_system", [feed.source for feed in FEEDS])
    return [
        Check(
            "gold_seen_in_order",
            "pipeline",
            GOLD,
            rules.sql(inverted_seen_range_sql, [GOLD]),
        ),
        Check(
            "identifier_has_one_golden_id",
            "uniqueness",
            LINEAGE,
            rules.sql(multiple_golden_ids_sql, [LINEAGE]),
        ),
        Check(
            "silver_extra_sources",
            "referential",
            SILVER,
            known_source_rule,
            expected_failing=2,
        ),
        Check(
            "bronze_position_below_one",
            "format",
            BRONZE,
            rules.in_range("source_row_number", 1),
            expected_failing=1,
        ),
    ]


def dq_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the latest failing silver rows per check and source, for source owners to review."""
    return violations.sample_violations_by_source(
        open_tables(spark, data_dir), member_checks.member_checks(_TODAY)
    )


def dq_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid row in the four layers with the checks it violates."""
    return violations.build_repair_list(
        open_tables(spark, data_dir), member_checks.member_checks(_TODAY)
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entire quality log by category."""
    return log_reports.summarize_by_category(read(spark, data_dir, QUALITY_LOG))


def dq_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables can be published, based on each check's latest result."""
    return log_reports.evaluate_release_gate(read(spark, data_dir, QUALITY_LOG))


def dq_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily results per check, with a rolling 7-day pass rate."""
    return log_reports.compute_daily_trend(read(spark, data_dir, QUALITY_LOG))


def dq_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's failure incidents, with start time, peak failing row count and resolution time."""
    return log_reports.find_incidents(read(spark, data_dir, QUALITY_LOG))
