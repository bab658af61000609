"""Run data quality checks and log every result before reporting failures to the caller."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.model.tables import QUALITY_LOG
from onefold.quality.rules import Check
from onefold.quality.violations import count_violations, sample_violations
from onefold.session import run_concurrently, create_local_dataframe
from onefold.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. `sample` holds a few of its violations as JSON objects."""

    check: Check
    failed_row_count: int = 0
    sample: Sequence[str] = ()

    @property
    def passed(self) -> bool:
        return self.failed_row_count == self.check.expected_failing

    @property
    def failure_sample(self) -> str | None:
        """The sample as a JSON array, or None if there are no violations."""
        return f"[{','.join(self.sample)}]" if self.sample else None


class ChecksFailed(Exception):
    """Raised when at least one check fails. `results` holds the result of every check that ran."""

    def __init__(self, results: Sequence[CheckResult]):
        self.results = list(results)
        super().__init__(
            "; ".join(
                f"{result.check.name} found {result.failed_row_count}, expected {result.check.expected_failing}"
                for result in results
                if not result.passed
            )
        )


def evaluate_checks(tables: Snapshot, checks: Sequence[Check]) -> list[CheckResult]:
    """Count violations in one query per table, then sample any that are found. Nothing is written."""
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("Checks that run together need different names.")
    checks_by_table = (
        [check for check in checks if check.table == table]
        for table in {check.table for check in checks}
    )
    results_by_table = run_concurrently(
        tables.spark,
        *(
            partial(_count_and_sample, tables, table_checks)
            for table_checks in checks_by_table
        ),
    )
    results_by_name = {
        result.check.name: result
        for table_results in results_by_table
        for result in table_results
    }
    return [results_by_name[check.name] for check in checks]


def _count_and_sample(tables: Snapshot, checks: Sequence[Check]) -> list[CheckResult]:
    counts = dict(count_violations(tables, checks).collect())
    checks_with_violations = [check for check in checks if counts[check.name]]
    samples = (
        sample_violations(tables, checks_with_violations).collect()
        if checks_with_violations
        else []
    )
    return [
        CheckResult(
            check,
            counts[check.name],
            sorted(violation for name, violation in samples if name == check.name),
        )
        for check in checks
    ]


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check], run_at: datetime
) -> list[CheckResult]:
    """Check the current tables and append every result to the quality log.

    Raises `ChecksFailed` if any check failed, after the log has been committed.
    """
    results = evaluate_checks(warehouse.snapshot(), checks)
    with warehouse.transaction() as tables:
        log_df = results_to_dataframe(warehouse.spark, results).drop(
            "expected_failing", "sample_size"
        )
        log_df = log_df.withColumns(
            {
                "id": F.col("id") + tables.max_id(QUALITY_LOG),
                "ran_at": timestamp_ntz_literal(run_at),
            }
        )
        tables.append(QUALITY_LOG, log_df.coalesce(1))
    require_passed(results)
    return results


def run_audit(
    warehouse: Warehouse, checks: Sequence[Check], run_at: datetime
) -> list[CheckResult]:
    """Run and log the checks for reporting. Failed checks log a warning instead of raising."""
    try:
        return run_checks(warehouse, checks, run_at)
    except ChecksFailed as error:
        logger.warning("Checks failed: %s", error)
        return error.results


def require_passed(results: Sequence[CheckResult]) -> None:
    """Raise `ChecksFailed` unless every check passed."""
    if not all(result.passed for result in results):
        raise ChecksFailed(results)


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame with a sequential `id` starting at 1."""

    def to_row(row_id: int, result: CheckResult) -> tuple:
        check = result.check
        metadata = (
            check.name,
            check.category,
            check.table.layer,
            check.table.name,
            check.expected_failing,
        )
        return (
            row_id,
            *metadata,
            result.passed,
            result.failed_row_count,
            result.failure_sample,
            len(result.sample),
        )

    schema = (
        "id bigint, test_name string, category string, schema_name string, table_name string, "
        "expected_failing bigint, passed boolean, failed_row_count bigint, failure_sample string, sample_size int"
    )
    return create_local_dataframe(
        spark,
        [to_row(*indexed_result) for indexed_result in enumerate(results, start=1)],
        schema,
    )
