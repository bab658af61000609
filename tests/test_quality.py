"""Tests for data quality checks, result logging and the quality gate."""

import json
import re
from collections import Counter
from datetime import date

import pytest

from onefold.model.tables import GOLD, LAYERS, QUALITY_LOG, SILVER
from onefold.quality import rules
from onefold.quality.constraints import enforce_constraints
from onefold.quality.member_checks import member_checks
from onefold.quality.rules import Check
from onefold.quality.suite import ChecksFailed, evaluate_checks, run_checks
from onefold.quality.violations import build_repair_list
from onefold.queries import quality
from onefold.session import TASK_ROWS_SETTING, settings
from onefold.sources.warehouse import open_tables
from tests.support.rows import day, create_table_df, staged, append_rows, values
from tests.support.spark import before_each_write, get_query_plan


def make_silver_check(name: str, rule: rules.Rule, expected_failures: int = 0) -> Check:
    return Check(name, "format", SILVER, rule, expected_failures)


def test_every_member_check_can_fail_without_exposing_pii(spark, odd_dir):
    allowed_keys = {
        "source_system",
        "source_row_number",
        "source_member_id",
        "match_key",
        "count",
    }
    with before_each_write(lambda df: pytest.fail("Checking wrote a table.")):
        results = evaluate_checks(
            open_tables(spark, odd_dir), member_checks(date(2025, 1, 1))
        )
    assert Counter(result.check.category for result in results) == Counter(
        uniqueness=7, completeness=9, referential=4, format=7
    )
    for result in results:
        sample = json.loads(result.failure_sample)
        assert not result.passed
        assert len(sample) == min(5, result.failed_row_count)
        assert all(
            set(row) <= {"id", "golden_id", "source_count", "plan_code", *allowed_keys}
            for row in sample
        )


def test_run_checks_logs_all_results_before_raising(warehouse):
    append_rows(warehouse, SILVER, staged(7, zip_code="123"))
    passing = make_silver_check("fine", rules.not_null("zip_code"))
    failing = make_silver_check("zip", rules.matches_regex("zip_code", ".{5}"))
    run_checks(warehouse, [passing], day(1))
    with pytest.raises(ChecksFailed, match="^zip found 1, expected 0$"):
        run_checks(warehouse, [failing, passing], day(2))
    assert values(
        warehouse.read(QUALITY_LOG),
        "id",
        "test_name",
        "passed",
        "failure_sample",
        "ran_at",
    ) == [
        (1, "fine", True, None, day(1)),
        (2, "zip", False, '[{"id":7}]', day(2)),
        (3, "fine", True, None, day(2)),
    ]


def test_check_passes_only_when_failure_count_equals_expected(warehouse):
    append_rows(
        warehouse,
        SILVER,
        *(
            staged(row_id, plan_code=plan)
            for row_id, plan in enumerate(["x", "x", None])
        ),
    )
    checks = [
        make_silver_check(f"expects {count}", rules.one_of("plan_code", ["y"]), count)
        for count in range(3)
    ]
    assert [
        result.passed for result in evaluate_checks(warehouse.snapshot(), checks)
    ] == [False, True, False]


def test_checks_support_custom_sql(warehouse):
    append_rows(warehouse, SILVER, staged(1, ssn_last4=None))
    query = "SELECT date_of_birth AS born, ssn_last4 FROM members_staged WHERE zip_code RLIKE '[0-9]{5}' -- any ZIP"
    (result,) = evaluate_checks(
        warehouse.snapshot(), [make_silver_check("own", rules.sql(query))]
    )
    assert json.loads(result.failure_sample) == [
        {"born": "1985-06-15", "ssn_last4": None}
    ]


def test_many_checks_on_one_table_are_planned_together(warehouse):
    append_rows(warehouse, SILVER, staged(30))
    checks = [
        make_silver_check(f"from {lower_bound}", rules.in_range("id", lower_bound))
        for lower_bound in range(60)
    ]
    results = evaluate_checks(
        warehouse.snapshot(),
        [*checks, make_silver_check("in gold", rules.ForeignKey("match_key", GOLD))],
    )
    assert [result.failed_row_count for result in results] == [0] * 31 + [1] * 30


def test_foreign_key_check_partition_count_scales_with_table_size(
    spark, warehouse, as_if_large
):
    foreign_key_check = make_silver_check(
        "in gold", rules.ForeignKey("match_key", GOLD)
    )
    for row_count, expected_partitions in [(60, "6"), (120, "12")]:
        append_rows(
            warehouse,
            SILVER,
            *(
                staged(row_id, match_key=str(row_id))
                for row_id in range(row_count - 60, row_count)
            ),
        )
        with settings(spark, {TASK_ROWS_SETTING: "10"}):
            violations_df = build_repair_list(warehouse.snapshot(), [foreign_key_check])
        assert set(
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(violations_df))
        ) == {expected_partitions}
        assert values(violations_df, "row_id") == list(range(row_count))


def test_invalid_check_definitions_are_rejected(warehouse):
    with pytest.raises(ValueError, match="category"):
        Check("odd", "style", SILVER, rules.not_null("id"))
    with pytest.raises(ValueError, match="different names"):
        evaluate_checks(
            warehouse.snapshot(), [make_silver_check("twice", rules.not_null("id"))] * 2
        )


def test_constraint_violation_rolls_back_transaction(spark, warehouse):
    with pytest.raises(
        ChecksFailed, match="ssn_last4_length found 1"
    ), warehouse.transaction() as txn:
        txn.append(
            SILVER,
            create_table_df(spark, SILVER, staged(1), staged(2, ssn_last4="12345")),
        )
        enforce_constraints(txn, SILVER)
    assert warehouse.read(SILVER).isEmpty()


def test_constraint_violation_counts_match_brute_force(spark, odd_dir):
    rows_by_table = {
        table: open_tables(spark, odd_dir).read(table).collect() for table in LAYERS
    }
    expected = {
        "members_golden_source_count_positive": sum(
            row.source_count < 1 for row in rows_by_table[GOLD]
        )
    }
    for table, rows in rows_by_table.items():
        for field in table.fields:
            column = [row[field.name] for row in rows]
            if field.required:
                expected[f"{table.name}_{field.name}_required"] = column.count(None)
            if field.max_length:
                too_long = [
                    text for text in column if text and len(text) > field.max_length
                ]
                expected[f"{table.name}_{field.name}_length"] = len(too_long)
        for name, key in [("key", table.key), ("id", (table.id_column,))]:
            if all(key):
                key_counts = Counter(
                    tuple(row[column] for column in key) for row in rows
                )
                expected[f"{table.name}_{name}_unique"] = sum(
                    count > 1 for count in key_counts.values()
                )
        for column, parent in table.foreign_keys:
            parent_keys = {row[column] for row in rows_by_table[parent]}
            expected[f"{table.name}_{column}_exists"] = sum(
                row[column] not in parent_keys for row in rows
            )
    assert (
        dict(
            values(
                quality.dq_constraint_checks(spark, odd_dir),
                "test_name",
                "failed_row_count",
            )
        )
        == expected
    )


def test_summary_is_sorted_by_category(spark, sample_dir):
    categories = [
        row.category for row in quality.dq_summary(spark, sample_dir).collect()
    ]
    assert categories == ["completeness", "format", "referential", "uniqueness"]
