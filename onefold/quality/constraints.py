"""Validate rows against their table's declared constraints, as a database would on insert."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import any_of, matching_condition_names
from onefold.model.schema import Table
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join, find_unmatched_rows
from onefold.quality.rules import (
    Check,
    ForeignKey,
    RowRule,
    Rule,
    not_null,
    count_duplicate_keys,
    unique,
)
from onefold.quality.suite import evaluate_checks, require_passed
from onefold.sources.scratch import materialize_with_count
from onefold.sources.warehouse import Snapshot


class LoadRefused(ValueError):
    """Raised when a strict load finds schema violations. Nothing is published."""

    def __init__(self, violations: DataFrame, count: int):
        super().__init__(f"The load was refused for {count} schema violation(s).")
        self.violations = violations


def build_constraint_checks(*tables: Table) -> list[Check]:
    """Build one check per required column, length limit, unique key, check constraint and foreign key."""
    return [
        Check(f"{table.name}_{name}", category, table, rule)
        for table in tables
        for name, category, rule in _iter_constraints(table)
    ]


def _iter_constraints(table: Table) -> Iterator[tuple[str, str, Rule]]:
    for field in table.fields:
        if field.required:
            yield f"{field.name}_required", "completeness", not_null(field.name)
        if field.max_length:
            yield f"{field.name}_length", "format", RowRule(
                F.length(field.name) > field.max_length
            )
    for name, key in _get_unique_keys(table).items():
        yield f"{name}_unique", "uniqueness", unique(*key)
    for condition in table.conditions:
        yield condition.name, "format", RowRule(~F.expr(condition.sql))
    for column, parent in table.foreign_keys:
        yield f"{column}_exists", "referential", ForeignKey(column, parent)


def _get_unique_keys(table: Table) -> dict[str, tuple[str, ...]]:
    declared_keys = {
        "key": table.key,
        "id": (table.id_column,) if table.id_column else (),
    }
    return {name: columns for name, columns in declared_keys.items() if columns}


def find_constraint_violations(tables: Snapshot, table: Table) -> DataFrame:
    """Return each invalid row once per violated constraint, named in the `violation` column."""
    df = tables.read(table)
    predicates = {
        **{
            f"{field.name}_null": F.isnull(field.name)
            for field in table.fields
            if field.required
        },
        **{
            f"{field.name}_too_long": F.length(field.name) > field.max_length
            for field in table.fields
            if field.max_length
        },
        **{condition.breach: ~F.expr(condition.sql) for condition in table.conditions},
    }
    violation_dfs = [
        df.filter(any_of(predicates.values())).withColumn(
            "violation", F.explode(matching_condition_names(predicates))
        )
    ]
    for key in _get_unique_keys(table).values():
        duplicate_keys_df, duplicate_key_count = materialize_with_count(
            count_duplicate_keys(df, key)
        )
        if duplicate_key_count:
            duplicates_df = salted_join(df, duplicate_keys_df, key, "left_semi")
            violation_dfs.append(
                duplicates_df.withColumn(
                    "violation", F.lit(f"{'_'.join(key)}_repeated")
                )
            )
    for column, parent in table.foreign_keys:
        orphans_df = find_unmatched_rows(df, tables.read(parent), [column])
        violation_dfs.append(
            orphans_df.withColumn("violation", F.lit(f"{column}_dangling"))
        )
    return union_by_name(violation_dfs)


def enforce_constraints(tables: Snapshot, *target_tables: Table) -> None:
    """Raise `ChecksFailed` if any row in the target tables violates a constraint.

    Call this as the last step of a transaction to avoid publishing unvalidated rows.
    """
    require_passed(evaluate_checks(tables, build_constraint_checks(*target_tables)))
