"""Data quality check and rule definitions.

A rule defines what counts as a violation. Violation samples are limited to IDs and keys to keep
names and other PII out of the quality log.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import is_empty
from onefold.model.schema import Table
from onefold.model.tables import CHECK_CATEGORIES, LAYERS
from onefold.sources.warehouse import Snapshot


@dataclass(frozen=True)
class RowRule:
    """A rule that flags rows where `broken` is true. Samples include the row ID and any `shows` columns."""

    broken: Column
    shows: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey:
    """A rule that flags rows whose `column` is null or has no match in the same column of `parent`."""

    column: str
    parent: Table
    shows: tuple[str, ...] = ()


@dataclass(frozen=True)
class QueryRule:
    """A rule whose query takes the checked table's DataFrame and the snapshot, and returns one row per violation."""

    violations: Callable[[DataFrame, Snapshot], DataFrame]


Rule = RowRule | ForeignKey | QueryRule


@dataclass(frozen=True)
class Check:
    """A named rule on one table. It passes if it finds exactly `expected_failing` violations."""

    name: str
    category: str
    table: Table
    rule: Rule
    expected_failing: int = 0

    def __post_init__(self):
        if self.category not in CHECK_CATEGORIES:
            raise ValueError(
                f"Check {self.name} has category {self.category!r}, not one of {CHECK_CATEGORIES}."
            )

    @property
    def counts_rows(self) -> bool:
        """Whether this is a row-level check, where each violation is one row of the checked table."""
        return not isinstance(self.rule, QueryRule)


def not_null(column: str) -> RowRule:
    """Require a non-null value."""
    return RowRule(F.isnull(column))


def populated(column: str) -> RowRule:
    """Require a non-null, non-empty value. Strings containing only spaces pass."""
    return RowRule(is_empty(column))


def matches_regex(column: str, pattern: str) -> RowRule:
    """Require the entire value, including any trailing newline, to match the regex. Nulls pass."""
    return RowRule(~F.col(column).rlike(rf"\A(?:{pattern})\z"))


def trimmed(column: str) -> RowRule:
    """Require no leading or trailing spaces. Nulls pass."""
    return RowRule(F.col(column) != F.trim(column))


def mixed_case(column: str) -> RowRule:
    """Require a mix of upper and lower case. Single letters and caseless scripts fail. Nulls pass."""
    return RowRule(F.col(column).isin(F.upper(column), F.lower(column)))


def in_range(
    column: str,
    min_value: object,
    max_value: object = None,
    shows: tuple[str, ...] = (),
) -> RowRule:
    """Require a value within the inclusive bounds. Nulls pass."""
    value = F.col(column)
    return RowRule(
        (
            value < min_value
            if max_value is None
            else ~value.between(min_value, max_value)
        ),
        shows,
    )


def is_not_in(column: str, allowed_values: Sequence[str]) -> Column:
    """Return whether the value has no exact match in `allowed_values`, or null for null input."""
    return ~F.col(column).isin(list(allowed_values))


def one_of(column: str, allowed_values: Sequence[str]) -> QueryRule:
    """Require an allowed value, reporting one violation per distinct invalid value. Nulls pass."""
    return QueryRule(
        lambda df, _: df.filter(is_not_in(column, allowed_values))
        .select(column)
        .distinct()
    )


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each key that occurs more than once, with its `count`."""
    return df.groupBy(*key_columns).count().filter("count > 1")


def unique(*key_columns: str) -> QueryRule:
    """Require unique keys, reporting one violation per duplicate key regardless of its row count."""
    return QueryRule(lambda df, _: count_duplicate_keys(df, key_columns))


def sql(query: str, input_tables: Sequence[Table] = LAYERS) -> QueryRule:
    """Treat each row of a Spark SQL query as a violation. The query can reference `input_tables` by name."""

    def find_violations(_: DataFrame, tables: Snapshot) -> DataFrame:
        dfs_by_name = {table.name: tables.read(table) for table in input_tables}
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in dfs_by_name
        )
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return tables.spark.sql(
            f"WITH {ctes} SELECT * FROM ({escaped_query}\n)", **dfs_by_name
        )

    return QueryRule(find_violations)
