"""Find, count and sample check violations. All row-level checks on a table share a single scan."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from onefold.functions.json_text import to_json_object
from onefold.functions.logic import case_when
from onefold.model.schema import Table
from onefold.model.tables import SILVER
from onefold.operators.ranking import timestamp_desc_key, top_n_per_key
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join
from onefold.quality.rules import Check, ForeignKey
from onefold.session import estimate_partition_count
from onefold.sources.warehouse import Snapshot

SAMPLE_SIZE = 5

_SEPARATOR = "\x1f"


def _get_row_id_column(table: Table) -> str:
    return table.id_column or table.key[0]


def _group_row_checks_by_table(checks: Sequence[Check]) -> dict[Table, list[Check]]:
    checks_by_table = defaultdict(list)
    for check in checks:
        if check.counts_rows:
            checks_by_table[check.table].append(check)
    return checks_by_table


def _flag_violations(
    tables: Snapshot, table: Table, checks: Sequence[Check], columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return all rows with the given `columns`, and a mapping of check name to violation predicate."""
    conditions = []
    foreign_key_flags = {}
    predicates = {}
    for check in checks:
        if isinstance(check.rule, ForeignKey):
            flag_column = foreign_key_flags.setdefault(
                (check.rule.column, check.rule.parent),
                f"_present{len(foreign_key_flags)}",
            )
            predicates[check.name] = F.isnull(flag_column)
        else:
            predicates[check.name] = F.col("_broken")[len(conditions)]
            conditions.append(check.rule.broken)

    # Evaluate row rules before the joins, so the joins carry boolean flags instead of the checked columns.
    # Pack the flags into one array because optimizer time grows exponentially with many columns in one filter.
    selected_columns = dict.fromkeys(
        [*columns, *(column for column, _ in foreign_key_flags)]
    )
    flagged_df = tables.read(table).select(
        *selected_columns, F.array(*conditions).alias("_broken")
    )
    for (column, parent), flag_column in foreign_key_flags.items():
        parent_keys_df = (
            tables.read(parent)
            .select(column)
            .distinct()
            .withColumn(flag_column, F.lit(True))
        )
        # Partition by row count: keys and flags compress so well that sizing by bytes would run the join in one task.
        num_partitions = estimate_partition_count(
            tables.spark, tables.row_count(table) + tables.row_count(parent)
        )
        flagged_df = salted_join(
            flagged_df,
            parent_keys_df,
            [column],
            "left",
            skewed_like=tables.read(table),
            tasks=num_partitions,
        )
    return flagged_df, predicates


def find_failing_rows(
    tables: Snapshot, table: Table, checks: Sequence[Check], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` for each row that violates any check, with the check names in `failed_checks`."""
    flagged_df, predicates = _flag_violations(tables, table, checks, columns)
    failed_names = F.concat_ws(
        _SEPARATOR, *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return flagged_df.filter(failed_names != "").select(
        *columns, F.split(failed_names, _SEPARATOR).alias("failed_checks")
    )


def count_violations(tables: Snapshot, checks: Sequence[Check]) -> DataFrame:
    """Return each check's `test_name` and `failed_row_count`, using one aggregation per table and per query rule."""

    def aggregate_counts(df: DataFrame, count_exprs: dict[str, Column]) -> DataFrame:
        counts_map = F.create_map(
            *(
                item
                for name, count in count_exprs.items()
                for item in (F.lit(name), count)
            )
        )
        return df.agg(counts_map.alias("counts")).select(
            F.explode("counts").alias("test_name", "failed_row_count")
        )

    count_dfs = [
        aggregate_counts(_run_query_rule(tables, check), {check.name: F.count("*")})
        for check in checks
        if not check.counts_rows
    ]
    for table, table_checks in _group_row_checks_by_table(checks).items():
        flagged_df, predicates = _flag_violations(tables, table, table_checks, [])
        count_dfs.append(
            aggregate_counts(
                flagged_df,
                {name: F.count_if(predicate) for name, predicate in predicates.items()},
            )
        )
    return union_by_name(count_dfs)


def sample_violations(
    tables: Snapshot, checks: Sequence[Check], sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `sample_size` violations per check as `test_name` and a JSON `violation` object."""
    sample_dfs = [
        _sample_row_violations(tables, table, table_checks, sample_size)
        for table, table_checks in _group_row_checks_by_table(checks).items()
    ]
    for check in checks:
        if not check.counts_rows:
            df = _run_query_rule(tables, check)
            sort_columns = (
                df[index]
                for index, field in enumerate(df.schema)
                if isinstance(field.dataType, AtomicType)
            )
            df = df.orderBy(F.struct(*sort_columns)).limit(sample_size)
            violation_json = to_json_object(
                {name: df[index] for index, name in enumerate(df.columns)}
            )
            sample_dfs.append(
                df.select(
                    F.lit(check.name).alias("test_name"),
                    violation_json.alias("violation"),
                )
            )
    return union_by_name(sample_dfs)


def _run_query_rule(tables: Snapshot, check: Check) -> DataFrame:
    return check.rule.violations(tables.read(check.table), tables)


def _sample_row_violations(
    tables: Snapshot, table: Table, checks: Sequence[Check], sample_size: int
) -> DataFrame:
    def serialize_violation(*extra_columns: str) -> Column:
        return to_json_object(
            {name: F.col(name) for name in (_get_row_id_column(table), *extra_columns)}
        )

    checks_with_columns = [check for check in checks if check.rule.shows]
    columns = list(
        dict.fromkeys(
            [
                _get_row_id_column(table),
                *(name for check in checks_with_columns for name in check.rule.shows),
            ]
        )
    )
    violation_json = case_when(
        (
            (F.col("test_name") == check.name, serialize_violation(*check.rule.shows))
            for check in checks_with_columns
        ),
        otherwise=serialize_violation(),
    )
    violations_df = find_failing_rows(tables, table, checks, columns).withColumn(
        "test_name", F.explode("failed_checks")
    )
    return top_n_per_key(violations_df, ["test_name"], columns, sample_size).select(
        "test_name", violation_json.alias("violation")
    )


def build_repair_list(tables: Snapshot, checks: Sequence[Check]) -> DataFrame:
    """Return one row per table and failing row ID, listing all row-level checks it violates."""
    failing_df = union_by_name(
        find_failing_rows(tables, table, table_checks, [_get_row_id_column(table)])
        .toDF("row_id", "failed_checks")
        .withColumn("table_name", F.lit(table.name))
        for table, table_checks in _group_row_checks_by_table(checks).items()
    )
    violations_df = failing_df.select(
        "table_name",
        "row_id",
        F.posexplode("failed_checks").alias("position", "test_name"),
    )
    return violations_df.groupBy("table_name", "row_id").agg(
        F.sort_array(F.collect_set("test_name")).alias("failed_checks"),
        F.count_if(F.col("position") == 0).alias("violating_rows"),
    )


def sample_violations_by_source(
    tables: Snapshot, checks: Sequence[Check], sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the failing row count and the latest `sample_size` failing row IDs per silver check and source."""
    failing_df = find_failing_rows(
        tables,
        SILVER,
        _group_row_checks_by_table(checks)[SILVER],
        ["id", "source_system", "staged_at"],
    )
    violations_df = failing_df.withColumn("test_name", F.explode("failed_checks")).drop(
        "failed_checks"
    )
    group_keys = ["test_name", "source_system"]
    counts_df = violations_df.groupBy(*group_keys).agg(
        F.count("*").alias("failed_row_count")
    )
    latest_df = top_n_per_key(
        violations_df, group_keys, [timestamp_desc_key("staged_at"), "id"], sample_size
    )
    samples_df = (
        union_by_name(
            [
                counts_df,
                latest_df.select(*group_keys, F.struct("rank", "id").alias("picked")),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            F.max("failed_row_count").alias("failed_row_count"),
            F.sort_array(F.collect_list("picked"))["id"].alias("sample_ids"),
        )
    )
    sample_json = F.to_json(
        F.transform("sample_ids", lambda row_id: F.struct(row_id.alias("id")))
    )
    return samples_df.withColumn("failure_sample", sample_json)
