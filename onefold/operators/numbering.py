"""Assign row numbers and ids at scale, without moving all rows to a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.ranking import SortOrder
from onefold.operators.windows import build_ordered_groups, running_sum
from onefold.session import get_shuffle_partitions
from onefold.sources.scratch import materialize, materialize_with_metric

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class NumberedRows:
    """Consecutively numbered rows and their total count."""

    rows: DataFrame
    count: int


def compute_run_offsets(runs: DataFrame, order: SortOrder) -> NumberedRows:
    """Convert the `size` of each run of rows (e.g. a file) to a starting offset, `before`, and compute the total count."""
    materialized, total = materialize_with_metric(
        runs.withColumn("_sequence", F.lit(0)), F.sum("size")
    )
    cumulative = (
        build_ordered_groups(materialized, ["_sequence"], order)
        .with_columns(before=running_sum(F.col("size")))
        .rows
    )
    return NumberedRows(
        cumulative.withColumn("before", F.expr("before - size")).drop(
            "_sequence", "size"
        ),
        total or 0,
    )


def number_rows_by_run(
    df: DataFrame,
    run_cols: Sequence[str],
    run_order: SortOrder,
    output_col: str,
    after: int = 0,
) -> NumberedRows:
    """Number rows consecutively. Each run must be contiguous and ordered within a single partition.

    A run is a file split or a sorted range partition, so there are about as many runs as tasks.
    Each task numbers its rows on write; adding a per-run offset then gives the global row number.
    Both steps read the materialized table, so losing an executor cannot change the numbering.
    """
    indexed = materialize(df.withColumn("_counter", F.monotonically_increasing_id()))
    runs = indexed.groupBy(*run_cols).agg(
        F.min("_counter").alias("start"), F.count("*").alias("size")
    )
    offsets = compute_run_offsets(runs, run_order)
    shifts = offsets.rows.select(
        *run_cols, (F.expr("before - start") + (after + 1)).alias("_shift")
    )
    numbered = indexed.join(shifts, list(run_cols)).withColumn(
        output_col, F.col("_counter") + F.col("_shift")
    )
    return NumberedRows(numbered.drop("_counter", "_shift"), offsets.count)


def number_rows_in_order(
    df: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> NumberedRows:
    """Number rows consecutively in the given order, starting at `after + 1`."""
    range_partitioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    numbered = number_rows_by_run(
        range_partitioned, ["_range"], ["_range"], output_col, after
    )
    return NumberedRows(numbered.rows.drop("_range"), numbered.count)


def with_new_ids(df: DataFrame, id_col: str, after: int) -> DataFrame:
    """Assign unique ids greater than `after` in a single pass, without a shuffle.

    With n partitions, partition k uses k, k + n, k + 2n and so on. The ids stay compact, so repeated
    loads do not overflow a bigint, and a retried task cannot collide with another task's ids. The
    assignment is nondeterministic until written, so always use the persisted ids.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    row_index = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    return df.coalesce(num_partitions).withColumn(
        id_col, row_index * num_partitions + F.spark_partition_id() + (after + 1)
    )
