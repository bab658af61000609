"""Select the top rows per key, reducing map-side so that a hot key costs no more than a small one.

An `order` is a list of columns that all sort ascending. `timestamp_desc_key` and `integer_desc_key`
invert a column's ordering, so the same order works for windows, range partitioning and `min`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onefold.functions.dates import EPOCH, timestamp_ntz_literal

SortOrder = Sequence[Column | str]


def timestamp_desc_key(timestamp_col: str) -> Column:
    """Return an ascending sort key that orders a TIMESTAMP_NTZ column from latest to earliest."""
    return timestamp_ntz_literal(EPOCH) - F.col(timestamp_col)


def integer_desc_key(integer_col: str) -> Column:
    """Return an ascending sort key that orders an integer column from highest to lowest, without overflow."""
    return F.bitwise_not(integer_col)


def first_row(
    order: SortOrder, columns: Sequence[Column | str], where: Column | None = None
) -> Column:
    """Aggregate a group to a struct of `columns` from its first row that satisfies `where`."""
    sortable_row = F.struct(
        F.struct(*order).alias("place"), F.struct(*columns).alias("row")
    )
    return F.min(sortable_row if where is None else F.when(where, sortable_row))["row"]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return one row per key, with `columns` from its first row and any `aggregates` over all its rows."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped = df.groupBy(*keys).agg(
        first_row(order, columns).alias("_first"), *agg_exprs
    )
    return grouped.select(*keys, "_first.*", *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows per key, ranked from 1.

    If `n` is within `spark.sql.optimizer.windowGroupLimitThreshold` (default 1,000), Spark
    applies the limit in each map task, so only `n` rows per task and key are shuffled.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)
