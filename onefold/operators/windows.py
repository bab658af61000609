"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task. Here, a hot group is first range-partitioned into
ordered slices. The function runs within each slice, and each slice is aggregated to one summary row.
The summaries give every slice the state of the preceding and following slices. All other groups form
a single slice and cost one standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from onefold.operators.ranking import SortOrder
from onefold.operators.skew import find_hot_keys
from onefold.session import fits_broadcast
from onefold.sources.scratch import materialize

_SLICE = "_slice"
_ALL_BEFORE = Window.unboundedPreceding
_ALL_AFTER = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowFunction:
    """Compute the sum over the current and all preceding rows."""
    return WindowFunction(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(_ALL_BEFORE, 0)
        ),
        summarise_slice=lambda sort_key: F.sum(value),
        across_slices=lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(_ALL_BEFORE, -1)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def running_min(value: Column) -> WindowFunction:
    """Compute the minimum over the current and all preceding rows, or null if all values are null."""
    return WindowFunction(
        within_slice=lambda window: F.min(value).over(
            window.rowsBetween(_ALL_BEFORE, 0)
        ),
        summarise_slice=lambda sort_key: F.min(value),
        across_slices=lambda slice_min, window: F.min(slice_min).over(
            window.rowsBetween(_ALL_BEFORE, -1)
        ),
        combine=F.least,
    )


def running_max(value: Column) -> WindowFunction:
    """Compute the maximum over preceding rows, excluding the current row, or null if they have no values."""
    return WindowFunction(
        within_slice=lambda window: F.max(value).over(
            window.rowsBetween(_ALL_BEFORE, -1)
        ),
        summarise_slice=lambda sort_key: F.max(value),
        across_slices=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(_ALL_BEFORE, -1)
        ),
        combine=F.greatest,
    )


def lag(value: Column) -> WindowFunction:
    """Get the previous row's value, or null for the first row. `value` must not be null."""
    return WindowFunction(
        within_slice=lambda window: F.lag(value).over(window),
        summarise_slice=lambda sort_key: F.max_by(value, sort_key),
        across_slices=lambda last_value, window: F.lag(last_value).over(window),
        combine=F.coalesce,
    )


def lead(value: Column) -> WindowFunction:
    """Get the next row's value, or null for the last row. `value` must not be null."""
    return WindowFunction(
        within_slice=lambda window: F.lead(value).over(window),
        summarise_slice=lambda sort_key: F.min_by(value, sort_key),
        across_slices=lambda first_value, window: F.lead(first_value).over(window),
        combine=F.coalesce,
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowFunction:
    """Aggregate over the whole group. `agg_func` must be able to merge its own partial results: `sum`, `min` or `max`."""
    return WindowFunction(
        within_slice=lambda window: agg_func(value).over(
            window.rowsBetween(_ALL_BEFORE, _ALL_AFTER)
        ),
        summarise_slice=lambda sort_key: agg_func(value),
        across_slices=lambda slice_result, window: agg_func(slice_result).over(
            window.rowsBetween(_ALL_BEFORE, _ALL_AFTER)
        ),
        combine=lambda slice_result, group_result: F.coalesce(
            group_result, slice_result
        ),
    )


def first_in_group(value: Column) -> WindowFunction:
    """Get the value from the group's first row. `value` must not be null."""
    return replace(
        group_aggregate(F.first, value),
        summarise_slice=lambda sort_key: F.min_by(value, sort_key),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must have no ties. Create with `build_ordered_groups`."""

    sliced: DataFrame
    keys: list[str]
    order: SortOrder
    has_hot_groups: bool

    def with_columns(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        # Without slices, a later aggregation by the same keys can reuse this shuffle.
        window = Window.partitionBy(
            [*self.keys, _SLICE] if self.has_hot_groups else self.keys
        ).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: func.within_slice(window) for name, func in functions.items()}
        )
        if self.has_hot_groups:
            # Safe to broadcast: one row per slice of a hot group, at most five per shuffle partition.
            cross_slice_state = F.broadcast(self._carried_between_slices(functions))
            df = df.join(
                cross_slice_state,
                F.struct(*self.keys, _SLICE) == F.col("_of_slice"),
                "left",
            )
            combined_cols = {
                name: func.combine(F.col(name), F.col("_carried")[name])
                for name, func in functions.items()
            }
            df = df.withColumns(combined_cols).drop("_carried", "_of_slice")
        return replace(self, sliced=df)

    def filter(self, condition: Column) -> "OrderedGroups":
        """Filter the input to subsequent window functions, without an extra shuffle."""
        return replace(self, sliced=self.sliced.filter(condition))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def _carried_between_slices(
        self, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self.sliced.filter(F.col(_SLICE) > 0)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    func.summarise_slice(sort_key).alias(name)
                    for name, func in functions.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice_cols = (
            func.across_slices(F.col(name), window).alias(name)
            for name, func in functions.items()
        )
        return summaries.select(
            F.struct(*self.keys, _SLICE).alias("_of_slice"),
            F.struct(*cross_slice_cols).alias("_carried"),
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> OrderedGroups:
    """Prepare `df` for window functions. It is read more than once, so pass a scan or a materialized table."""
    keys = list(keys)
    hot_keys = None if fits_broadcast(df) else find_hot_keys(df, keys)
    if hot_keys is None:
        return OrderedGroups(
            df.withColumn(_SLICE, F.lit(0)), keys, order, has_hot_groups=False
        )

    marked = hot_keys.mark(df, keys)
    regular_rows = (
        marked.filter(F.isnull("_pieces")).drop("_pieces").withColumn(_SLICE, F.lit(0))
    )
    hot_rows = (
        marked.filter(F.isnotnull("_pieces"))
        .drop("_pieces")
        .repartitionByRange(*keys, *order)
    )
    # Range boundaries come from a sample, so materialize the slices before anything depends on them.
    slices = materialize(hot_rows.withColumn(_SLICE, F.spark_partition_id() + 1))
    return OrderedGroups(
        regular_rows.unionByName(slices), keys, order, has_hot_groups=True
    )
