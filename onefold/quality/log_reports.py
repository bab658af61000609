"""Quality log reports. These use the logged `passed` flag because a check may expect violations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onefold.operators.ranking import (
    first_per_key,
    first_row,
    integer_desc_key,
    timestamp_desc_key,
)
from onefold.operators.windows import build_ordered_groups, running_sum

TRAILING_DAYS = 7


def summarize_by_category(log_df: DataFrame) -> DataFrame:
    """Aggregate runs, passes and failing rows per category over the whole log, sorted by category."""
    totals_df = log_df.groupBy("category").agg(
        F.count("*").alias("total_runs"),
        F.count_if("passed").alias("passed"),
        F.sum("failed_row_count").alias("total_failing_rows"),
    )
    return totals_df.orderBy("category")


def evaluate_release_gate(log_df: DataFrame) -> DataFrame:
    """Determine whether each table can be published, based on the latest result of each of its checks."""
    latest_df = first_per_key(
        log_df,
        ["schema_name", "table_name", "test_name"],
        [timestamp_desc_key("ran_at"), integer_desc_key("id")],
        ["passed", "failed_row_count", "ran_at"],
    )
    is_failure = ~F.col("passed")
    return latest_df.groupBy("schema_name", "table_name").agg(
        F.count("*").alias("checks"),
        F.sort_array(F.collect_list(F.when(is_failure, F.col("test_name")))).alias(
            "failing_checks"
        ),
        F.sum(F.when(is_failure, F.col("failed_row_count")).otherwise(0)).alias(
            "failing_rows"
        ),
        F.max("ran_at").alias("last_ran_at"),
        F.bool_and("passed").alias("can_publish"),
    )


def compute_daily_trend(log_df: DataFrame) -> DataFrame:
    """Return daily results per check, with the rolling pass rate and change since the previous run date.

    The windows operate on daily aggregates, not log rows, so their size is bounded by the number of days.
    """
    daily_df = log_df.groupBy("test_name", F.to_date("ran_at").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(~F.col("passed")).alias("failed_runs"),
        F.sum("failed_row_count").alias("failing_rows"),
    )
    daily_window = Window.partitionBy("test_name").orderBy("_day")
    rolling_window = daily_window.rangeBetween(1 - TRAILING_DAYS, 0)
    passed_runs = F.col("runs") - F.col("failed_runs")
    trend_columns = {
        "pass_rate_7d": F.sum(passed_runs).over(rolling_window)
        / F.sum("runs").over(rolling_window),
        "failing_rows_change": F.col("failing_rows")
        - F.lag("failing_rows").over(daily_window),
    }
    return (
        daily_df.withColumn("_day", F.unix_date("run_date"))
        .withColumns(trend_columns)
        .drop("_day")
    )


def find_incidents(log_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per check, with its start, peak count and resolution time.

    A streak and the pass that ends it have the same number of preceding passes, which is the grouping key.
    """
    order_columns = ["ran_at", "id"]
    is_failure = ~F.col("passed")
    is_pass = F.col("passed").cast("int")
    ordered_runs = build_ordered_groups(
        log_df.select("test_name", *order_columns, "passed", "failed_row_count"),
        ["test_name"],
        order_columns,
    )
    pass_counts_df = ordered_runs.with_columns(passes=running_sum(is_pass)).rows
    streaks_df = pass_counts_df.groupBy("test_name", F.col("passes") - is_pass).agg(
        first_row(
            order_columns,
            [F.col("id").alias("first_id"), F.col("ran_at").alias("started_at")],
        ).alias("start"),
        F.max(F.when(F.col("passed"), F.col("ran_at"))).alias("resolved_at"),
        F.count_if(is_failure).alias("failed_runs"),
        F.max(F.when(is_failure, F.col("failed_row_count"))).alias("peak_failing_rows"),
    )
    return streaks_df.filter("failed_runs > 0").select(
        "test_name", "start.*", "resolved_at", "failed_runs", "peak_failing_rows"
    )
