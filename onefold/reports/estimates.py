"""Approximate aggregations that use fixed-size sketches to avoid shuffling a whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.reshape import unpivot_as_strings
from onefold.reports.profiles import or_all

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per group.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

MATCHING_COLUMNS = ("match_key", "last_name", "date_of_birth", "ssn_last4", "zip_code")


def estimate_distinct_members(silver: DataFrame) -> DataFrame:
    """Estimate distinct members per source and month, with totals.

    Totals are unions of the per-group sketches, so a member who appears in several groups is counted once.
    """
    # Hash the key because the sketch ignores empty strings.
    key_hash = F.when(F.isnotnull("match_key"), F.xxhash64("match_key"))
    sketches = silver.groupBy(
        "source_system", F.trunc(F.to_date("staged_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(key_hash, SKETCH_PRECISION).alias("people"),
    )
    monthly_df = sketches.withColumn(
        "staged_month", F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    )
    totals = monthly_df.cube("source_system", "staged_month").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("member_estimate"),
    )
    return totals.select(
        or_all("source_system"), or_all("staged_month"), "row_count", "member_estimate"
    )


def find_frequent_values(
    silver: DataFrame,
    columns: Sequence[str] = MATCHING_COLUMNS,
    inverse_support: int = 200,
) -> DataFrame:
    """Find values that occur in at least `1 / inverse_support` of the rows.

    These are typically placeholders and defaults that cause false matches. The first pass finds a
    bounded candidate set with no false negatives. The second counts only those candidates, which
    gives exact counts without shuffling every distinct value.
    """
    string_df = silver.select(*(F.col(name).cast("string") for name in columns))
    sketches = string_df.stat.freqItems(
        list(columns), support=1 / (2 * inverse_support)
    ).toDF(*columns)
    candidates = sketches.unpivot([], list(columns), "column_name", "values").select(
        "column_name", F.explode("values").alias("value")
    )
    # Safe to broadcast: there are at most 2 * inverse_support candidates per column.
    matches = unpivot_as_strings(silver, [], columns).join(
        F.broadcast(candidates), ["column_name", "value"], "left_semi"
    )
    counts = matches.groupBy("column_name", "value").count()
    frequent_values = counts.filter(
        F.col("count") * inverse_support >= silver.groupBy().count().scalar()
    )
    return frequent_values.toDF("column_name", "frequent_value", "row_estimate")


def change_lag_percentiles(
    changes: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate arrival lag percentiles in seconds per source, for tuning watermarks. Changes are deduplicated first."""
    lag = F.expr(
        "double(CAST(CAST(received_at - changed_at AS INTERVAL SECOND) AS DECIMAL(19, 6)))"
    )
    lags = changes.select("change_id", "source_system", lag.alias("lag")).distinct()
    fractions = [percent / 100 for percent in percents]
    source_stats = lags.groupBy("source_system").agg(
        F.count("*").alias("change_count"),
        F.max("lag").alias("max_lag_seconds"),
        F.percentile_approx("lag", fractions, PERCENTILE_ACCURACY).alias("lags"),
    )
    percentiles = F.explode(F.map_from_arrays(F.lit(list(percents)), "lags")).alias(
        "percent", "lag_seconds"
    )
    return source_stats.select("*", percentiles).select(
        "source_system", "percent", "change_count", "max_lag_seconds", "lag_seconds"
    )
