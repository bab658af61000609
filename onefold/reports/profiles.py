"""Exact data profiles of the silver and gold layers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import empty_to_null, is_digits
from onefold.model.feeds import PLAN_CODES
from onefold.model.identity import MIN_BIRTH_DATE
from onefold.model.tables import MEMBER_COLUMNS
from onefold.operators.ranking import first_row, integer_desc_key
from onefold.operators.reshape import unpivot_as_strings
from onefold.quality.rules import is_not_in
from onefold.reports.layers import ALL

NONE = "(none)"


def or_all(dimension: str) -> Column:
    """Label a rolled-up dimension as `(all)`. The dimension must be non-null before aggregation."""
    return F.coalesce(dimension, F.lit(ALL)).alias(dimension)


def find_unknown_plans(silver: DataFrame) -> DataFrame:
    """Find unmapped plan codes, with their member counts and source systems."""
    return (
        silver.filter(is_not_in("plan_code", PLAN_CODES))
        .groupBy("plan_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("match_key").alias("member_count"),
            F.sort_array(F.collect_set("source_system")).alias("source_systems"),
            F.min("staged_at").alias("first_seen"),
            F.max("staged_at").alias("last_seen"),
        )
    )


def column_profile(silver: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of each member column per source in a single scan."""
    value, row_count = F.col("value"), F.col("count")
    unpivoted_df = unpivot_as_strings(silver, ["source_system"], MEMBER_COLUMNS)
    frequencies = unpivoted_df.groupBy("source_system", "column_name", "value").count()
    most_frequent = first_row(
        [integer_desc_key("count"), value], ["value"], where=F.isnotnull(value)
    )
    return frequencies.groupBy("source_system", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.isnull(value), row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(F.when(F.isnotnull(value), row_count).otherwise(0)).alias("top_count"),
    )


def membership_rollup(gold: DataFrame, as_of_date: date) -> DataFrame:
    """Count members by plan, ZIP prefix and birth decade, with subtotals at each `depth` and a grand total."""
    birth_date = F.col("date_of_birth")
    decade = F.expr("string(year(date_of_birth) DIV 10 * 10)")
    dimensions = {
        "plan": empty_to_null("plan_code"),
        "zip3": F.when(is_digits("zip_code", 5), F.substring("zip_code", 1, 3)),
        "birth_decade": F.when(birth_date.between(MIN_BIRTH_DATE, as_of_date), decade),
    }
    enriched_df = gold.withColumns(
        {name: F.coalesce(value, F.lit(NONE)) for name, value in dimensions.items()}
    )
    counts = enriched_df.rollup(*dimensions).agg(
        F.count("*").alias("member_count"),
        F.count_if(F.col("source_count") > 1).alias("confirmed_count"),
        F.count_if(F.isnull("ssn_last4")).alias("no_ssn_count"),
    )
    depth = sum(F.isnotnull(name).cast("int") for name in dimensions)
    return counts.select(
        depth.alias("depth"),
        *map(or_all, dimensions),
        "member_count",
        "confirmed_count",
        "no_ssn_count"
    )
