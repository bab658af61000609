"""Reports on raw source data and the outcomes of the bronze-to-silver load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.json_text import object_keys
from onefold.functions.text import shape
from onefold.model.feeds import API_FEED, FEEDS, Feed
from onefold.model.tables import IDENTIFIER, MEMBER_COLUMNS
from onefold.operators.ranking import (
    first_per_key,
    integer_desc_key,
    timestamp_desc_key,
)
from onefold.operators.reshape import union_by_name, with_share
from onefold.operators.skew import salted_join
from onefold.plans.bronze import IngestResult
from onefold.plans.conform import (
    SOURCE_COLUMNS,
    is_known_source,
    per_feed,
    get_valid_rows,
    validate_rows,
    with_raw_fields,
)
from onefold.plans.silver import EXPORT_ORDER
from onefold.session import create_local_dataframe
from onefold.sources.scratch import materialize

# Fields included in the format profile, as report name -> column name.
PROFILED_FIELDS = {"birth_date": "date_of_birth", "ssn": "ssn_last4", "zip": "zip_code"}


def get_raw_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's bronze rows with their raw fields, using the source's field names in lowercase."""
    fields = (
        F.col(f"raw.{column}").alias(name.lower())
        for column, name in feed.fields.items()
    )
    raw_df = with_raw_fields(bronze.filter(is_known_source([feed])), [feed])
    return raw_df.select("source_system", "source_row_number", "raw_payload", *fields)


def reingestion_summary(
    bronze: DataFrame,
    first_run: Mapping[str, IngestResult],
    rerun: Mapping[str, IngestResult],
) -> DataFrame:
    """Return per-source counts of rows read and added by an ingestion, added by its rerun, and now in bronze."""
    run_counts = create_local_dataframe(
        bronze.sparkSession,
        [
            (source, run.rows_read, run.rows_added, rerun[source].rows_added)
            for source, run in first_run.items()
        ],
        "source_system string, rows_read bigint, rows_added bigint, rows_added_again bigint",
    )
    bronze_counts = bronze.groupBy("source_system").agg(
        F.count("*").alias("rows_stored")
    )
    return run_counts.join(bronze_counts, "source_system", "left").fillna(
        {"rows_stored": 0}
    )


def load_funnel(
    bronze: DataFrame, silver: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count the bronze rows a load would reject, deduplicate, skip as already staged, or add, per source and day."""
    group_columns = ["source_system", "landed_on"]
    validated_df = materialize(
        validate_rows(bronze, feeds).select(
            *IDENTIFIER,
            *EXPORT_ORDER,
            F.to_date("ingested_at").alias("landed_on"),
            F.isnull("reason").alias("valid"),
        )
    )
    deduped_df = first_per_key(
        validated_df.filter("valid"), IDENTIFIER, EXPORT_ORDER, ["landed_on"]
    )
    existing_ids = (
        silver.select(IDENTIFIER).distinct().withColumn("staged", F.lit(True))
    )
    outcomes = deduped_df.join(existing_ids, IDENTIFIER, "left").select(
        *group_columns, F.isnotnull("staged").alias("staged")
    )
    return (
        union_by_name([validated_df.select(*group_columns, "valid"), outcomes])
        .groupBy(*group_columns)
        .agg(
            F.count("valid").alias("landed"),
            F.count_if(~F.col("valid")).alias("rejected"),
            (F.count_if("valid") - F.count("staged")).alias("repeated"),
            F.count_if("staged").alias("already_staged"),
            F.count_if(~F.col("staged")).alias("added"),
        )
    )


def find_ignored_edits(
    bronze: DataFrame, silver: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Find values that differ between each identifier's latest valid bronze row and its latest silver row.

    Silver keeps the first record per identifier, so these are source updates that were never applied.
    """

    def get_latest_records(
        df: DataFrame, timestamp_column: str, alias: str
    ) -> DataFrame:
        struct_df = df.withColumn(alias, F.struct("id", *MEMBER_COLUMNS))
        return first_per_key(
            struct_df,
            IDENTIFIER,
            [timestamp_desc_key(timestamp_column), integer_desc_key("id")],
            [alias],
        )

    def build_comparison(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"stored.{column}").cast("string").alias("stored_value"),
            F.col(f"landed.{column}").cast("string").alias("landed_value"),
        )

    latest_bronze = get_latest_records(
        get_valid_rows(bronze, feeds), "ingested_at", "landed"
    )
    comparisons = latest_bronze.join(
        get_latest_records(silver, "staged_at", "stored"), IDENTIFIER
    ).select(
        *IDENTIFIER,
        F.inline(F.array(*map(build_comparison, MEMBER_COLUMNS))),
        F.col("landed.id").alias("bronze_id"),
        F.col("stored.id").alias("staged_id"),
    )
    return comparisons.filter("NOT stored_value <=> landed_value")


def recover_negative_epochs(
    bronze: DataFrame, gold: DataFrame, feed: Feed = API_FEED
) -> DataFrame:
    """Cleanse the records rejected only for a pre-1970 birth date and look up their golden ids by match key."""
    recovered_df = (
        get_valid_rows(
            bronze.filter(is_known_source([feed])), [feed.accepting_negative_epochs()]
        )
        .filter(feed.dates.refuses_as_negative(F.col("raw.date_of_birth")))
        .select("id", *SOURCE_COLUMNS, "match_key")
    )
    golden_ids = gold.groupBy("match_key").agg(F.min("golden_id").alias("golden_id"))
    return salted_join(
        materialize(recovered_df), golden_ids, ["match_key"], "left"
    ).select(*recovered_df.columns, "golden_id")


def payload_key_audit(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report schema drift: each set of missing and extra payload keys per source, with a row count and example id."""
    key_sets = (
        bronze.filter(is_known_source(feeds))
        .groupBy("source_system", object_keys(F.col("raw_payload")).alias("keys"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.min("id").alias("example_id"),
        )
    )
    expected_keys = per_feed(feeds, lambda feed: F.lit(sorted(feed.fields.values())))
    actual_keys = F.coalesce("keys", F.array())
    return key_sets.select(
        "source_system",
        F.isnotnull("keys").alias("is_object"),
        F.array_except(expected_keys, actual_keys).alias("missing_keys"),
        F.array_except(actual_keys, expected_keys).alias("extra_keys"),
        "row_count",
        "first_ingested_at",
        "example_id",
    )


def format_profile(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Profile the format patterns, such as `99/99/9999`, of each source's birth dates, SSNs and ZIPs."""
    patterns = (
        F.coalesce(shape(f"raw.{column}"), F.lit("(null)")).alias(name)
        for name, column in PROFILED_FIELDS.items()
    )
    counts = (
        with_raw_fields(bronze.filter(is_known_source(feeds)), feeds)
        .select("source_system", *patterns)
        .unpivot("source_system", list(PROFILED_FIELDS), "field_name", "shape")
        .groupBy("source_system", "field_name", "shape")
        .agg(F.count("*").alias("row_count"))
    )
    return with_share(
        counts, "row_count", "share", within=["source_system", "field_name"]
    )
