"""Reports on match key clusters: their sizes, source overlap and possible false merges.

A cluster is the set of silver rows sharing a match key. Rows with a null or empty key are excluded. Every
report first aggregates each cluster to one row, or one per source, so very large clusters add no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import empty_to_null, fold
from onefold.operators.ranking import first_per_key, timestamp_desc_key, top_n_per_key
from onefold.operators.reshape import with_share
from onefold.sources.scratch import materialize

# Member columns that are not part of the match key and can therefore differ between sources.
AGREEMENT_COLUMNS = ("first_name", "zip_code", "plan_code")


def _filter_keyed_rows(silver: DataFrame) -> DataFrame:
    return silver.filter("match_key <> ''")


def _aggregate_clusters(silver: DataFrame) -> DataFrame:
    """Return `row_count`, `system_count` and a `sources` string such as `source_a+source_c` per match key."""
    sources = F.sort_array(F.collect_list("source_system"))
    source_counts = (
        _filter_keyed_rows(silver).groupBy("match_key", "source_system").count()
    )
    return source_counts.groupBy("match_key").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("system_count"),
        F.array_join(sources, "+").alias("sources"),
    )


def source_overlap(silver: DataFrame) -> DataFrame:
    """Count members by the exact combination of sources they appear in."""
    by_sources = _aggregate_clusters(silver).groupBy("sources")
    counts = by_sources.agg(
        F.count("*").alias("member_count"), F.sum("row_count").alias("row_count")
    )
    return with_share(counts, "member_count", "share")


def size_distribution(silver: DataFrame) -> DataFrame:
    """Count members and rows removed by deduplication, by cluster size and number of sources."""
    by_size = _aggregate_clusters(silver).groupBy(
        F.col("row_count").alias("cluster_size"), "system_count"
    )
    counts = by_size.agg(
        F.count("*").alias("member_count"),
        F.sum(F.col("row_count") - 1).alias("merged_rows"),
        F.sum("row_count").alias("rows"),
    )
    return with_share(counts, "rows", "row_share").drop("rows")


def source_agreement(silver: DataFrame) -> DataFrame:
    """Compute first name, ZIP and plan agreement rates for each pair of sources over their shared members."""
    values = F.array(*map(empty_to_null, AGREEMENT_COLUMNS))
    latest_df = first_per_key(
        _filter_keyed_rows(silver).withColumn("values", values),
        ["match_key", "source_system"],
        [timestamp_desc_key("staged_at"), "source_member_id", "id"],
        ["values"],
    )
    # The collected list is bounded at one entry per source, regardless of cluster size.
    clusters = latest_df.groupBy("match_key").agg(
        F.collect_list(F.struct("source_system", "values")).alias("voices")
    )
    source_pairs = (
        clusters.select(
            "voices", F.inline("voices").alias("left_source", "left_values")
        )
        .select(
            "left_source",
            "left_values",
            F.inline("voices").alias("right_source", "right_values"),
        )
        .filter("left_source < right_source")
    )
    comparisons = source_pairs.selectExpr(
        "left_source",
        "right_source",
        *(
            f"left_values[{index}] = right_values[{index}] AS {name}"
            for index, name in enumerate(AGREEMENT_COLUMNS)
        ),
    ).unpivot(
        ["left_source", "right_source"],
        list(AGREEMENT_COLUMNS),
        "column_name",
        "agrees",
    )
    counts = comparisons.groupBy("left_source", "right_source", "column_name").agg(
        F.count("*").alias("shared_members"),
        F.count("agrees").alias("compared"),
        F.count_if("agrees").alias("agreeing"),
    )
    return counts.withColumn("agreement_rate", F.try_divide("agreeing", "compared"))


def find_suspect_merges(silver: DataFrame) -> DataFrame:
    """Find possible false merges: match keys with multiple ids from one source or differing first initials."""
    first_initial = F.substring(fold("first_name"), 1, 1)
    source_stats = (
        _filter_keyed_rows(silver)
        .groupBy("match_key", "source_system")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("source_member_id").alias("ids"),
            F.count("ssn_last4").alias("ssns"),
            F.collect_set(first_initial).alias("initials"),
        )
    )
    cluster_stats = source_stats.groupBy("match_key").agg(
        F.sum("rows").alias("row_count"),
        F.max("ids").alias("max_ids_per_source"),
        F.array_size(F.array_distinct(F.flatten(F.collect_list("initials"))))
        .cast("bigint")
        .alias("initial_count"),
        (F.sum("ssns") == 0).alias("no_ssn"),
    )
    return cluster_stats.filter("max_ids_per_source > 1 OR initial_count > 1")


def draw_audit_sample(
    silver: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a random sample of merged members, stratified by source combination.

    The keys with the lowest hashes are selected, so a given seed yields the same sample regardless of row order.
    """
    clusters = _aggregate_clusters(silver).selectExpr(
        "match_key", "sources AS stratum", "row_count"
    )
    merged_df = materialize(clusters.filter("row_count > 1"))
    sample = top_n_per_key(
        merged_df,
        ["stratum"],
        [F.xxhash64(F.lit(seed), "match_key"), "match_key"],
        per_stratum,
    )
    stratum_sizes = merged_df.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    return sample.join(stratum_sizes, "stratum").select(
        "match_key", "stratum", "row_count", "stratum_size"
    )
