"""Record lookups and lineage tracing between source identifiers and golden records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.model.feeds import FEEDS, Feed
from onefold.model.tables import (
    BRONZE,
    GOLD,
    IDENTIFIER,
    LINEAGE,
    MEMBER_COLUMNS,
    SILVER,
)
from onefold.operators.pairs import many_to_many_join
from onefold.operators.reshape import union_by_name, union_with_labels
from onefold.operators.skew import (
    prefilter_by_batch_keys,
    salted_join,
    find_unmatched_rows,
)
from onefold.plans.conform import is_known_source, with_raw_fields
from onefold.plans.gold import with_link_count
from onefold.sources.scratch import materialize
from onefold.sources.warehouse import Snapshot

# The golden record columns exposed by a lookup.
PERSON_COLUMNS = [
    "golden_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "zip_code",
    "plan_code",
]


def get_staged_record(
    tables: Snapshot, source_system: str, source_member_id: str
) -> DataFrame:
    """Return the silver row for an identifier. The filter is pushed down to the Parquet scan."""
    predicate = (F.col("source_system") == source_system) & (
        F.col("source_member_id") == source_member_id
    )
    return tables.read(SILVER).filter(predicate)


def get_golden_record(tables: Snapshot, match_key: str) -> DataFrame:
    """Return the gold row for a match key. The filter is pushed down to the Parquet scan."""
    return tables.read(GOLD).filter(F.col("match_key") == match_key)


def list_golden_records(tables: Snapshot) -> DataFrame:
    """Return all golden records with their source record and lineage link counts."""
    gold = tables.read(GOLD).select(
        "golden_id", "match_key", *MEMBER_COLUMNS, "source_count"
    )
    return with_link_count(gold, tables.read(LINEAGE))


def list_linked_identifiers(tables: Snapshot) -> DataFrame:
    """Return each lineage link with the match key and source count of its golden record."""
    gold = tables.read(GOLD).select("golden_id", "match_key", "source_count")
    joined_df = salted_join(
        tables.read(LINEAGE).select(*LINEAGE.key), gold, ["golden_id"]
    )
    return joined_df.select(*IDENTIFIER, "match_key", "source_count", "golden_id")


def look_up_identifiers(
    requests: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Look up the silver rows for each distinct requested identifier and join them to gold by match key.

    `status` is `golden`, `staged_only` or `not_found`. Each status uses a separate join because
    an outer join cannot split a skewed key on its null-supplying side.
    """
    requests = materialize(requests.select(IDENTIFIER).distinct())
    silver_keys = silver.select(
        *IDENTIFIER, F.col("id").alias("staged_id"), "match_key"
    )
    staged_df = materialize(salted_join(silver_keys, requests, IDENTIFIER, "left_semi"))
    golden_records = prefilter_by_batch_keys(
        gold.select("match_key", *PERSON_COLUMNS), staged_df, ["match_key"]
    )
    results = {
        "golden": many_to_many_join(
            staged_df, golden_records, ["match_key"], ("staged_id", "golden_id")
        ),
        "staged_only": find_unmatched_rows(staged_df, gold, ["match_key"]),
        "not_found": requests.join(
            staged_df.select(IDENTIFIER).distinct(), IDENTIFIER, "left_anti"
        ),
    }
    return union_with_labels(results, "status").select(
        *IDENTIFIER, "status", "staged_id", "match_key", *PERSON_COLUMNS
    )


def build_audit_trail(
    tables: Snapshot, records: DataFrame | None = None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the lineage links of the given golden `records` (default: all) with their silver and bronze row ids.

    `key_still_matches` is true if any of those silver rows still has the golden record's match key.
    """
    gold_keys = (
        (tables.read(GOLD) if records is None else records)
        .select("golden_id", "match_key")
        .distinct()
    )
    lineage = tables.read(LINEAGE).select(*LINEAGE.key)
    links = salted_join(lineage, gold_keys, ["golden_id"]).distinct()

    silver = tables.read(SILVER).select(
        *IDENTIFIER, F.col("id").alias("staged_id"), "match_key"
    )
    bronze = with_raw_fields(
        tables.read(BRONZE).filter(is_known_source(feeds)), feeds
    ).select("source_system", "raw.source_member_id", F.col("id").alias("bronze_id"))
    upstream_df = union_by_name([silver.drop("match_key"), bronze]).dropna(
        subset=IDENTIFIER
    )
    if records is not None:
        links = materialize(links)
        upstream_df = salted_join(
            upstream_df, links.select(IDENTIFIER).distinct(), IDENTIFIER, "left_semi"
        )
    upstream_ids = upstream_df.groupBy(*IDENTIFIER).agg(
        F.sort_array(F.collect_list("staged_id")).alias("staged_ids"),
        F.sort_array(F.collect_list("bronze_id")).alias("bronze_ids"),
    )
    join_keys = [*IDENTIFIER, "match_key"]
    matches = (
        prefilter_by_batch_keys(silver.select(join_keys), links, join_keys)
        .distinct()
        .withColumn("matches", F.lit(True))
    )
    return salted_join(
        links.join(matches, join_keys, "left"),
        upstream_ids,
        IDENTIFIER,
        "left",
        skewed_like=lineage,
    ).selectExpr(
        "golden_id",
        "match_key",
        *IDENTIFIER,
        "coalesce(staged_ids, array()) AS staged_ids",
        "coalesce(bronze_ids, array()) AS bronze_ids",
        "matches IS TRUE AS key_still_matches",
    )
