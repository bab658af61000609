"""Map each golden id to its member id in every source system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.model.feeds import FEEDS, Feed
from onefold.model.schema import Field, Table, required_integer_fields
from onefold.model.tables import GOLD, LINEAGE
from onefold.operators.reshape import union_by_name
from onefold.plans.conform import is_known_source
from onefold.sources.warehouse import Warehouse


def build_crosswalk_table(feeds: Sequence[Feed] = FEEDS) -> Table:
    """Build the crosswalk table definition, with an id column and a link count column for each feed."""
    id_fields = (Field(f"{feed.source}_id") for feed in feeds)
    count_fields = required_integer_fields(
        *(f"{feed.source}_links" for feed in feeds), "other_links"
    )
    return Table(
        "member_id_crosswalk",
        "gold",
        (*GOLD.pick("golden_id"), *id_fields, *count_fields),
        key=("golden_id",),
    )


def crosswalk(
    gold: DataFrame, lineage: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one row per golden id, with each feed's lowest linked member id and distinct linked id count."""
    links = lineage.select(*LINEAGE.key).distinct()
    golden_ids = gold.select("golden_id", F.lit(True).alias("in_gold"))
    ids_by_source = {
        feed.source: F.when(is_known_source([feed]), F.col("source_member_id"))
        for feed in feeds
    }
    aggregated = (
        union_by_name([links, golden_ids])
        .groupBy("golden_id")
        .agg(
            *(
                F.min(member_id).alias(f"{source}_id")
                for source, member_id in ids_by_source.items()
            ),
            *(
                F.count(member_id).alias(f"{source}_links")
                for source, member_id in ids_by_source.items()
            ),
            F.count_if(~is_known_source(feeds)).alias("other_links"),
            F.max("in_gold").alias("in_gold"),
        )
    )
    return aggregated.filter("in_gold").drop("in_gold")


def publish_crosswalk(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Rebuild the crosswalk table from the current gold and lineage."""
    with warehouse.transaction() as tables:
        return tables.replace(
            build_crosswalk_table(feeds),
            crosswalk(tables.read(GOLD), tables.read(LINEAGE), feeds),
        ).rows
