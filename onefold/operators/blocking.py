"""Generate all pairs of rows that share a blocking key, with handling for skewed keys.

Rows that agree on all columns of a key form a block. Keys with columns in common form a family, and
the hash of those columns is a row's partition key (`_route`). A row is shuffled once per route, which
co-locates all its blocks of that family in one task. Only rows with a skewed route are shuffled by
block, with large blocks split into tiles that are joined pairwise, so that no task holds a whole large block.
Output pairs include both records and are never shuffled, which lets a caller score and filter them
before materializing.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onefold.functions.logic import all_of
from onefold.operators.pairs import TILE_SIZE, tiled_join
from onefold.operators.skew import salted_join
from onefold.session import estimate_partition_count
from onefold.sources.scratch import materialize, materialize_with_count

# Expected number of rows sampled from a tile-sized block when detecting skewed routes.
_SAMPLES_PER_TILE = 16


def generate_candidate_pairs(
    df: DataFrame,
    keys: Iterable[Collection[str]],
    record: Column | str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of rows sharing a key once, with `left_id` < `right_id` and the `record` as `left` and `right`.

    `df` must be materialized and have a unique `id`. Null key values never match.
    """
    keys = list(keys)
    key_families = _group_keys_by_shared_columns(keys)
    membership_count = df.count() * len(keys)
    partition_count = estimate_partition_count(df.sparkSession, membership_count)
    routed = df.select(
        "*",
        F.posexplode_outer(_hash_blocking_keys(key_families)).alias(
            "_family", "_route"
        ),
    ).dropna(subset="_route")

    def explode_blocks(routed_rows: DataFrame) -> DataFrame:
        key_indices = F.lit(list(key_families.values()))[F.col("_family")]
        hashed = routed_rows.select(
            "_route", "id", record, _hash_blocking_keys(keys), key_indices
        )
        exploded = hashed.toDF("_route", "id", "record", "blocks", "places").withColumn(
            "place", F.explode("places")
        )
        block_rows = exploded.selectExpr(
            "_route",
            "blocks[place] AS block",
            "id",
            "record",
            "slice(blocks, 1, place) AS earlier",
        )
        return block_rows.dropna(subset="block")

    # A route is skewed if it has a large block or would fill half a partition. This affects only partitioning, not results.
    sample_fraction = min(1.0, _SAMPLES_PER_TILE / tile_size)
    block_sizes = (
        explode_blocks(routed.sample(sample_fraction, seed=0))
        .groupBy("_route", "block")
        .count()
    )
    route_sizes = block_sizes.groupBy("_route").agg(
        F.max("count") / sample_fraction, F.sum("count") / sample_fraction
    )
    is_skewed = (F.col("largest") > tile_size) | (
        F.col("total")
        > max(membership_count / partition_count / 2, tile_size * len(keys))
    )
    skewed_routes, skewed_route_count = materialize_with_count(
        route_sizes.toDF("_route", "largest", "total")
        .filter(is_skewed)
        .select("_route")
    )

    non_skewed_rows = (
        salted_join(routed, skewed_routes, ["_route"], "left_anti")
        if skewed_route_count
        else routed
    )
    pairs = _pair_within_blocks(
        explode_blocks(non_skewed_rows.repartition(partition_count, "_route"))
    )
    if skewed_route_count:
        skewed_rows = explode_blocks(
            salted_join(routed, skewed_routes, ["_route"], "left_semi")
        ).drop("_route")
        pairs = pairs.unionByName(_pair_within_tiles(skewed_rows, tile_size))
    in_first_shared_block = pairs.filter(
        "arrays_overlap(left_earlier, right_earlier) IS NOT TRUE"
    )
    return in_first_shared_block.select("left_id", "right_id", "left", "right")


def _group_keys_by_shared_columns(
    keys: Sequence[Collection[str]],
) -> dict[tuple[str, ...], list[int]]:
    """Greedily group the keys into few families, mapping each family's shared columns to its key indices."""
    key_families = {}
    remaining = dict(enumerate(keys))
    while remaining:
        column_counts = Counter(column for key in remaining.values() for column in key)
        most_common = {column for column, _ in column_counts.most_common(1)}
        key_indices = [
            index for index, key in remaining.items() if most_common <= set(key)
        ]
        shared_columns = set.intersection(
            *(set(remaining.pop(index)) for index in key_indices)
        )
        key_families[tuple(sorted(shared_columns))] = key_indices
    return key_families


def _pair_within_blocks(block_rows: DataFrame) -> DataFrame:
    """Pair each row with the preceding rows in its block. Input already partitioned by `_route` needs no shuffle."""
    preceding_window = (
        Window.partitionBy("block", "_route")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left_struct = F.expr(
        "struct(id AS left_id, record AS left, earlier AS left_earlier)"
    )
    with_preceding = block_rows.withColumn(
        "before", F.collect_list(left_struct).over(preceding_window)
    )
    return with_preceding.selectExpr(
        "inline(before)",
        "id AS right_id",
        "record AS right",
        "earlier AS right_earlier",
    )


def _pair_within_tiles(block_rows: DataFrame, tile_size: int) -> DataFrame:
    multi_row_blocks = materialize(
        salted_join(
            block_rows,
            block_rows.groupBy("block").count().filter("count > 1"),
            ["block"],
        )
    )
    tile_count = F.ceil(F.col("count") / tile_size)

    def build_join_side(side: str) -> DataFrame:
        with_tile_counts = multi_row_blocks.select(
            *block_rows.columns, tile_count, tile_count
        )
        return with_tile_counts.toDF(
            "block", f"{side}_id", side, f"{side}_earlier", "left_tiles", "right_tiles"
        )

    pairs = tiled_join(
        build_join_side("left"),
        build_join_side("right"),
        ["block"],
        ("left_id", "right_id"),
    )
    return pairs.filter("left_id < right_id").drop("block")


def _hash_blocking_keys(keys: Iterable[Collection[str]]) -> Column:
    """Return an array of one hash per key, null where a key column is null. A collision only adds an extra candidate pair."""
    hashes = (
        F.when(all_of(map(F.isnotnull, key)), F.xxhash64(F.lit(index), *key))
        for index, key in enumerate(keys)
    )
    return F.array(*hashes)
