"""Find values that co-occur within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.reshape import union_with_labels
from onefold.operators.skew import salted_join
from onefold.sources.scratch import materialize

# Number of values per tile. One left tile joined with one right tile is a unit of work.
TILE_SIZE = 256


def filter_multi_value_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows whose group has more than one distinct `value_col`, adding the group minimum as `lowest`.

    Most groups have a single value, so this greatly reduces the input to more expensive downstream
    steps. Rows with a null in `group_cols` or `value_col` are dropped.
    """
    df = df.dropna(subset=[*group_cols, value_col])
    bounds = df.groupBy(*group_cols).agg(
        F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    )
    return salted_join(
        df, materialize(bounds.filter("lowest < highest").drop("highest")), group_cols
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hash_cols: tuple[str, str]
) -> DataFrame:
    """Inner join two DataFrames, distributing hot keys on either side across tasks.

    Both sides must carry the tile counts for each key in `left_tiles` and `right_tiles`. Each side is
    hashed into tiles on its column in `hash_cols`, and every pair of tiles is joined independently.
    """

    def assign_tiles(
        df: DataFrame, hash_col: str, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        tiled = df.filter(F.col(other_tile_col) > 0).withColumn(
            tile_col, F.pmod(F.xxhash64(hash_col), F.col(tile_col))
        )
        return tiled.withColumn(
            other_tile_col,
            F.explode(F.sequence(F.lit(0), F.col(other_tile_col).cast("bigint") - 1)),
        )

    tile_cols = ["left_tiles", "right_tiles"]
    # Request the join's shuffle explicitly so that it still happens if the right side is broadcast.
    left_tiled = assign_tiles(left, hash_cols[0], *tile_cols).repartition(
        *keys, *tile_cols
    )
    return left_tiled.join(
        assign_tiles(right, hash_cols[1], *reversed(tile_cols)), [*keys, *tile_cols]
    ).drop(*tile_cols)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hash_cols: tuple[str, str],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Inner join two materialized tables where a key may be hot on both sides. See `tiled_join` for `hash_cols`."""
    sides = {
        "left_tiles": left.dropna(subset=list(keys)),
        "right_tiles": right.dropna(subset=list(keys)),
    }
    tile_counts = (
        F.ceil(F.count_if(F.col("side") == side) / tile_size).alias(side)
        for side in sides
    )
    labeled_keys = union_with_labels(
        {side: df.select(*keys) for side, df in sides.items()}, "side"
    )
    hot_keys = materialize(
        labeled_keys.groupBy(*keys)
        .agg(*tile_counts)
        .filter("left_tiles > 1 OR right_tiles > 1")
    )
    with_tile_counts = (
        salted_join(df, hot_keys, keys, "left").fillna(1, list(sides))
        for df in sides.values()
    )
    return tiled_join(*with_tile_counts, keys, hash_cols)


def find_co_occurring_pairs(
    df: DataFrame, group_col: str, value_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `group_col`, `left` and `right` for each pair of distinct values in a group, with `left < right`.

    Intended for reports that output the pairs themselves. Duplicate input rows are ignored.
    """
    members = materialize(
        filter_multi_value_groups(
            df.select(group_col, value_col), [group_col], value_col
        )
        .drop("lowest")
        .distinct()
    )
    num_tiles = F.ceil(F.count("*") / tile_size)
    tile_counts = members.groupBy(group_col).agg(
        num_tiles.alias("left_tiles"), num_tiles.alias("right_tiles")
    )
    with_tile_counts = salted_join(members, tile_counts, [group_col])
    sides = [
        with_tile_counts.withColumnRenamed(value_col, side)
        for side in ("left", "right")
    ]
    return tiled_join(*sides, [group_col], ("left", "right")).filter("left < right")
