"""Detect hot keys and mitigate data skew in joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. In
most joins here, one side was just aggregated by the join key, so hot keys are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onefold.session import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
    create_local_dataframe,
)

# Session config for the minimum row count at which a key is worth splitting.
MIN_HOT_ROWS_SETTING = "spark.onefold.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 500

# A hot key is divided into splits of about a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4

# Target number of sampled rows for the smallest hot key. That key grows with the table, so the sample
# fraction shrinks. The fraction has a floor because the row count is only estimated from the byte size.
_SAMPLES_PER_HOT_KEY = 50
_MIN_SAMPLE_FRACTION = 1 / 400
_BYTES_PER_KEY = 64


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and their split counts. There are at most four hot keys per shuffle partition."""

    key_schema: StructType
    pieces: DataFrame

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the split count as `_pieces`, which is null unless the row's `keys` are hot."""
        key_types = (field.dataType for field in self.key_schema.toNullable())
        key_hash = F.xxhash64(
            *(
                F.col(key).cast(data_type)
                for key, data_type in zip(keys, key_types, strict=True)
            )
        )
        return df.join(
            F.broadcast(self.pieces), key_hash == F.col("_hash"), "left"
        ).drop("_hash")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that would fill more than a quarter of a shuffle partition, or None if there are none.

    Key counts are estimated from a sample. The estimate affects only partitioning, never query results.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    keys_df = df.select(*keys)
    total_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    rows_per_split = estimate_size_bytes(keys_df) // (_BYTES_PER_KEY * total_splits)
    min_rows = max(
        min_rows, min(rows_per_split, _SAMPLES_PER_HOT_KEY / _MIN_SAMPLE_FRACTION)
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)

    hashes = keys_df.sample(fraction, seed=0).select(F.xxhash64(*keys).alias("_hash"))
    # The rollup adds a row with a null hash that holds the total sample size.
    counts = (
        hashes.rollup("_hash").count().filter(F.col("count") >= min_rows * fraction)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(total_splits + 1))
    split_size = top_counts.pop(None, 0) / total_splits
    hot_keys = [
        (key_hash, math.ceil(count / split_size))
        for key_hash, count in top_counts.items()
        if count > split_size
    ]
    return (
        HotKeys(
            keys_df.schema,
            create_local_dataframe(spark, hot_keys, "_hash bigint, _pieces int"),
        )
        if hot_keys
        else None
    )


@dataclass(frozen=True)
class SkewProfile:
    """The hot keys of a DataFrame, computed lazily and cached for reuse across joins."""

    rows: DataFrame
    keys: Sequence[str]

    @cached_property
    def hot_keys(self) -> HotKeys | None:
        return find_hot_keys(self.rows, self.keys)


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys of a small batch. A no-op if the table is small or the batch is large.

    Spark cannot broadcast the preserved side of a join, so looking up a small batch would shuffle
    the whole table. Semi-joining on the batch keys first requires only a scan.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(batch_keys.distinct(), list(keys), "left_semi")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | SkewProfile | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join `df` to `lookup`, where `df` may be heavily skewed towards a few keys or the null key.

    Rows with a hot key are salted across several tasks, and only that key's `lookup` rows are
    replicated to each. If either side is small enough to broadcast, the other is not shuffled and no
    salting is applied. If `df` is expensive to compute, pass a cheap DataFrame with the same hot keys
    as `skewed_like`. `tasks` sets the partition count of a shuffle join, which Spark will not coalesce.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows.")
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    if fits_broadcast(df):
        return df.join(
            lookup if how == "inner" else prefilter_by_batch_keys(lookup, df, keys),
            keys,
            how,
        )

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    skew_source = df if skewed_like is None else skewed_like
    hot_keys = (
        skew_source.hot_keys
        if isinstance(skew_source, SkewProfile)
        else find_hot_keys(skew_source, keys)
    )
    if hot_keys is None:
        return shuffle_join(df, lookup, keys)

    # The partition id also distributes duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(
        F.hash(*df.columns) % F.col("_pieces") + F.spark_partition_id(),
        F.col("_pieces"),
    )
    all_salts = F.sequence(F.lit(0), F.coalesce(F.col("_pieces") - 1, F.lit(0)))
    salted = (
        hot_keys.mark(df, keys)
        .withColumn("_salt", F.coalesce(salt, F.lit(0)))
        .drop("_pieces")
    )
    replicated = (
        hot_keys.mark(lookup, keys)
        .withColumn("_salt", F.explode(all_salts))
        .drop("_pieces")
    )
    return shuffle_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def find_unmatched_rows(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or missing from `lookup`. Either side may have hot keys."""
    return salted_join(df, lookup.select(*keys).distinct(), keys, "left_anti")
