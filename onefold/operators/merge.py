"""Compare a batch with a target table: building blocks for idempotent loads."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.skew import prefilter_by_batch_keys, salted_join
from onefold.session import fits_broadcast
from onefold.sources.scratch import new_scratch_folder


def find_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target table. Batch keys must be unique."""
    existing_keys = target.select(*keys)
    if not fits_broadcast(existing_keys):
        existing_keys = prefilter_by_batch_keys(existing_keys, batch, keys).distinct()
    return batch.join(existing_keys, list(keys), "left_anti")


def update_matched(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return all target rows, overwriting `columns` with batch values (including nulls) where the keys match.

    Batch keys must be unique. The added `matched` column flags the updated rows.
    """
    updates = batch.select(*keys, F.struct(*columns).alias("_new"))
    joined = salted_join(target, updates, keys, "left").withColumn(
        "matched", F.isnotnull("_new")
    )
    updated_cols = {
        name: F.when(F.col("matched"), F.col("_new")[name]).otherwise(F.col(name))
        for name in columns
    }
    return joined.withColumns(updated_cols).drop("_new")


class BucketedLookup:
    """A table of at most `size` rows, hash-partitioned on disk by `keys` for repeated small-batch lookups."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], size: int, bucket_rows: int = 500_000
    ):
        self.keys = list(keys)
        self._buckets = max(math.ceil(size / bucket_rows), 1)
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(self._buckets)).alias("_bucket")
        bucketed = df.select("*", self._bucket)
        path = new_scratch_folder(df.sparkSession, "lookup")
        bucketed.repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        self._stored = df.sparkSession.read.schema(bucketed.schema).parquet(path)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows matching a materialized batch, reading only the buckets for its keys."""
        bucket_ids = (
            [0]
            if self._buckets == 1
            else [row[0] for row in batch.select(self._bucket).distinct().collect()]
        )
        return prefilter_by_batch_keys(
            self._stored.filter(F.col("_bucket").isin(bucket_ids)).drop("_bucket"),
            batch,
            self.keys,
        )
