"""Run NumPy code inside Spark tasks, on slices of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.llm.arrays import is_run_start
from onefold.llm.columns import sanitize_text

# Bytes of text a task processes at a time. Kept small because intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20

# Row limit for broadcasting a table of ids with a few numeric columns (about 50 MB as a hash table).
MAX_BROADCAST_IDS = 500_000

Batches = Iterable[pa.RecordBatch]


def bounded_slices(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each slice's first row, is at most `limit`."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit))
        + 1
    )
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(sizes)])
    )


def text_slices(batches: Batches) -> Batches:
    """Split record batches so that each holds a bounded amount of `text`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(pc.binary_length(batch["text"]))
        )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    input_col: Column | None = None,
) -> Column:
    """Apply `func` as a scalar Arrow UDF to slices of `text` or a non-null `input_col`. No other column leaves the JVM."""
    make_importable(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in bounded_slices(pc.binary_length(texts))
            ]
        )

    return apply_to_slices(sanitize_text() if input_col is None else input_col)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` after making this library importable on Python workers."""
    make_importable(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    tasks: int,
) -> DataFrame:
    """Apply `func` to each group's sorted rows. Keys must be non-null integers, and the caller must bound group size.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch. It also fixes the partition
    count at `tasks`, so adaptive query execution cannot coalesce partitions that are small but compute-heavy.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        current_key, group_batches = None, []
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in group_cols]
            group_starts = np.flatnonzero(
                np.logical_or.reduce([is_run_start(column) for column in key_columns])
            )
            for start, stop in pairwise([*group_starts, len(batch)]):
                key = [column[start] for column in key_columns]
                if group_batches and key != current_key:
                    yield from func(pa.concat_batches(group_batches))
                    group_batches = []
                current_key = key
                group_batches.append(batch[start:stop])
        if group_batches:
            yield from func(pa.concat_batches(group_batches))

    # A single key is a shard id, and assigning shards round-robin balances tasks better than hash partitioning.
    partition_id = F.pmod(group_cols[0], F.lit(tasks)).cast("int")
    partitioned_df = (
        df.repartitionById(tasks, partition_id)
        if len(group_cols) == 1
        else df.repartition(tasks, *group_cols)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*group_cols, *sort_cols),
        apply_to_groups,
        schema,
    )


def assign_shard(key: Column | str, num_shards: Column | int) -> Column:
    """Hash `key` to a deterministic, uniformly distributed shard id in `[0, num_shards)`."""
    return F.pmod(F.xxhash64(key, F.lit("shard")), F.lit(num_shards)).cast("int")


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Broadcast a table of fixed-width rows if it is small enough, to avoid shuffling the texts joined to it."""
    return F.broadcast(df) if num_rows <= MAX_BROADCAST_IDS else df


def make_importable(spark: SparkSession) -> None:
    """Add this library's location on the driver to the workers' `PYTHONPATH`, in case it is not installed."""
    worker_env = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, library_root])
