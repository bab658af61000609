"""SparkSession creation, configuration and shared helpers."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Results do not depend on these or any other session settings, including the time zone.
# Loops and micro-batches repeat the same plans, so the codegen cache is enlarged and shared between sessions.
# The web UI is disabled because query plans can expose the member ids and keys used in lookups.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Config key for the target rows per task when a shuffle is sized by row count.
TASK_ROWS_SETTING = "spark.onefold.task.rows"
DEFAULT_TASK_ROWS = 1_000_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("onefold").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed for each task to sort its rows in memory.

    Adaptive query execution sizes partitions by compressed bytes, which are a poor proxy for memory usage.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(get_shuffle_partitions(spark), math.ceil(row_count / rows_per_task))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`. It is reliable for stored tables but far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids Python workers and gives it a known size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def submit_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> list[Future]:
    """Run independent Spark actions concurrently and return their futures once all have completed.

    Each action inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, or raise the first exception."""
    return [future.result() for future in submit_concurrently(spark, *actions)]
