"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table outlives the executors that made it, cuts the plan behind it and tells Spark its
true size, so that Spark broadcasts it only if it is small. It is removed when its `scratch_scope`
ends, or else when the application does.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from onefold.sources.files import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. DataFrames that read them become invalid."""
    with Folder(spark, _get_application_folder(spark)).temporary_subfolder(
        "scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write."
            )
        # Local mode runs in a single process, and Spark deletes this temporary folder when the session stops.
        root = f"file:{SparkFiles.getRootDirectory()}"
    if (sc.applicationId, root) not in _application_folders:
        _application_folders[sc.applicationId, root] = Folder(
            spark, root
        ).subfolder_until_exit("onefold")
    return _application_folders[sc.applicationId, root]


def write_with_metrics(
    df: DataFrame, folder: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write `df` to a new folder. Return the stored DataFrame and the metrics observed during the write."""
    observation = Observation()
    df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    ).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), observation.get


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Materialize `df` as a scratch table. Return the table and the value of one aggregate metric."""
    stored_df, metrics = write_with_metrics(
        df, new_scratch_folder(df.sparkSession, "table"), value=metric
    )
    return stored_df, metrics["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` as a scratch table. Return the table and its row count."""
    return materialize_with_metric(df, F.count("*"))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table to avoid recomputing it in plans that read it more than once."""
    folder = new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
