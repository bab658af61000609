"""Force large-scale query plans on small tables and inspect the plans that a job executes."""

import io
import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from onefold.operators.skew import MIN_HOT_ROWS_SETTING

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_SETTING: "10",
}

# Matches joins without a join key, Python UDFs and single-partition global sorts.
_UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Sort .*\n.*Exchange SinglePartition"

# Jobs write from multiple threads, and plans are captured from the shared stdout.
_STDOUT_LOCK = Lock()


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def assert_scalable(rows: DataFrame) -> None:
    plan = get_query_plan(rows)
    assert not re.search(_UNSCALABLE_PLAN_PATTERN, plan), plan


@contextmanager
def before_each_write(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call `inspect` on the DataFrame before each Parquet write in this context, including scratch tables."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


def enforce_scalable_writes() -> AbstractContextManager:
    return before_each_write(assert_scalable)


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = rows.select(F.spark_partition_id().alias("_task"), "*").toPandas()[
        "_task"
    ]
    return partition_ids.value_counts().max() / len(partition_ids)
