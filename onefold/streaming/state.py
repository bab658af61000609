"""Streaming state and upsert helpers whose cost scales with batch size rather than table size.

Per-key state is held by a streaming aggregation in update mode. Spark partially aggregates each batch
before the shuffle, so hot keys do not cause skew, and emits only the keys that the batch updated.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.model.schema import Table, required_integer_fields
from onefold.operators.ranking import SortOrder, first_per_key, integer_desc_key
from onefold.sources.warehouse import Snapshot, Transaction, WriteResult


def with_arrival_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `arrived_at`. Spark logs it, so a replayed batch gets the same value."""
    return stream_df.withColumn("arrived_at", F.current_timestamp())


def is_first_batch() -> Column:
    """Return an aggregate that is true if the key has appeared in only one batch. Requires `with_arrival_time`."""
    return F.min("arrived_at") == F.max("arrived_at")


def deduplicate_by_first_arrival(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """Emit each key once over the stream's lifetime, with the `columns` of its first row in its first batch."""
    first_rows_df = first_per_key(
        with_arrival_time(stream_df), keys, order_by, columns, is_new=is_first_batch()
    )
    return first_rows_df.filter("is_new").drop("is_new")


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that a stream updates by appending changed rows, with a revision number, to a changelog."""

    current: Table

    @property
    def log(self) -> Table:
        fields = (*self.current.fields, *required_integer_fields("revision"))
        key = (*self.current.key, "revision")
        return replace(
            self.current,
            name=f"{self.current.name}_log",
            fields=fields,
            key=key,
            id_column=None,
        )

    def upsert(self, txn: Transaction, df: DataFrame) -> WriteResult:
        """Append a new revision for each key in `df`. Keys must be unique within `df`."""
        return txn.append(
            self.log,
            df.select(*self.current.columns, F.lit(txn.version + 1).alias("revision")),
        )

    def newest(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest changelog revision for each key."""
        value_columns = [
            name for name in self.log.columns if name not in self.current.key
        ]
        latest_df = first_per_key(
            snapshot.read(self.log),
            self.current.key,
            [integer_desc_key("revision")],
            value_columns,
        )
        return latest_df.select(self.log.columns)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self.newest(snapshot).drop("revision")
