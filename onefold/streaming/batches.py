"""Write a stream to the warehouse, applying each micro-batch exactly once.

On restart, Spark replays the batch that was in progress. Each batch id is committed in the same
transaction as the batch's writes, so a batch that was already applied is detected and skipped.
Batch ids are only unique within one checkpoint, so that checkpoint's query id is committed too.
"""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from onefold.model.schema import Table
from onefold.session import settings
from onefold.sources.warehouse import Transaction, Warehouse

# There is no watermark, so state never expires. RocksDB keeps it on disk and checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema.

    Each batch reads all available files, so a delivery is not split across batches, regardless of its file count.
    """
    return spark.readStream.schema(table.ddl).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job from `source` to the `output` table. Clearing `output` resets the job's progress.

    `prepare` adds streaming operators, and `apply` writes one micro-batch of their output. The query
    runs with the session's configuration, overridden by `own_settings`.
    """

    source: Table
    output: Table
    apply: Callable[[Transaction, DataFrame], object]
    prepare: Callable[[DataFrame], DataFrame] = lambda stream_df: stream_df
    own_settings: Mapping[str, str] = field(default_factory=dict)

    def checkpoint(self, warehouse: Warehouse) -> str:
        """Return the job's checkpoint location, assigning one on the first call."""
        if "checkpoint" not in warehouse.snapshot().marks[self.output.name]:
            with warehouse.transaction() as txn:
                txn.marks[self.output.name][
                    "checkpoint"
                ] = f"_streams/{self.output.name}-{uuid.uuid4().hex}"
        return warehouse.root.locate(
            warehouse.snapshot().marks[self.output.name]["checkpoint"]
        )

    def start(
        self, warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        With a trigger interval such as `"1 minute"` it keeps running; otherwise it processes available data and stops.
        """
        table_name = self.output.name
        checkpoint = self.checkpoint(warehouse)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(warehouse.root.read_text(f"{checkpoint}/metadata"))[
                "id"
            ]
            progress = warehouse.snapshot().marks[table_name]
            last_batch_id = progress.get("batch_id", -1)
            if warehouse.root.locate(progress.get("checkpoint", "")) != checkpoint:
                raise RuntimeError(
                    f"Table {table_name} was cleared while its stream was running. Start the stream again."
                )
            if (
                progress.get("query_id", query_id) != query_id
                or batch_id < last_batch_id
            ):
                raise RuntimeError(
                    f"The stream into {table_name} lost its checkpoint: batch {last_batch_id} is applied already."
                )
            if batch_id == last_batch_id:
                # Stateful operators only commit their state if their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with warehouse.transaction() as txn:
                self.apply(txn, batch_df)
                txn.marks[table_name].update(query_id=query_id, batch_id=batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with settings(stream_df.sparkSession, {**_STATE_SETTINGS, **self.own_settings}):
            return writer.start()

    def catch_up(self, warehouse: Warehouse, folder: str) -> None:
        """Process the files that have arrived in a folder since the last run, then return."""
        self.start(
            warehouse, read_parquet_stream(warehouse.spark, folder, self.source)
        ).awaitTermination()
