"""Parquet tables with atomic multi-table commits.

A job writes its results to new folders and then commits a small JSON manifest that lists the
folders of every table. Readers use the latest manifest, so they never see a partial load, and a
failed job leaves the previous state intact. Data files are never modified or deleted.

    <root>/_versions/0000000007.json
    <root>/members_staged/<one folder per load>/*.parquet

A warehouse supports one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.model.schema import Table
from onefold.operators.merge import find_new_rows
from onefold.session import create_local_dataframe
from onefold.sources.files import Folder
from onefold.sources.scratch import scratch_scope, write_with_metrics

_VERSIONS_FOLDER = "_versions"
_VERSION_DIGITS = 10


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. None of this transaction's writes become visible."""


@dataclass(frozen=True)
class WriteResult:
    """The rows stored by one write, including any extra columns that the caller supplied."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class _TableManifest:
    """A table's data folders and statistics. Unknown statistics are None."""

    folders: list[str] = field(default_factory=list)
    row_count: int | None = 0
    max_id: int | None = 0
    rows_written: int | None = 0


def _table_metrics(table: Table) -> dict[str, Column]:
    max_id = F.max(table.id_column or F.lit(0))
    return {"row_count": F.count("*"), "max_id": F.greatest(max_id, F.lit(0))}


class Snapshot:
    """All tables as of one version. A table that was never written is empty.

    `marks` maps each table name to the progress markers of its jobs.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        self.spark = spark
        self.version = version
        self._root = root
        state = (
            json.loads(root.read_text(self._file_of(version)))
            if version
            else {"tables": {}, "marks": {}}
        )
        self._listings = {
            name: _TableManifest(**manifest)
            for name, manifest in state["tables"].items()
        }
        self.marks: dict[str, dict[str, int | str]] = defaultdict(dict, state["marks"])

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot."""
        folders = self._listing(table).folders
        if not folders:
            return create_local_dataframe(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(
            *map(self._root.locate, folders)
        )

    def lacking(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Return the batch rows whose key is not yet in the table. Keys must be unique within the batch."""
        return (
            find_new_rows(batch_df, self.read(table), table.key)
            if self._listing(table).folders
            else batch_df
        )

    def row_count(self, table: Table) -> int:
        cached_count = self._listing(table).row_count
        return self._measure(table).row_count if cached_count is None else cached_count

    def rows_written(self, table: Table) -> int | None:
        """Return the number of rows written by all jobs since the table was last cleared, or None if unknown."""
        return self._listing(table).rows_written

    def max_id(self, table: Table) -> int:
        """Return the table's id high-water mark since it was last cleared. Never less than 0."""
        cached_max_id = self._listing(table).max_id
        return self._measure(table).max_id if cached_max_id is None else cached_max_id

    def _listing(self, table: Table) -> _TableManifest:
        return self._listings.get(table.name, _TableManifest())

    def _measure(self, table: Table) -> _TableManifest:
        row_count, max_id = (
            self.read(table).agg(*_table_metrics(table).values()).first()
        )
        manifest = self._listing(table)
        updated_manifest = replace(
            manifest, row_count=row_count, max_id=max(max_id, manifest.max_id or 0)
        )
        self._listings[table.name] = updated_manifest
        return updated_manifest

    @staticmethod
    def _file_of(version: int) -> str:
        return f"{_VERSIONS_FOLDER}/{version:0{_VERSION_DIGITS}d}.json"


class _PlainFolder(Snapshot):
    """Externally written tables, each stored as `<table name>.parquet` in one folder."""

    def _listing(self, table: Table) -> _TableManifest:
        return self._listings.get(table.name) or _TableManifest(
            [f"{table.name}.parquet"], None, None, None
        )


def _get_current_version(root: Folder) -> int:
    """Return the highest version that has a manifest, ignoring unrelated entries and gaps in older versions."""
    latest_file = root.last_entry(
        f"{_VERSIONS_FOLDER}/{'[0-9]' * _VERSION_DIGITS}.json"
    )
    return int(latest_file.removesuffix(".json")) if latest_file else 0


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Open the current snapshot of a warehouse, or of a plain folder of `<table name>.parquet` entries."""
    root = Folder(spark, location)
    version = _get_current_version(root)
    return (
        Snapshot(spark, root, version)
        if version
        else _PlainFolder(spark, root, version)
    )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until it commits."""

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append rows without rewriting existing data."""
        previous = self._listing(table)
        result, manifest = self._write(table, df)
        row_count = (
            None if previous.row_count is None else previous.row_count + result.count
        )
        self._listings[table.name] = replace(
            manifest, folders=previous.folders + manifest.folders, row_count=row_count
        )
        return result

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the table. `df` may be derived from the rows it replaces."""
        result, self._listings[table.name] = self._write(table, df)
        return result

    def clear(self, table: Table) -> None:
        """Truncate the table and reset its ids and progress markers."""
        self._listings.pop(table.name, None)
        self.marks.pop(table.name, None)

    def clear_all_but(self, tables_to_keep: Iterable[Table]) -> None:
        """Clear all tables except `tables_to_keep`, regardless of which job wrote them."""
        for name in {*self._listings, *self.marks} - {
            table.name for table in tables_to_keep
        }:
            self._listings.pop(name, None)
            self.marks.pop(name, None)

    def adopt(
        self, table: Table, snapshot: Snapshot, source_table: Table | None = None
    ) -> None:
        """Shallow-clone a table from `snapshot`, referencing its data files without copying them."""
        source = source_table or table
        manifest = snapshot._listing(source)
        self._listings[table.name] = replace(
            manifest,
            folders=[snapshot._root.locate(folder) for folder in manifest.folders],
        )
        self.marks[table.name] = dict(snapshot.marks[source.name])

    def _write(self, table: Table, df: DataFrame) -> tuple[WriteResult, _TableManifest]:
        cast_exprs = [
            f"CAST({column.name} AS {column.type}) AS {column.name}"
            for column in table.fields
        ]
        extra_columns = [name for name in df.columns if name not in table.columns]
        folder = f"{table.name}/{uuid.uuid4().hex}"
        stored_df, metrics = write_with_metrics(
            df.selectExpr(*cast_exprs, *extra_columns),
            self._root.locate(folder),
            **_table_metrics(table),
        )
        count = metrics["row_count"]
        previous = self._listing(table)
        max_id = (
            None if previous.max_id is None else max(previous.max_id, metrics["max_id"])
        )
        rows_written = (
            None if previous.rows_written is None else previous.rows_written + count
        )
        return WriteResult(stored_df, count), _TableManifest(
            [folder] if count else [], count, max_id, rows_written
        )

    def _publish(self) -> None:
        manifests = {
            name: asdict(manifest) for name, manifest in self._listings.items()
        }
        state = json.dumps(
            {"tables": manifests, "marks": self.marks}, indent=1, sort_keys=True
        )
        try:
            self._root.publish_text(self._file_of(self.version + 1), state)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"Version {self.version + 1} was published by another job."
            ) from exc


class Warehouse:
    """The tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables at the current version."""
        return Snapshot(self.spark, self.root, _get_current_version(self.root))

    def read(self, table: Table) -> DataFrame:
        """Read the current version of the table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed if the block raises.

        Scratch tables created in the block are deleted in either case.
        """
        txn = Transaction(self.spark, self.root, _get_current_version(self.root))
        with scratch_scope(self.spark):
            yield txn
        txn._publish()
