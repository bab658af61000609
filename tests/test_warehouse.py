"""Tests for atomic multi-table transactions and scratch space cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from onefold.model.schema import Field, Table
from onefold.session import run_concurrently
from onefold.sources.scratch import materialize, new_scratch_folder, scratch_scope
from onefold.sources.warehouse import ConcurrentWriteError, Warehouse, open_tables
from tests.support.rows import create_table_df, append_rows, values

NOTES = Table(
    "notes", "test", (Field("id", "bigint"), Field("text")), key=("id",), id_column="id"
)
TAGS = Table("tags", "test", (Field("text"),))


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    assert (
        warehouse.snapshot().row_count(NOTES) == warehouse.snapshot().max_id(NOTES) == 0
    )


def test_transaction_commits_writes_atomically(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(NOTES, create_table_df(spark, NOTES, {"id": 7, "text": "a"}))
        txn.replace(TAGS, txn.read(NOTES).select("text"))
        assert warehouse.read(NOTES).isEmpty() and warehouse.read(TAGS).isEmpty()
    assert values(warehouse.read(TAGS), "text") == ["a"]
    assert (
        warehouse.snapshot().row_count(NOTES),
        warehouse.snapshot().max_id(NOTES),
    ) == (1, 7)


def test_failed_transaction_rolls_back(spark, warehouse):
    append_rows(warehouse, NOTES, {"id": 1})
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.replace(NOTES, create_table_df(spark, NOTES, {"id": 2}))
        txn.marks[NOTES.name]["reached"] = 2
        raise KeyboardInterrupt
    assert values(warehouse.read(NOTES), "id") == [1]
    assert warehouse.snapshot().marks[NOTES.name] == {}


def test_commit_fails_after_concurrent_write(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as stale_txn:
        stale_txn.append(NOTES, create_table_df(spark, NOTES, {"id": 1}))
        append_rows(warehouse, NOTES, {"id": 2})
    assert values(warehouse.read(NOTES), "id") == [2]


def test_max_id_is_preserved_on_replace_and_reset_on_clear(spark, warehouse):
    append_rows(warehouse, NOTES, {"id": 9})
    previous_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace(NOTES, create_table_df(spark, NOTES, {"id": 1}))
        assert txn.max_id(NOTES) == 9
        txn.clear(NOTES)
    assert warehouse.snapshot().max_id(NOTES) == 0
    assert values(previous_snapshot.read(NOTES), "id") == [9]


def test_version_log_tolerates_pruned_versions_and_unrelated_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    versions_dir = tmp_path / "w" / "_versions"
    for row_id in range(3):
        append_rows(warehouse, NOTES, {"id": row_id})
    (versions_dir / "0000000001.json").unlink()
    assert values(warehouse.read(NOTES), "id") == [0, 1, 2]

    for unrelated_file in (
        "notes.txt",
        "9.json",
        "0000000003.json.bak",
        "9999999999.json~",
    ):
        (versions_dir / unrelated_file).write_text("not a version")
    append_rows(warehouse, NOTES, {"id": 3})
    assert values(warehouse.read(NOTES), "id") == [0, 1, 2, 3]


def test_adopt_registers_external_files_without_copying_or_modifying_them(
    spark, warehouse, tmp_path
):
    create_table_df(spark, NOTES, {"id": 4}).write.parquet(
        str(tmp_path / "plain" / "notes.parquet")
    )
    source_tables = open_tables(spark, str(tmp_path / "plain"))
    with warehouse.transaction() as txn:
        txn.adopt(NOTES, source_tables)
    assert get_input_files(warehouse.read(NOTES)) == get_input_files(
        source_tables.read(NOTES)
    )

    append_rows(warehouse, NOTES, {"id": 2})
    reopened_snapshot = Warehouse(spark, str(tmp_path / "warehouse")).snapshot()
    assert (reopened_snapshot.row_count(NOTES), reopened_snapshot.max_id(NOTES)) == (
        2,
        4,
    )
    assert values(source_tables.read(NOTES), "id") == [4]


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(new_scratch_folder(spark, "table")).path).is_relative_to(
        urlparse(checkpoint_dir).path
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    with scratch_scope(spark):
        outer_files = get_input_files(materialize(spark.range(3)))
        with pytest.raises(KeyboardInterrupt), scratch_scope(spark):
            (inner_files,) = run_concurrently(
                spark, lambda: get_input_files(materialize(spark.range(3)))
            )
            assert inner_files and all(path.exists() for path in inner_files)
            raise KeyboardInterrupt
        assert not any(path.exists() for path in inner_files)
        assert all(path.exists() for path in outer_files)
    assert not any(path.exists() for path in outer_files)


def test_transaction_cleans_up_scratch_files(spark, warehouse):
    with warehouse.transaction() as txn:
        scratch_df = materialize(create_table_df(spark, NOTES, {"id": 1}))
        write_result = txn.append(NOTES, scratch_df)
    assert not any(path.exists() for path in get_input_files(scratch_df))
    assert values(write_result.rows, "id") == [1]
