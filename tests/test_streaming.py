"""Tests that streaming jobs match batch results regardless of arrival order and recover from failures at any point."""

import os
import shutil
from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from onefold.catalog import compact_table
from onefold.model.tables import BRONZE, CHANGES, DELIVERIES, GOLD, LINEAGE, SILVER
from onefold.plans.deliveries import DELIVERED_RECORDS, DELIVERY_LEDGER
from onefold.plans.gold import build_lineage, load_gold
from onefold.plans.refresh import reset_layers
from onefold.plans.silver import QUARANTINE
from onefold.plans.survivorship import select_survivors
from onefold.queries.inputs import read
from onefold.sources.warehouse import Transaction
from onefold.streaming.batches import read_parquet_stream
from onefold.streaming.changes import (
    MEMBER_STATE,
    RESOLVED_CHANGES,
    golden_id_job,
    latest_state_job,
)
from onefold.streaming.layers import (
    LIVE_GOLD,
    file_ingestion_job,
    gold_job,
    publish_live_gold,
    silver_job,
)
from onefold.streaming.monitor import DAILY_QUALITY, daily_quality, quality_monitor_job
from tests.support.comparison import to_multiset
from tests.support.rows import (
    change,
    day,
    make_delivery_row,
    create_table_df,
    make_raw_row,
    staged,
    append_rows,
    values,
)
from tests.support.spark import before_each_write


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def arrive(warehouse, inbox):
    """Return a helper that writes a batch to the inbox and runs the job from its checkpoint on all pending input."""

    def write_and_process_batch(job, batch_df) -> None:
        batch_df.write.mode("append").parquet(inbox)
        job.catch_up(warehouse, inbox)

    return write_and_process_batch


def split_into_batches(df) -> list:
    return [
        df.filter(F.pmod(F.xxhash64("*"), F.lit(3)) == batch_index)
        for batch_index in range(3)
    ]


def test_streaming_gold_matches_batch_result_with_stable_golden_ids(
    spark, odd_dir, as_if_large, warehouse, arrive
):
    silver_df, key_id_pairs = read(spark, odd_dir, SILVER), set()
    for batch_df in split_into_batches(silver_df):
        arrive(gold_job(), batch_df)
        previous_pairs, key_id_pairs = key_id_pairs, set(
            values(LIVE_GOLD.read(warehouse.snapshot()), "match_key", "golden_id")
        )
        assert previous_pairs < key_id_pairs

    publish_live_gold(warehouse)
    gold_df = warehouse.read(GOLD)
    survivors_df = select_survivors(silver_df)
    assert to_multiset(gold_df.select(survivors_df.columns)) == to_multiset(
        survivors_df
    )
    assert len({golden_id for _, golden_id in key_id_pairs}) == len(key_id_pairs)
    assert to_multiset(warehouse.read(LINEAGE).drop("linked_at")) == to_multiset(
        build_lineage(silver_df, gold_df).distinct()
    )


def test_quality_monitor_counts_late_arriving_rows(spark, odd_dir, warehouse, arrive):
    silver_df = read(spark, odd_dir, SILVER)
    for batch_df in split_into_batches(silver_df):
        arrive(quality_monitor_job(), batch_df)
    assert to_multiset(DAILY_QUALITY.read(warehouse.snapshot())) == to_multiset(
        daily_quality(silver_df)
    )


def test_first_valid_row_to_arrive_is_staged(spark, warehouse, arrive):
    arrive(
        silver_job(),
        create_table_df(
            spark, BRONZE, make_raw_row(1, "m1", first_name=""), make_raw_row(2, "m2")
        ),
    )
    arrive(
        silver_job(),
        create_table_df(
            spark,
            BRONZE,
            make_raw_row(3, "m1"),
            {**make_raw_row(4, "m1"), "source_row_number": 0},
            make_raw_row(5, "m2"),
        ),
    )
    assert values(warehouse.read(SILVER), "source_member_id", "bronze_id") == [
        ("m1", 3),
        ("m2", 2),
    ]
    assert values(warehouse.read(QUARANTINE), "id") == [1]


def test_file_ingestion_deduplicates_by_file_id(spark, warehouse, arrive):
    original = make_delivery_row(1, "source_b", "[{}, {}]")
    resent = make_delivery_row(2, "source_b", "[{}, {}]")
    arrive(file_ingestion_job(), create_table_df(spark, DELIVERIES, original))
    arrive(
        file_ingestion_job(),
        create_table_df(
            spark, DELIVERIES, original, resent, make_delivery_row(3, "source_b", "[")
        ),
    )
    expected = [(1, "landed", 2), (2, "landed", 2), (3, "rejected", 0)]
    assert (
        values(warehouse.read(DELIVERY_LEDGER), "file_id", "status", "landed_rows")
        == expected
    )
    assert len(set(values(warehouse.read(DELIVERED_RECORDS), "id"))) == 4


def test_each_change_is_resolved_once_by_lineage_with_match_key_fallback(
    spark, warehouse, arrive
):
    append_rows(warehouse, SILVER, staged(1))
    load_gold(warehouse, day(1))
    (golden_id,), job = values(warehouse.read(GOLD), "golden_id"), golden_id_job(
        warehouse.snapshot()
    )

    linked_change = change(1, "m1", "delete", day(2))
    arrive(
        job,
        create_table_df(
            spark,
            CHANGES,
            linked_change,
            linked_change,
            change(2, "new", "insert", day(2)),
        ),
    )
    arrive(
        job,
        create_table_df(
            spark, CHANGES, linked_change, change(3, "new", "delete", day(3))
        ),
    )
    expected = [
        (1, golden_id, "lineage"),
        (2, golden_id, "match_key"),
        (3, None, "unresolved"),
    ]
    assert (
        values(
            warehouse.read(RESOLVED_CHANGES), "change_id", "golden_id", "resolved_by"
        )
        == expected
    )


AGGREGATION_JOBS = [
    (gold_job, LIVE_GOLD, "source_count"),
    (quality_monitor_job, DAILY_QUALITY, "row_count"),
]


@pytest.mark.parametrize(("make_job", "table", "count"), AGGREGATION_JOBS)
def test_failure_before_commit_does_not_lose_rows(
    spark, warehouse, inbox, arrive, make_job, table, count
):
    job = make_job()

    def apply_and_fail(txn, batch):
        job.apply(txn, batch)
        raise RuntimeError("stopped")

    arrive(job, create_table_df(spark, SILVER, staged(1)))
    with pytest.raises(StreamingQueryException, match="stopped"):
        arrive(
            replace(job, apply=apply_and_fail),
            create_table_df(spark, SILVER, staged(2)),
        )
    assert values(table.read(warehouse.snapshot()), count) == [1]
    job.catch_up(warehouse, inbox)
    assert values(table.read(warehouse.snapshot()), count) == [2]


@pytest.mark.parametrize(("make_job", "table", "count"), AGGREGATION_JOBS)
def test_failure_after_commit_does_not_double_count_rows(
    spark, warehouse, arrive, monkeypatch, make_job, table, count
):
    make_job().checkpoint(warehouse)
    original_publish = Transaction._publish

    def publish_and_fail(txn):
        original_publish(txn)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Transaction, "_publish", publish_and_fail)
        arrive(make_job(), create_table_df(spark, SILVER, staged(1)))
    arrive(make_job(), create_table_df(spark, SILVER, staged(2)))
    assert values(table.read(warehouse.snapshot()), count) == [2]


def test_stream_fails_if_checkpoint_is_lost_after_first_batch(spark, warehouse, arrive):
    arrive(
        latest_state_job(),
        create_table_df(spark, CHANGES, change(1, "m1", "insert", day(1))),
    )
    shutil.rmtree(urlparse(latest_state_job().checkpoint(warehouse)).path)
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        arrive(
            latest_state_job(),
            create_table_df(spark, CHANGES, change(2, "m2", "insert", day(1))),
        )


def test_many_pending_files_are_processed_in_one_micro_batch(spark, warehouse, inbox):
    arrow_table = create_table_df(
        spark, BRONZE, *(make_raw_row(row_id, "m1") for row_id in range(1, 1002))
    ).toArrow()
    os.mkdir(inbox)
    for index in range(len(arrow_table)):
        pq.write_table(arrow_table.slice(index, 1), path := f"{inbox}/{index}.parquet")
        os.utime(path, (0, 1_700_000_000 - index))
    silver_job().catch_up(warehouse, inbox)
    assert values(warehouse.read(SILVER), "bronze_id") == [1]


def test_silver_stream_skips_existing_identifiers_and_reprocesses_input_after_reset(
    spark, warehouse, inbox, arrive
):
    append_rows(warehouse, SILVER, staged(1))
    arrive(
        silver_job(),
        create_table_df(spark, BRONZE, make_raw_row(7, "m1"), make_raw_row(8, "m2")),
    )
    assert values(warehouse.read(SILVER), "source_member_id", "bronze_id") == [
        ("m1", None),
        ("m2", 8),
    ]
    reset_layers(warehouse)
    silver_job().catch_up(warehouse, inbox)
    assert values(warehouse.read(SILVER), "source_member_id", "bronze_id") == [
        ("m1", 7),
        ("m2", 8),
    ]


def test_running_stream_processes_new_files(spark, warehouse, inbox):
    create_table_df(spark, SILVER, staged(1)).write.parquet(inbox)
    query = quality_monitor_job().start(
        warehouse, read_parquet_stream(spark, inbox, SILVER), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        create_table_df(spark, SILVER, staged(2, zip_code="")).write.mode(
            "append"
        ).parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(DAILY_QUALITY.read(warehouse.snapshot()), "row_count", "bad_zip") == [
        (2, 1)
    ]


@pytest.mark.parametrize(
    ("make_job", "make_row"),
    [
        (
            lambda _: silver_job(),
            lambda row_id: make_raw_row(
                row_id, f"m{row_id}", first_name="A" * (row_id % 2)
            ),
        ),
        (lambda _: gold_job(), staged),
        (
            lambda _: latest_state_job(),
            lambda change_id: change(change_id, "m", "update", day(change_id)),
        ),
        (
            golden_id_job,
            lambda change_id: change(change_id, "m", "update", day(change_id)),
        ),
    ],
)
def test_micro_batch_does_not_scan_previous_output(
    spark, warehouse, arrive, make_job, make_row
):
    job = make_job(warehouse.snapshot())
    scanned_files = []
    arrive(job, create_table_df(spark, job.source, make_row(1), make_row(2)))
    compact_table(warehouse, job.output)
    initial_row_count = warehouse.snapshot().row_count(job.output)
    with before_each_write(lambda df: scanned_files.extend(df.inputFiles())):
        arrive(job, create_table_df(spark, job.source, make_row(3), make_row(4)))
    assert warehouse.snapshot().row_count(job.output) == 2 * initial_row_count > 0
    assert not [path for path in scanned_files if "/warehouse/" in path]
