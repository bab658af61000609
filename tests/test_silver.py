"""Tests for the bronze-to-silver load: deduplication, quarantine, idempotency and watermarks."""

from datetime import date

import pytest

from onefold.model.feeds import API_FEED, FEEDS
from onefold.model.tables import BRONZE, SILVER
from onefold.plans.conform import get_valid_rows
from onefold.plans.silver import (
    QUARANTINE,
    load_silver,
    reprocess_quarantine,
    stage_batch,
)
from onefold.plans.watermarks import WATERMARKS, load_since_watermarks
from onefold.quality.constraints import LoadRefused
from onefold.sources.warehouse import Transaction
from tests.support.rows import (
    change,
    day,
    create_table_df,
    make_raw_row,
    staged,
    append_rows,
    values,
)
from tests.support.spark import get_query_plan


def test_keeps_first_valid_record_per_identifier(warehouse):
    append_rows(
        warehouse,
        BRONZE,
        make_raw_row(1, "m", date_of_birth=""),
        make_raw_row(2, "m", first_name="Second"),
        make_raw_row(3, "m"),
    )
    first_load = load_silver(warehouse, day(1))
    append_rows(
        warehouse,
        BRONZE,
        make_raw_row(4, "m", first_name="Later"),
        make_raw_row(5, "other"),
    )
    second_load = load_silver(warehouse, day(2))

    assert (
        first_load.rows_added,
        first_load.rows_quarantined,
        first_load.row_count,
    ) == (1, 1, 1)
    assert (
        second_load.rows_added,
        second_load.rows_quarantined,
        second_load.row_count,
    ) == (1, 0, 2)
    assert values(warehouse.read(SILVER), "bronze_id", "first_name") == [
        (2, "Second"),
        (5, "Ana"),
    ]
    assert values(first_load.added, "id") < values(second_load.added, "id")


def test_stage_batch_is_idempotent(spark, warehouse):
    batch_df = create_table_df(
        spark, BRONZE, make_raw_row(1, "m"), make_raw_row(2, None)
    )
    with warehouse.transaction() as txn:
        stage_batch(txn, batch_df, day(1))
        rerun_result = stage_batch(txn, batch_df, day(2))
    assert (rerun_result.rows_added, rerun_result.rows_quarantined) == (0, 0)
    assert values(warehouse.read(QUARANTINE), "id", "reason") == [(2, "missing_id")]


def test_strict_load_rejects_entire_batch_on_violation(warehouse):
    append_rows(
        warehouse,
        BRONZE,
        make_raw_row(1, "m1"),
        make_raw_row(2, "nameless", first_name=" ", ssn_last4="12345"),
    )
    assert load_silver(warehouse, day(1), strict=True).row_count == 1

    append_rows(
        warehouse,
        BRONZE,
        make_raw_row(3, "m3"),
        make_raw_row(4, "m4", ssn_last4="12345"),
        make_raw_row(5, "m5", date_of_birth="1985-02-30"),
    )
    with pytest.raises(LoadRefused) as exc_info:
        load_silver(warehouse, day(2), strict=True)
    expected = [(4, "ssn_last4_too_long", 5), (5, "bad_date", None)]
    assert (
        values(exc_info.value.violations, "id", "violation", "value_length") == expected
    )
    assert values(warehouse.read(SILVER), "source_member_id") == ["m1"]


def test_reprocessing_loads_quarantined_rows_that_pass_updated_rules(warehouse):
    pre_epoch_kwargs = {"feed": API_FEED, "date_of_birth": "-86400"}
    append_rows(
        warehouse,
        BRONZE,
        make_raw_row(1, "m1", **pre_epoch_kwargs),
        make_raw_row(2, None, **pre_epoch_kwargs),
    )
    load_silver(warehouse, day(1))

    updated_feeds = [feed.accepting_negative_epochs() for feed in FEEDS]
    assert values(
        reprocess_quarantine(warehouse, day(2), updated_feeds).added, "date_of_birth"
    ) == [date(1969, 12, 31)]
    assert values(warehouse.read(QUARANTINE), "id", "reason") == [(2, "missing_id")]
    assert reprocess_quarantine(warehouse, day(3), updated_feeds).rows_added == 0


def test_each_payload_is_parsed_once(warehouse):
    append_rows(warehouse, BRONZE, make_raw_row(1, "m"))
    parse_count = get_query_plan(get_valid_rows(warehouse.read(BRONZE))).count(
        "ArrayType(StructType(StructField(member_id,"
    )
    assert parse_count == 1


def test_watermarks_are_tracked_per_source(warehouse):
    append_rows(warehouse, SILVER, staged(1, staged_at=day(5)))
    bronze_rows = [
        make_raw_row(1, "old", at=day(5)),
        make_raw_row(2, "new", at=day(6)),
        make_raw_row(3, None, at=day(7)),
        make_raw_row(4, "api", API_FEED, day(2)),
    ]
    append_rows(warehouse, BRONZE, *bronze_rows)

    result = load_since_watermarks(warehouse, day(20))
    assert values(result.added, "source_member_id") == ["api", "new"]
    assert values(result.watermarks, *WATERMARKS.columns) == [
        ("source_a", day(5), day(7)),
        ("source_c", None, day(2)),
    ]

    append_rows(warehouse, BRONZE, make_raw_row(5, "newer", at=day(8)))
    assert values(
        load_since_watermarks(warehouse, day(21)).added, "source_member_id"
    ) == ["newer"]


def test_failure_before_saving_watermarks_does_not_lose_or_duplicate_rows(
    warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    append_rows(warehouse, BRONZE, make_raw_row(1, "m"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "replace", raise_interrupt)
        load_since_watermarks(warehouse, day(2))
    load_since_watermarks(warehouse, day(3))
    assert values(warehouse.read(SILVER), "source_member_id") == ["m"]
