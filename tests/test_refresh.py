"""End-to-end tests from export files to golden records, including idempotency and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest

from onefold.catalog import TABLES
from onefold.model.feeds import API_FEED, FEEDS, LEGACY_FEED, PARTNER_FEED
from onefold.model.tables import (
    BRONZE,
    DELIVERIES,
    GOLD,
    IDENTIFIER,
    LAYERS,
    LINEAGE,
    QUALITY_LOG,
    SILVER,
)
from onefold.plans import gold
from onefold.plans.bronze import IngestResult, ingest_feed, ingest_feeds
from onefold.plans.deliveries import apply_corrections
from onefold.plans.refresh import full_refresh, incremental_refresh, reset_layers
from onefold.plans.silver import QUARANTINE
from onefold.plans.succession import PREVIOUS_GOLD, SUCCESSION
from onefold.quality.constraints import enforce_constraints
from onefold.quality.member_checks import member_checks
from onefold.quality.suite import run_checks
from onefold.reports.layers import load_summary, reconciliation
from onefold.reports.lookups import (
    build_audit_trail,
    get_golden_record,
    get_staged_record,
)
from tests.support.comparison import to_multiset
from tests.support.rows import (
    SAMPLE_MATCH_KEY,
    day,
    make_delivery_row,
    create_table_df,
    record,
    append_rows,
    values,
    write_feeds,
)
from tests.support.spark import before_each_write, get_query_plan

RECORDS = {
    "source_a": [
        record(LEGACY_FEED, "a1", first_name=" ana", date_of_birth="06/15/1985"),
        record(LEGACY_FEED, "a2", ssn_last4=""),
        record(LEGACY_FEED, "a1", first_name="Repeat"),
    ],
    "source_b": [
        record(
            PARTNER_FEED, "b1", first_name="A.", last_name="BERG", plan_code="SILVER"
        ),
        record(
            PARTNER_FEED, "b2", first_name="Bo", last_name="Chen", zip_code="94152-1000"
        ),
    ],
    "source_c": [
        record(API_FEED, "c1", first_name="ANNIE", date_of_birth="487641600"),
        record(
            API_FEED,
            "c2",
            first_name="BORIS",
            last_name="Chen",
            zip_code="501",
            plan_code="Medicare Part A",
        ),
        record(API_FEED, "c3", date_of_birth="-86400"),
    ],
}
EXPECTED_GOLD_ROWS = [
    (SAMPLE_MATCH_KEY, "Ana", "02134", "PPO_GOLD", 3),
    ("berg|1985-06-15|unknown", "Ana", "02134", "PPO_GOLD", 1),
    ("chen|1985-06-15|1234", "Boris", "00501", "MEDICARE_A", 2),
]


@pytest.fixture
def feeds(tmp_path):
    return write_feeds(tmp_path / "feeds", **RECORDS)


def read_gold_rows(warehouse) -> list:
    return values(
        warehouse.read(GOLD),
        "match_key",
        "first_name",
        "zip_code",
        "plan_code",
        "source_count",
    )


def test_full_refresh_merges_feeds_into_one_valid_record_per_person(warehouse, feeds):
    report = full_refresh(warehouse, feeds, day(1))
    snapshot = warehouse.snapshot()

    assert read_gold_rows(warehouse) == EXPECTED_GOLD_ROWS
    assert report.landings == {
        "source_a": IngestResult(3, 3),
        "source_b": IngestResult(2, 2),
        "source_c": IngestResult(3, 3),
    }
    assert (
        report.bronze_rows,
        report.silver_rows,
        report.gold_rows,
        report.lineage_rows,
    ) == (8, 6, 3, 6)
    assert tuple(load_summary(snapshot).first()) == (3, 2, 3, 8, 6, 3, 6, 0, 2.67)
    assert values(snapshot.read(QUARANTINE), "source_row_number", "reason") == [
        (3, "negative_epoch")
    ]
    for table, timestamp_column in zip(
        LAYERS, ["ingested_at", "staged_at", "created_at", "linked_at"]
    ):
        assert set(values(snapshot.read(table), timestamp_column)) == {day(1)}
    assert values(reconciliation(snapshot), "keys_match", "links_match") == [
        (True, True)
    ]
    enforce_constraints(snapshot, *LAYERS)


def test_audit_trail_traces_golden_record_to_bronze(warehouse, feeds):
    full_refresh(warehouse, feeds, day(1))
    snapshot = warehouse.snapshot()
    staged_df = get_staged_record(snapshot, "source_b", "b1")
    golden_df = get_golden_record(snapshot, SAMPLE_MATCH_KEY)

    assert values(staged_df, "match_key", "bronze_id") == [(SAMPLE_MATCH_KEY, 4)]
    audit_trail = values(
        build_audit_trail(snapshot, golden_df), "source_member_id", "bronze_ids"
    )
    assert audit_trail == [("a1", [1, 3]), ("b1", [4]), ("c1", [6])]
    assert "EqualTo(source_member_id,b1)" in get_query_plan(staged_df, "formatted")
    assert f"EqualTo(match_key,{SAMPLE_MATCH_KEY})" in get_query_plan(
        golden_df, "formatted"
    )


def test_full_refresh_resets_layers_but_preserves_quality_log(
    warehouse, feeds, tmp_path
):
    full_refresh(warehouse, feeds, day(1))
    run_checks(warehouse, member_checks(day(1).date()), day(1))

    full_refresh(
        warehouse,
        write_feeds(tmp_path / "later", source_b=[record(PARTNER_FEED, "new")]),
        day(2),
    )
    assert values(warehouse.read(BRONZE), "id") == [1]
    assert values(warehouse.read(LINEAGE), *IDENTIFIER) == [("source_b", "new")]
    assert warehouse.read(QUARANTINE).isEmpty()
    assert warehouse.read(QUALITY_LOG).count() == 27


def test_empty_feeds_produce_empty_layers(warehouse, tmp_path):
    report = full_refresh(warehouse, write_feeds(tmp_path / "feeds"), day(1))
    assert (report.bronze_rows, report.gold_rows, report.reduction_ratio) == (
        0,
        0,
        None,
    )


def test_ingest_skips_existing_row_numbers_even_if_content_changed(
    warehouse, feeds, tmp_path
):
    ingest_feeds(warehouse, feeds, day(1))
    before = to_multiset(warehouse.read(BRONZE))
    updated_feeds = write_feeds(
        tmp_path / "later", source_a=[record(LEGACY_FEED, "edited")] * 4
    )

    assert ingest_feed(
        warehouse, LEGACY_FEED, f"{feeds}/{LEGACY_FEED.file_name}", day(2)
    ) == IngestResult(3, 0)
    assert ingest_feed(
        warehouse, LEGACY_FEED, f"{updated_feeds}/{LEGACY_FEED.file_name}", day(2)
    ) == IngestResult(4, 1)
    ((row_id, _, row_number, _, _),) = to_multiset(warehouse.read(BRONZE)) - before
    assert row_number == 4 and row_id > 8


def test_refresh_resumed_after_two_failures_matches_uninterrupted_run(
    warehouse, feeds, monkeypatch
):
    # Truncate the partner file to force an ingestion failure.
    Path(feeds, PARTNER_FEED.file_name).write_text('[{"id": "b1"}, ')
    with pytest.raises(Exception, match="Not one complete JSON array"):
        full_refresh(warehouse, feeds, day(1))
    assert set(values(warehouse.read(BRONZE), "source_system")) == {"source_a"}

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_feeds(Path(feeds), **RECORDS)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(gold, "relink", raise_interrupt)
        full_refresh(warehouse, feeds, day(2), reset=False)
    assert [warehouse.read(table).count() for table in LAYERS] == [8, 6, 0, 0]

    report = full_refresh(warehouse, feeds, day(3), reset=False)
    assert read_gold_rows(warehouse) == EXPECTED_GOLD_ROWS
    assert (report.bronze_rows, report.quarantined_rows, report.lineage_rows) == (
        8,
        1,
        6,
    )
    assert set(values(warehouse.read(SILVER), "staged_at")) == {day(2)}


def test_incremental_refresh_without_new_data_is_a_noop(warehouse, feeds):
    full_refresh(warehouse, feeds, day(1))
    before = [to_multiset(warehouse.read(table)) for table in (*LAYERS, QUARANTINE)]
    incremental_refresh(warehouse, day(1))
    assert [
        to_multiset(warehouse.read(table)) for table in (*LAYERS, QUARANTINE)
    ] == before


def test_new_source_requires_only_a_feed_definition(warehouse, feeds):
    uppercase_fields = {
        column: name.upper() for column, name in LEGACY_FEED.fields.items()
    }
    clinic_feed = replace(
        LEGACY_FEED, source="clinic", file_format="jsonl", fields=uppercase_fields
    )
    line = '{"MEMBER_ID": 7, "FIRST_NAME": "An", "LAST_NAME": "berg", "DATE_OF_BIRTH": "1985-06-15", "SSN_LAST4": 1234}'
    Path(feeds, clinic_feed.file_name).write_text(line)

    full_refresh(warehouse, feeds, day(1), [*FEEDS, clinic_feed])
    assert read_gold_rows(warehouse)[0] == (
        SAMPLE_MATCH_KEY,
        "Ana",
        "02134",
        "PPO_GOLD",
        4,
    )


def test_ingest_writes_each_payload_once_and_rerun_writes_none(warehouse, feeds):
    for expected_writes in (len(FEEDS), 0):
        written_dfs = []
        with before_each_write(written_dfs.append):
            ingest_feeds(warehouse, feeds, day(1))
        string_columns = [
            {name for name, dtype in df.dtypes if "string" in dtype} - {"file"}
            for df in written_dfs
        ]
        assert [columns for columns in string_columns if columns] == [
            {"source_system", "raw_payload"}
        ] * expected_writes


def test_reset_clears_tables_with_stale_ids_and_allows_reapplying_corrections(
    spark, warehouse
):
    id_columns = {
        "golden_id",
        "cluster_id",
        "staged_id",
        "left_id",
        "bronze_id",
        "new_golden_id",
    }
    tables_with_ids = [
        table for table in TABLES.values() if id_columns & set(table.columns)
    ]
    with warehouse.transaction() as txn:
        for table in tables_with_ids:
            txn.append(
                table, create_table_df(spark, table, dict.fromkeys(id_columns, 1))
            )
    deliveries_df = create_table_df(
        spark,
        DELIVERIES,
        make_delivery_row(
            1,
            "source_a",
            "member_id,first_name,last_name,date_of_birth\nm,a,b,1985-06-15",
        ),
    )
    apply_corrections(warehouse, deliveries_df, day(9))

    reset_layers(warehouse)
    assert len(tables_with_ids) > 10 and all(
        warehouse.read(table).isEmpty() for table in tables_with_ids
    )
    assert values(
        apply_corrections(warehouse, deliveries_df, day(10)), "source_member_id"
    ) == ["m"]


def test_succession_maps_old_ids_to_new_ids_after_failed_refresh_is_retried(
    warehouse, feeds
):
    old_keys = {
        11: "gone",
        12: "gone too",
        13: "was two",
        14: "chen|1985-06-15|1234",
        15: "nobody",
    }
    links = [
        (11, "source_a", "a1"),
        (11, "source_a", "a1"),
        (13, "source_a", "a2"),
        (99, "source_b", "b2"),
    ]
    links += [
        (13, "source_b", "b1"),
        (13, "source_c", "c1"),
        (12, "source_a", "unknown"),
    ]
    append_rows(
        warehouse,
        GOLD,
        *(
            {"golden_id": golden_id, "match_key": key}
            for golden_id, key in old_keys.items()
        ),
    )
    append_rows(warehouse, LINEAGE, *(dict(zip(LINEAGE.key, link)) for link in links))

    # Truncate the partner file to force an ingestion failure.
    Path(feeds, PARTNER_FEED.file_name).write_text("[")
    with pytest.raises(Exception, match="Not one complete JSON array"):
        full_refresh(warehouse, feeds, day(1), succession=True)
    full_refresh(
        warehouse, write_feeds(Path(feeds), **RECORDS), day(2), succession=True
    )

    succession_df = warehouse.read(SUCCESSION)
    assert values(
        succession_df,
        "old_golden_id",
        "new_match_key",
        "status",
        "shared_identifiers",
        "is_primary",
    ) == [
        (11, SAMPLE_MATCH_KEY, "merged", 1, True),
        (12, None, "retired", 0, False),
        (13, SAMPLE_MATCH_KEY, "split", 2, True),
        (13, "berg|1985-06-15|unknown", "split", 1, False),
        (14, "chen|1985-06-15|1234", "kept", 0, True),
        (15, None, "retired", 0, False),
    ]
    successors = values(
        succession_df.dropna().select("new_golden_id", "new_match_key").distinct(),
        "new_golden_id",
        "new_match_key",
    )
    assert successors == values(warehouse.read(GOLD), "golden_id", "match_key")
    assert warehouse.read(PREVIOUS_GOLD).isEmpty()
