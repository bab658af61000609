"""Tests for selecting each member's surviving record and upserting it into the gold table."""

import pytest

from onefold.model.tables import GOLD, LINEAGE, MEMBER_COLUMNS, SILVER
from onefold.plans.gold import load_gold
from onefold.plans.survivorship import (
    apply_field_survivorship,
    select_survivors,
    rank_candidates,
)
from onefold.quality.constraints import LoadRefused
from onefold.queries import bronze, gold, silver
from onefold.queries.inputs import read
from tests.support.rows import (
    SAMPLE_MATCH_KEY,
    day,
    create_table_df,
    staged,
    append_rows,
    values,
)
from tests.support.spark import get_query_plan


def test_candidates_rank_by_source_priority_then_recency_then_member_id(spark):
    silver_df = create_table_df(
        spark,
        SILVER,
        staged(1, source_system="manual_entry", staged_at=day(8)),
        staged(2, source_system="source_d", staged_at=day(9)),
        staged(3, source_system="source_b", staged_at=day(7)),
        staged(4, source_system="source_c", staged_at=day(6)),
        staged(5, source_member_id="a"),
        staged(6, source_member_id="B"),
        staged(7, staged_at=day(2)),
    )
    assert values(rank_candidates(silver_df), "candidate_rank", "id") == list(
        enumerate(range(7, 0, -1), start=1)
    )


def test_record_survivorship_keeps_nulls_and_field_survivorship_fills_them(spark):
    silver_df = create_table_df(
        spark,
        SILVER,
        staged(1, source_system="source_b"),
        staged(2, source_system="source_c", zip_code=None),
    )
    assert values(select_survivors(silver_df), "zip_code", "source_count") == [
        (None, 2)
    ]
    assert values(
        apply_field_survivorship(silver_df), "zip_code", "zip_source", "filled_columns"
    ) == [("02134", "source_b", 1)]


def test_select_survivors_uses_one_shuffle(spark, sample_dir):
    assert (
        get_query_plan(select_survivors(read(spark, sample_dir, SILVER))).count(
            "Exchange"
        )
        == 1
    )


def test_upsert_preserves_id_and_updates_only_selected_columns(warehouse):
    columns = [
        "golden_id",
        "first_name",
        "zip_code",
        "source_count",
        "first_seen",
        "last_seen",
        "created_at",
    ]
    append_rows(
        warehouse,
        SILVER,
        staged(1, source_system="source_b", first_name="A.", zip_code="11111"),
    )
    load_gold(warehouse, day(1))
    (golden_id,) = values(warehouse.read(GOLD), "golden_id")

    append_rows(
        warehouse, SILVER, staged(2, staged_at=day(2)), staged(3, match_key="other")
    )
    result = load_gold(warehouse, day(2))
    assert values(result.rows, "match_key", "action") == [
        (SAMPLE_MATCH_KEY, "updated"),
        ("other", "inserted"),
    ]
    assert values(warehouse.read(GOLD), *columns)[0] == (
        golden_id,
        "Ana",
        "11111",
        2,
        day(1),
        day(2),
        day(1),
    )
    assert (result.gold_row_count, result.lineage_row_count) == (2, 3)
    assert values(warehouse.read(LINEAGE), "golden_id", "source_member_id")[:2] == [
        (golden_id, "m1"),
        (golden_id, "m2"),
    ]

    load_gold(warehouse, day(3), refreshed=MEMBER_COLUMNS)
    assert values(warehouse.read(GOLD), "golden_id", "zip_code")[0] == (
        golden_id,
        "02134",
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (bronze.bronze_reingest, "id"),
        (silver.silver_incremental_load, "id"),
        (gold.gold_upsert, "golden_id"),
        (gold.incremental_refresh, "golden_id"),
    ],
)
def test_inserted_rows_get_unique_ids_above_existing_ids(
    spark, odd_dir, as_if_large, query, column
):
    ids = values(query(spark, odd_dir), column, f"stored_{column}")
    new_ids = [row_id for row_id, stored_id in ids if stored_id is None]
    existing_ids = [row_id for row_id, stored_id in ids if stored_id == row_id]
    assert len(set(new_ids)) + len(existing_ids) == len(ids)
    assert min(new_ids) > max(existing_ids)


def test_strict_load_commits_only_when_all_rows_are_valid(warehouse):
    append_rows(warehouse, SILVER, staged(1))
    assert load_gold(warehouse, day(1), strict=True).lineage_row_count == 1

    invalid_row = staged(
        2,
        match_key="other",
        first_name=None,
        ssn_last4="12345",
        source_member_id="m" * 51,
    )
    append_rows(warehouse, SILVER, invalid_row, staged(3))
    with pytest.raises(LoadRefused) as exc_info:
        load_gold(warehouse, day(2), strict=True)
    assert values(
        exc_info.value.violations, "violation", "match_key", "stored_golden_id"
    ) == [
        ("first_name_null", "other", None),
        ("source_member_id_too_long", None, None),
        ("ssn_last4_too_long", "other", None),
    ]
    assert (
        values(warehouse.read(GOLD), "source_count") == [1]
        and warehouse.read(LINEAGE).count() == 1
    )
