"""Test merging CDC events and correction files into silver."""

import json

import pytest

from onefold.model.tables import DELIVERIES, SILVER
from onefold.plans.deliveries import (
    DELIVERED_RECORDS,
    REJECTED_FILES,
    apply_corrections,
)
from onefold.plans.gold import load_gold
from tests.support.rows import (
    SAMPLE_MATCH_KEY,
    change,
    day,
    make_delivery_row,
    create_table_df,
    staged,
    append_rows,
    values,
)

HEADER = "member_id,first_name,last_name,date_of_birth\n"


def test_corrections_are_idempotent_and_invalid_files_are_rejected(spark, warehouse):
    append_rows(warehouse, SILVER, staged(1))
    # The last three files are intentionally invalid.
    deliveries_df = create_table_df(
        spark,
        DELIVERIES,
        make_delivery_row(
            1,
            "source_a",
            HEADER + "m1,first,berg,1985-06-15\nm1,last,berg,06/15/1985\nm1,,,",
            day(6),
        ),
        make_delivery_row(2, "source_a", HEADER + "m1,earlier,berg,1985-06-15"),
        make_delivery_row(3, "source_b", '[{"id": "m2"}'),
        make_delivery_row(4, "source_b", None),
        make_delivery_row(5, "source_x", "[]"),
    )
    assert values(
        apply_corrections(warehouse, deliveries_df, day(9)),
        "id",
        "first_name",
        "staged_at",
    ) == [(1, "Last", day(6))]
    assert apply_corrections(warehouse, deliveries_df, day(10)).isEmpty()
    assert warehouse.read(DELIVERED_RECORDS).count() == 4
    assert values(warehouse.read(REJECTED_FILES), "file_id", "reason", "body") == [
        (3, "not_a_json_array", '[{"id": "m2"}'),
        (4, "no_body", None),
        (5, "unknown_source", "[]"),
    ]


def test_correction_updates_only_the_provided_fields(spark, warehouse):
    append_rows(
        warehouse,
        SILVER,
        staged(1),
        staged(2),
        staged(3),
        staged(4, source_system="source_b"),
    )
    json_record = {
        "id": "m4",
        "firstName": "di",
        "lastName": "berg",
        "dob": "1985-06-15",
        "plan": None,
    }
    header_with_zip = HEADER.replace("\n", ",zip\n")
    deliveries = [
        make_delivery_row(
            1,
            "source_a",
            HEADER + "m1,anna,berg,1985-06-15\nm2,bo,berg,1985-06-15",
            day(6),
        ),
        make_delivery_row(
            2,
            "source_a",
            header_with_zip + "m2,b,berg,1985-06-15,99999\nm3,cy,berg,1985-06-15",
            day(5),
        ),
        make_delivery_row(3, "source_b", json.dumps([json_record])),
    ]
    apply_corrections(
        warehouse, create_table_df(spark, DELIVERIES, *deliveries), day(9)
    )
    assert values(
        warehouse.read(SILVER),
        "first_name",
        "ssn_last4",
        "zip_code",
        "plan_code",
        "match_key",
    ) == [
        ("Anna", "1234", "02134", "PPO_GOLD", SAMPLE_MATCH_KEY),
        ("Bo", "1234", "99999", "PPO_GOLD", SAMPLE_MATCH_KEY),
        ("Cy", "1234", "02134", "PPO_GOLD", SAMPLE_MATCH_KEY),
        ("Di", "1234", "02134", None, SAMPLE_MATCH_KEY),
    ]
