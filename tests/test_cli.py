"""Test the CLI in-process, using the shared test SparkSession."""

import pytest
from onefold.cli import main, get_named_queries
from onefold.model.feeds import API_FEED, LEGACY_FEED, PARTNER_FEED
from onefold.model.tables import BRONZE, CHANGES, REVIEWS, SILVER
from tests.support.rows import (
    change,
    day,
    create_table_df,
    make_raw_row,
    record,
    staged,
    append_rows,
    values,
    write_feeds,
)


@pytest.fixture
def run(warehouse, tmp_path):
    return lambda command, *args: main([command, str(tmp_path / "warehouse"), *args])


@pytest.fixture
def as_parquet(spark, tmp_path):
    def write_table(table, *rows) -> str:
        create_table_df(spark, table, *rows).write.parquet(str(tmp_path / table.name))
        return str(tmp_path / table.name)

    return write_table


def test_list_prints_every_named_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )


def test_refresh_check_and_query(spark, run, tmp_path, capsys):
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        source_a=[record(LEGACY_FEED, "a")],
        source_b=[record(PARTNER_FEED, "b")],
    )
    assert run("refresh", feeds_dir) == 0
    assert capsys.readouterr().out.split()[-4:] == ["records", "per", "person", "2.00"]

    assert run("check", "--run-at", "1980-01-01") == 1
    assert "date_of_birth_reasonable found 2" in capsys.readouterr().err

    assert run("query", "dq_release_gate", "--output", str(tmp_path / "gate")) == 0
    assert values(
        spark.read.parquet(str(tmp_path / "gate")).filter("NOT can_publish"),
        "table_name",
    ) == [SILVER.name]
    assert run("check", "--constraints") == 0


def test_negative_epochs_flag_loads_quarantined_rows_and_purge_deletes_them(
    warehouse, run, as_parquet
):
    append_rows(
        warehouse, BRONZE, make_raw_row(1, "c1", API_FEED, date_of_birth="-86400")
    )
    assert run("silver") == 0 and warehouse.read(SILVER).isEmpty()
    assert run("silver", "--from-quarantine", "--negative-epochs") == 0
    assert values(warehouse.read(SILVER), "match_key") == ["berg|1969-12-31|1234"]
    assert (
        run(
            "purge",
            as_parquet(
                CHANGES,
                change(1, "c1", "delete", day(2), source_system=API_FEED.source),
            ),
        )
        == 0
    )
    assert warehouse.read(SILVER).isEmpty()


def test_sql_results_are_unchanged_after_compaction(warehouse, run, capsys):
    for row_id in (20, 22):
        append_rows(warehouse, SILVER, staged(row_id))
    assert run("compact", SILVER.name) == 0
    assert len(warehouse.read(SILVER).inputFiles()) == 1
    assert (
        run(
            "sql",
            "SELECT sum(id) FROM members_staged ANTI JOIN members_golden USING (match_key)",
        )
        == 0
    )
    assert "|42 " in capsys.readouterr().out


def test_stream_stops_after_processing_available_data(warehouse, run, as_parquet):
    assert run("stream", "silver", as_parquet(BRONZE, make_raw_row(1, "m1"))) == 0
    assert values(warehouse.read(SILVER), "source_member_id") == ["m1"]


def test_train_and_resolve(warehouse, run, as_parquet, tmp_path, capsys):
    placeholder_rows = [
        staged(row_id, last_name="Unknown", ssn_last4="0000") for row_id in (3, 4)
    ]
    append_rows(warehouse, SILVER, staged(1), staged(2), *placeholder_rows)
    review = {
        "review_id": 1,
        "left_id": 1,
        "right_id": 2,
        "is_match": True,
        "reviewed_at": day(1),
    }
    assert run("review", reviews_path := as_parquet(REVIEWS, review)) == 0
    assert run("train", reviews_path, str(tmp_path / "model")) == 0
    assert run("resolve", str(tmp_path / "model")) == 0
    assert "Found 3 people; 2 cases" in capsys.readouterr().out
