"""Exact round-trip tests for export files, read whole or in splits. Values and malformed files are synthetic."""

import csv
import io
import json
import random

import pytest

from onefold.session import settings
from onefold.sources.exports import MAX_FILE_BYTES_SETTING, read_export
from tests.support.rows import values
from tests.support.spark import LARGE_SCALE_CONF

HEADER = ["id", "Name", "zip code"]
ONE_LINE_VALUES = [
    "",
    " a ",
    "007",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "NULL",
    "Æ𠮷",
    "#",
    "{",
    "],[{",
    "\t",
]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "a\n\nb"]

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture(params=["whole_files", "split_files"])
def either_way(request, spark):
    split_conf = {MAX_FILE_BYTES_SETTING: "0", **SMALL_SPLITS_CONF, **LARGE_SCALE_CONF}
    with settings(spark, split_conf if request.param == "split_files" else {}):
        yield


def generate_records(choices: list, count: int = 300) -> list[dict]:
    rng = random.Random(0)
    return [{name: rng.choice(choices) for name in HEADER} for _ in range(count)]


def write_csv(path, rows: list[dict], **dialect) -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, HEADER, **dialect)
        writer.writeheader()
        writer.writerows(rows)


def read_payloads(spark, path, file_format: str, **options) -> list:
    export = read_export(spark, str(path), file_format, **options)
    rows = values(export.rows, "source_row_number", "raw_payload")
    assert [row_number for row_number, _ in rows] == list(range(1, export.count + 1))
    return [json.loads(payload) for _, payload in rows]


@pytest.mark.parametrize(
    "dialect",
    [{"lineterminator": "\r\n"}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}],
)
def test_csv_values_round_trip(spark, tmp_path, either_way, dialect):
    rows = generate_records(ONE_LINE_VALUES + LINE_BREAKS)
    write_csv(tmp_path / "export.csv", rows, **dialect)
    assert read_payloads(spark, tmp_path / "export.csv", "csv") == rows


def test_json_elements_round_trip(spark, tmp_path, either_way):
    elements = [
        1,
        "x{",
        *generate_records([*ONE_LINE_VALUES, *LINE_BREAKS, None]),
        {"a": [{"b": {}}, {}]},
        [{}],
        None,
        {},
        2,
    ]
    (tmp_path / "export.json").write_text(
        json.dumps(elements, indent=1, ensure_ascii=False), encoding="utf-8"
    )
    assert read_payloads(spark, tmp_path / "export.json", "json") == elements


def test_part_files_are_read_in_numeric_order(spark, tmp_path, either_way):
    rows = [dict.fromkeys(HEADER, str(number)) for number in range(33)]
    for part in range(12):
        write_csv(tmp_path / f"part-{part}.csv", rows[3 * part : 3 * part + 3])
    assert read_payloads(spark, tmp_path, "csv") == rows


def test_ragged_records_preserve_all_fields(spark, tmp_path, either_way):
    (tmp_path / "export.csv").write_bytes(
        '\ufeffa,b\r\n1\r\n\r\n,\r\n1,2,"3\r\n4",\r\n5,6'.encode()
    )
    long_record = {"a": "1", "b": "2", "_surplus": ["3\r\n4", ""]}
    expected = [
        {"a": "1", "b": None},
        {"a": "", "b": ""},
        long_record,
        {"a": "5", "b": "6"},
    ]
    assert read_payloads(spark, tmp_path, "csv") == expected


def test_line_based_files_preserve_order_across_splits(spark, tmp_path):
    rows = generate_records(ONE_LINE_VALUES)
    write_csv(tmp_path / "export.csv", rows)
    (tmp_path / "export.jsonl").write_text("\n\n".join(map(json.dumps, rows)))
    with settings(spark, SMALL_SPLITS_CONF):
        assert (
            read_payloads(
                spark, tmp_path / "export.csv", "csv", quoted_line_breaks=False
            )
            == rows
        )
        assert read_payloads(spark, tmp_path / "export.jsonl", "jsonl") == rows


@pytest.mark.parametrize(
    ("file_format", "body"),
    [("csv", ""), ("csv", "a,b\r\n"), ("json", "[ ]"), ("jsonl", "\n")],
)
def test_empty_export_returns_no_records(
    spark, tmp_path, either_way, file_format, body
):
    (tmp_path / "export").write_text(body, newline="")
    assert read_payloads(spark, tmp_path / "export", file_format) == []


@pytest.mark.parametrize(
    "body",
    [
        '[{"a": 1}, {"a": 2}',
        '[{"a": 1} {"a": 2}]',
        '{"a": 1}',
        '[{"a": 1}] [{}]',
        "[1]{",
    ],
)
def test_malformed_json_array_raises(spark, tmp_path, either_way, body):
    (tmp_path / "broken.json").write_text(body)
    with pytest.raises(Exception, match="Not one complete JSON array.*broken.json"):
        read_payloads(spark, tmp_path, "json")


def test_irregular_csv_parses_identically_whole_or_split(spark, tmp_path, either_way):
    parts = {
        'a,b\nO"Neil,1\nx,"2\n3"\n': [
            {"a": 'O"Neil', "b": "1"},
            {"a": "x", "b": "2\n3"},
        ],
        "a,b\n1,X\r\n2,Y\r\n": [{"a": "1", "b": "X"}, {"a": "2", "b": "Y"}],
        "b,a\n2,1\n": [{"a": "1", "b": "2"}],
        'a,b\n1,"open\n2,3': [{"a": "1", "b": "open"}, {"a": "2", "b": "3"}],
    }
    for part_number, body in enumerate(parts):
        (tmp_path / f"part-{part_number}.csv").write_text(body, newline="")
    assert read_payloads(spark, tmp_path, "csv") == [
        row for rows in parts.values() for row in rows
    ]


def test_random_csv_records_match_python_csv_reader(spark, tmp_path, either_way):
    rng = random.Random(1)
    body = (
        "first\n"
        + "".join(rng.choices(["a", "b", ",", '"', '"', "\n", "\r\n"], k=6000))
        + 'a"a\n'
    )
    (tmp_path / "export.csv").write_text(body, newline="")
    expected = [row for row in csv.reader(io.StringIO(body, newline="")) if row][1:]
    actual = [
        [payload["first"], *payload.get("_surplus", [])]
        for payload in read_payloads(spark, tmp_path, "csv")
    ]

    # Parsers differ in which quotes they keep when a value continues past its closing quote.
    def remove_quotes(rows: list[list[str]]) -> list[list[str]]:
        return [[value.replace('"', "") for value in row] for row in rows]

    assert remove_quotes(actual) == remove_quotes(expected)


def test_json_array_with_deep_nesting_preserves_raw_elements(
    spark, tmp_path, either_way
):
    elements = ['{"id": 1.50}', '"s"', "null", '{"a": [' * 100 + "1e3" + "]}" * 100]
    (tmp_path / "export.json").write_text(f"﻿[{', '.join(elements)}]", encoding="utf-8")
    export = read_export(spark, str(tmp_path), "json")
    assert values(export.rows, "source_row_number", "raw_payload") == list(
        enumerate(elements, start=1)
    )


def test_unsupported_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        read_export(spark, str(tmp_path), "xml")
