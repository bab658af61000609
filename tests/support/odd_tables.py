"""Generate small tables of edge-case data. All people, numbers and malformed strings are synthetic.

Values are sampled from short lists, so ties, duplicates and near matches are common. Sampling is
skewed: the first entry of each list appears in more than a third of the rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onefold.model.feeds import EXPORT_TABLES, FEEDS, Feed
from onefold.model.schema import Table
from onefold.model.tables import (
    BRONZE,
    CHANGES,
    DELIVERIES,
    GOLD,
    LINEAGE,
    QUALITY_LOG,
    REVIEWS,
    SILVER,
)

BLANKS = [None, "", " "]
SOURCES = [
    "source_a",
    "source_b",
    "source_c",
    "source_b",
    "source_c",
    "source_d",
    "SOURCE_A",
    "",
]
MEMBER_IDS = ["hot", *map(str, range(70)), "007", "", " 1", "NULL", "é", "i" * 51]
FIRST_NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "A.",
    "Bo",
    "jo-an",
    "Zoë",
    "Zoe\u0308",
    "Юлия",
    "𠮷",
    "𠮷.",
    "\tAna",
]
LAST_NAMES = [
    "Berg",
    " BERG",
    "Burg",
    "Breg",
    "Bergen",
    "o'NEIL-smith",
    "van dyke",
    "李",
    "O",
    "Unknown",
    "n" * 101,
]
SPECIAL_CHARACTER_NAMES = [
    'Lee, "Jr"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "{brace}",
    "n" * 190,
]
BIRTH_DATES = [
    date(1980, 2, 3),
    date(1980, 3, 2),
    date(1900, 1, 1),
    date(1899, 12, 31),
    date(2025, 1, 1),
    date(2999, 1, 1),
]
BIRTH_DATE_STRINGS = [
    "1980-02-03",
    "1980-02-03",
    "1900-01-01",
    "02/03/1980",
    "19800203",
    "318384000",
    "-86400",
    "-1",
    "0",
]
INVALID_BIRTH_DATE_STRINGS = [
    "1980-02-30",
    "13/01/1980",
    "0000-01-01",
    "2/3/1980",
    "1980-02-03\n",
    "9" * 30,
    "-" + "9" * 12,
]
SSNS = ["1234", "1234", "1243", "0000", "12", " 1234 ", "12345", "1234\n", None]
ZIP_CODES = ["02134", "2134", "02134-1000", "94152", "٠٢١٣٤", " 0213"]
PLANS = [
    "PPO_GOLD",
    "MEDICARE_A",
    "GOLD",
    "gold",
    "Gold PPO",
    "PPO Gold",
    "silver\nhmo",
    "Medicare B",
    "p" * 21,
]
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 3, 16, 23, 59, 59, 999999),
    datetime(2024, 3, 17),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 12),
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[1]",
    '"text"',
    '{"id": "1"',
    '{"id": "1"} more',
    "{'id': '1'}",
]


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, options: list):
        return (
            options[0] if self.random.random() < 0.35 else self.random.choice(options)
        )

    def ids(self, count: int) -> list[int]:
        """Return unique, non-contiguous IDs in random order, some exceeding 32 bits."""
        return [
            number << 24 if number % 2 else number
            for number in self.random.sample(range(1, 3 * count), count)
        ]

    def identifier(self) -> dict:
        if self.random.random() < 0.2:
            return {"source_system": SOURCES[0], "source_member_id": MEMBER_IDS[0]}
        return {
            "source_system": self.pick(SOURCES),
            "source_member_id": self.pick(MEMBER_IDS),
        }

    def member(self) -> dict:
        return {
            "first_name": self.pick(FIRST_NAMES + BLANKS),
            "last_name": self.pick(LAST_NAMES + BLANKS),
            "date_of_birth": self.pick([*BIRTH_DATES, None]),
            "ssn_last4": self.pick(SSNS + BLANKS),
            "zip_code": self.pick(ZIP_CODES + BLANKS),
            "plan_code": self.pick(PLANS + BLANKS),
        }

    def keyed_member(self, *edge_case_keys) -> dict:
        member = self.member()
        match_key = f"{member['last_name']}|{member['date_of_birth']}|{member['ssn_last4'] or 'unknown'}".lower()
        return {
            **member,
            "match_key": self.pick(
                ["unknown|1900-01-01|0000", *[match_key] * 12, *edge_case_keys]
            ),
        }

    def record(self, feed: Feed) -> dict:
        values = {
            **self.member(),
            "source_member_id": self.pick([*MEMBER_IDS, *[None] * 4]),
            "last_name": self.pick(LAST_NAMES + SPECIAL_CHARACTER_NAMES + BLANKS),
            "date_of_birth": self.pick(
                BIRTH_DATE_STRINGS * 3 + INVALID_BIRTH_DATE_STRINGS + BLANKS
            ),
        }
        return {field: values[column] for column, field in feed.fields.items()}

    def drifted_json(self, feed: Feed) -> str:
        fields = list(self.record(feed).items())
        name = self.random.choice(fields)[0]
        extra_fields = self.pick(
            [
                [],
                [],
                [(name, 4321)],
                [(name.upper(), "other")],
                [("nested", {name: "inner"})],
            ]
        )
        output_fields = fields[: self.pick([7, 7, 7, 7, 6, 0])] + extra_fields
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {json.dumps(value)}"
                for key, value in output_fields
            )
            + "}"
        )

    def csv_body(self, feed: Feed) -> str:
        header = self.random.sample(
            [*feed.fields.values(), "note"], self.pick([8, 8, 6])
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.random.randrange(8)):
            record = self.record(feed)
            cells = [record.get(name) for name in header]
            writer.writerow(
                self.pick([cells, cells, cells[:3], [*cells, "", "a,b"], []])
            )
        return buffer.getvalue()

    def json_body(self, feed: Feed) -> str:
        non_objects = ["7", "null", '[{"id": "1"}]', '"],["']
        elements = [
            self.pick([self.drifted_json(feed)] * 4 + non_objects)
            for _ in range(self.random.randrange(8))
        ]
        array = "[\n " + ",\n ".join(elements) + "]\n"
        return self.pick([array, array, array, array[:-3], array + "[]", "{}"])

    def tables(self) -> dict[Table, list[dict]]:
        silver_ids = self.ids(300)
        golden_ids = self.ids(90)
        changes = [self.change(change_id) for change_id in self.ids(240)]
        gold_rows = [self.golden(self.pick(golden_ids[:80])) for _ in range(120)]
        return {
            **{
                EXPORT_TABLES[feed.source]: [
                    self.exported(feed, seq) for seq in self.ids(120)
                ]
                for feed in FEEDS
            },
            DELIVERIES: [self.delivery(file_id) for file_id in self.ids(80)],
            BRONZE: [self.landed(row_id) for row_id in self.ids(400)],
            SILVER: [
                {
                    "id": row_id,
                    **self.identifier(),
                    **self.keyed_member(None, ""),
                    "staged_at": self.pick(TIMESTAMPS[:4]),
                }
                for row_id in silver_ids
            ],
            GOLD: gold_rows + gold_rows[:15],
            LINEAGE: [
                {
                    "golden_id": self.pick(golden_ids),
                    **self.identifier(),
                    "linked_at": TIMESTAMPS[0],
                }
                for _ in range(200)
            ],
            QUALITY_LOG: [self.logged(row_id) for row_id in self.ids(200)],
            CHANGES: changes + changes[:30],
            REVIEWS: [
                self.review(review_id, [*silver_ids, -1, -2])
                for review_id in self.ids(400)
            ],
        }

    def exported(self, feed: Feed, seq: int) -> dict:
        return {
            "export_seq": seq,
            **{field.lower(): value for field, value in self.record(feed).items()},
        }

    def delivery(self, file_id: int) -> dict:
        feed = self.random.choice(FEEDS)
        body = (
            self.json_body(feed) if feed.file_format == "json" else self.csv_body(feed)
        )
        return {
            "file_id": file_id,
            "source_system": self.pick([feed.source] * 9 + ["source_d"]),
            "file_name": self.pick(["again", "other"]),
            "delivered_at": self.pick(TIMESTAMPS),
            "body": self.pick([body] * 9 + [None, ""]),
        }

    def landed(self, row_id: int) -> dict:
        feed = self.random.choice(FEEDS)
        return {
            "id": row_id,
            "source_system": self.pick([feed.source] * 20 + SOURCES),
            "source_row_number": self.pick([1, -1, *range(60)]),
            "raw_payload": self.pick(
                [self.drifted_json(feed)] * 40 + INVALID_JSON_OBJECTS
            ),
            "ingested_at": self.random.choice([*TIMESTAMPS, datetime(2024, 12, 31)]),
        }

    def golden(self, golden_id: int) -> dict:
        timestamps = {
            name: self.pick(TIMESTAMPS)
            for name in ("first_seen", "last_seen", "created_at")
        }
        return {
            "golden_id": golden_id,
            **self.keyed_member(""),
            "source_count": self.pick([1, 2, 0, -1]),
            **timestamps,
        }

    def logged(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "test_name": self.pick(
                ["gold_zip_format", "lineage_fk_valid", "Gold_zip_format", ""]
            ),
            "category": self.pick(["format", "referential"]),
            "schema_name": self.pick(["gold", "silver"]),
            "table_name": self.pick(["members_golden", "member_sources"]),
            "passed": self.pick([False, True, True]),
            "failed_row_count": self.pick([0, 3, 1 << 40]),
            "ran_at": self.pick(TIMESTAMPS),
        }

    def change(self, change_id: int) -> dict:
        default_member = {
            "first_name": "Ana",
            "last_name": "Berg",
            "date_of_birth": BIRTH_DATES[0],
        }
        return {
            "change_id": change_id,
            **self.identifier(),
            "change_type": self.pick(
                ["update", "insert", "insert", "delete", "delete", "UPDATE"]
            ),
            **self.pick([default_member, self.member(), self.member()]),
            "changed_at": self.pick(
                TIMESTAMPS + [datetime(2024, 3, 1 + i % 28, i % 24) for i in range(60)]
            ),
            "received_at": self.random.choice(TIMESTAMPS),
        }

    def review(self, review_id: int, ids: list[int]) -> dict:
        left_id, right_id = self.random.sample(
            [self.pick(ids), self.random.choice(ids[:100])], 2
        )
        decision = {
            "is_match": self.pick([False, True, True, None]),
            "reviewed_at": self.pick(TIMESTAMPS),
        }
        if self.random.random() < 0.3:
            decision["reviewed_at"] = datetime(2024, 12, 24)
        return {
            "review_id": review_id,
            "left_id": left_id,
            "right_id": right_id,
            **decision,
        }


def _write(output_dir: Path, tables: dict[Table, list[dict]]) -> str:
    for table, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return _write(output_dir, _EdgeCaseDataGenerator(seed).tables())


def write_empty_tables(output_dir: Path) -> str:
    return _write(
        output_dir, {table: [] for table in _EdgeCaseDataGenerator(0).tables()}
    )
