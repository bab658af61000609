"""Fuzz tests comparing the CSV, JSON and name expressions with Python reference results, including on malformed input."""

import csv
import io
import json
import random
import unicodedata
from itertools import groupby

from pyspark.sql import functions as F

from onefold.functions import csv_text, json_text
from onefold.functions.text import clean_name
from onefold.session import create_local_dataframe

CHARACTERS = 'ab1 ,:"\\{}[]\n\té𠮷.-e'
NUMBERS = ["0", "-0", "12", "1.50", "-2.0e+3", "1E5", "0.10", "12345678901234567890123"]


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def evaluate_on_texts(spark, texts: list[str], *functions) -> list:
    input_df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(4)
    return input_df.select(
        "text", *(function(F.col("text")) for function in functions)
    ).collect()


def random_json(
    rng: random.Random, json_type: str | None = None, depth: int = 0
) -> str:
    json_type = json_type or rng.choice(
        ["string", "string", "number", "word", "object", "array"][
            : 4 if depth > 2 else 6
        ]
    )
    space = rng.choice(["", "", " ", "\r\n\t"])
    if json_type == "string":
        text = "".join(rng.choices(CHARACTERS, k=rng.randrange(7)))
        return json.dumps(text, ensure_ascii=rng.random() < 0.5)
    if json_type in ("number", "word"):
        return rng.choice(
            NUMBERS if json_type == "number" else ["true", "false", "null"]
        )
    children = [random_json(rng, depth=depth + 1) for _ in range(rng.randrange(5))]
    if json_type == "array":
        return f"{space}[{space}" + f"{space},".join(children) + f"]{space}"
    return (
        space
        + "{"
        + ",".join(
            f'"{rng.choice("aabA")}"{space}:{space}{value}' for value in children
        )
        + space
        + "}"
    )


def maybe_corrupt(rng: random.Random, text: str) -> str:
    index = rng.randrange(len(text))
    inserted = text[:index] + rng.choice(CHARACTERS) + text[index:]
    return rng.choice(
        [
            text,
            text,
            text,
            text[:index],
            text[:index] + text[index + 1 :],
            inserted,
            text + text[index:],
        ]
    )


def parsed(text: str):
    try:
        return json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return None


def generate_json_texts(json_type: str) -> list[str]:
    """Generate valid and corrupted JSON strings, excluding split surrogate pairs, which UTF-8 cannot encode."""
    rng = random.Random(0)
    texts = [maybe_corrupt(rng, random_json(rng, json_type)) for _ in range(6000)]
    return [text for text in texts if "\\ud" not in repr(parsed(text))]


def test_json_object_parsing_matches_stdlib(spark):
    def extract_fields(text):
        return json_text.extract_object_fields(text, ["a", "b"])

    for text, fields, keys in evaluate_on_texts(
        spark, generate_json_texts("object"), extract_fields, json_text.object_keys
    ):
        expected = parsed(text)
        if not isinstance(expected, dict):
            assert fields is None and keys is None, text
            continue
        assert keys == sorted(expected), text
        for name, value in fields.asDict().items():
            expected_value = expected.get(name)
            if isinstance(expected_value, str | None):
                assert value == expected_value, text
            else:
                assert json.loads(value) == json.loads(text)[name], text


def test_json_array_parsing_matches_stdlib(spark):
    for text, elements in evaluate_on_texts(
        spark, generate_json_texts("array"), json_text.array_elements
    ):
        expected = parsed(text)
        assert (elements and [*map(parsed, elements)]) == (
            expected if isinstance(expected, list) else None
        ), text


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng, rows_by_content = random.Random(0), {}
    for _ in range(3000):
        rows = [
            [
                "".join(rng.choices('a ,"\r\n\\', k=rng.randrange(4)))
                for _ in range(rng.randrange(4))
            ]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows(rows)
        rows_by_content[buffer.getvalue()] = [row for row in rows if row]

    def parse_csv(content):
        return F.transform(csv_text.split_records(content), csv_text.split_fields)

    assert (
        dict(evaluate_on_texts(spark, list(rows_by_content), parse_csv))
        == rows_by_content
    )


def test_clean_name_capitalises_each_alphanumeric_run(spark):
    def is_word_character(character: str) -> bool:
        return character.isalpha() or unicodedata.category(character) == "Nd"

    def clean_name_in_python(name: str) -> str:
        runs = [
            (is_word, "".join(run)) for is_word, run in groupby(name, is_word_character)
        ]
        return "".join(
            run[0].upper() + run[1:].lower() if is_word else run
            for is_word, run in runs
        ).strip(" ")

    rng = random.Random(0)
    names = [
        "".join(rng.choices("aBéÉюЮ𐐨李7²\u0301 '-\t\n", k=rng.randrange(8)))
        for _ in range(3000)
    ]
    assert all(
        cleaned == clean_name_in_python(name)
        for name, cleaned in evaluate_on_texts(spark, names, clean_name)
    )
