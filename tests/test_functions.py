"""Value-level tests for column expressions. The malformed dates and JSON strings are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from onefold.functions import csv_text, json_text, text
from onefold.functions.dates import timestamp_ntz_literal
from onefold.functions.logic import rounded_ratio
from onefold.model.feeds import API_FEED, LEGACY_FEED, PARTNER_FEED
from onefold.session import create_local_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that asserts a function of one string column maps each input to its expected value."""

    def assert_cases(column_fn, cases: dict, convert=lambda result: result):
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], "value string"
        )
        results = input_df.select("value", column_fn(F.col("value"))).collect()
        assert {
            value: None if result is None else convert(result)
            for value, result in results
        } == cases

    return assert_cases


def test_clean_name_capitalizes_after_non_alphanumeric_characters(check):
    cases = {
        "o'NEIL-smith": "O'Neil-Smith",
        "  van  DYKE ": "Van  Dyke",
        "McDonald": "Mcdonald",
        "3RD": "3rd",
        "ÉLODIE юлия": "Élodie Юлия",
        "rene\u0301e": "Rene\u0301E",
        "\tana\n": "\tAna\n",
        "李": "李",
        " ": "",
        None: None,
    }
    check(text.clean_name, cases)


def test_blank_to_null_treats_only_spaces_as_blank(check):
    check(
        text.blank_to_null, {" 12 ": "12", "  ": None, "": None, "\t": "\t", None: None}
    )


def test_zip_normalization_is_feed_specific(check):
    check(LEGACY_FEED.clean_zip, {"12345-6789": "12345", " 12345": " 1234", None: ""})
    check(PARTNER_FEED.clean_zip, {"12345-6789": "12345", "75": "75", None: None})
    check(
        API_FEED.clean_zip, {"75": "00075", "": "00000", "1234567": "12345", None: None}
    )


def test_clean_plan_maps_known_plans_and_passes_through_unknown(check):
    check(
        PARTNER_FEED.clean_plan,
        {"GOLD": "PPO_GOLD", "gold": "gold", "BRONZE": "EPO_BRONZE", None: None},
    )
    free_text_cases = {
        "Gold PPO": "PPO_GOLD",
        "PPO Gold": "PPO Gold",
        "medicare silver\nHMO": "HMO_SILVER",
        None: None,
    }
    check(API_FEED.clean_plan, free_text_cases)


def test_is_digits_requires_full_match_of_ascii_digits(check):
    cases = {"0123": True, "0123\n": False, "123": False, "١٢٣٤": False, None: None}
    check(lambda value: text.is_digits(value, 4), cases)


def test_shape_masks_letters_and_ascii_digits(check):
    check(text.shape, {"03/Fév-9 ": "99/AAA-9 ", "١": "١", "": ""})


def test_date_strings_must_match_a_format_exactly(check):
    invalid = [
        "2/3/2001",
        "02/30/2001",
        "1900-02-29",
        "0000-01-01",
        " 2001-02-03",
        "2001-02-03\n",
        "2001",
        "",
    ]
    valid = {
        "2001-02-03": date(2001, 2, 3),
        "02/03/2001": date(2001, 2, 3),
        "0001-01-01": date.min,
    }
    check(
        LEGACY_FEED.dates.parse, {**valid, **dict.fromkeys(invalid), "20010203": None}
    )
    check(
        PARTNER_FEED.dates.parse,
        {**valid, **dict.fromkeys(invalid), "20010203": date(2001, 2, 3)},
    )


def test_epoch_seconds_parse_to_utc_date(check):
    cases = {
        "86400": date(1970, 1, 2),
        "86399": date(1970, 1, 1),
        "19900102": date(1970, 8, 19),
        "9" * 25: None,
    }
    check(
        API_FEED.dates.parse,
        {**cases, "253402300799": date.max, "253402300800": None, "-1": None},
    )
    before_1970 = {
        "-1": date(1969, 12, 31),
        "-86400": date(1969, 12, 31),
        "-86401": date(1969, 12, 30),
    }
    check(
        API_FEED.accepting_negative_epochs().dates.parse,
        {**cases, **before_1970, "-62135596801": None},
    )


def test_date_candidate_detection_is_feed_specific(check):
    check(
        LEGACY_FEED.dates.claims_a_date,
        {"02/30/2001": True, "2/3/2001": False, "": False},
    )
    check(PARTNER_FEED.dates.claims_a_date, {"soon": True, "": True, None: False})
    check(API_FEED.dates.claims_a_date, {"9" * 25: True, "-1": False})


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    assert (
        spark.range(1).select(timestamp_ntz_literal(timestamp)).first()[0] == timestamp
    )


def test_ratios_round_half_up(spark):
    counts_df = create_local_dataframe(
        spark, [(201, 200), (1250, 832), (0, 3), (3, 0)], "part bigint, whole bigint"
    )
    ratios_df = counts_df.select(rounded_ratio(F.col("part"), F.col("whole")))
    assert [ratio for (ratio,) in ratios_df.collect()] == [1.01, 1.5, 0.0, None]


def test_extract_object_fields_returns_last_top_level_value_as_string(check):
    cases = {
        '{"a": "1", "a": "2"}': ("2",),
        '{"a": "1", "a": null}': (None,),
        '{"A": "1", "b": {"a": "2"}}': (None,),
        '{"a": "\\u00e9\\n"}': ("é\n",),
        '{"a": true}': ("true",),
        '{"a": {"b":[1]}}': ('{"b":[1]}',),
        " {} ": (None,),
        **dict.fromkeys(
            [
                '{"a": "1"',
                '{"a": "1"} x',
                '{"a": "1"}, {}',
                "{'a': '1'}",
                '[{"a": "1"}]',
                "7",
                "",
                None,
            ]
        ),
    }
    check(lambda payload: json_text.extract_object_fields(payload, ["a"]), cases, tuple)


def test_json_number_formatting_is_preserved(check):
    numbers = ["7", "1.50", "1E3", "-0", "123456789012345678901234567890"]
    cases = {
        f'{{"note": ": 2.0", "deep": [{{"a": 1.0}}], "a": {number}}}': (": 2.0", number)
        for number in numbers
    }
    check(
        lambda payload: json_text.extract_object_fields(payload, ["note", "a"]),
        cases,
        tuple,
    )


def test_json_number_formatting_is_preserved_with_deep_nesting(check):
    nested_array = "[" * 100 + "2.50" + "]" * 100
    cases = {
        f'{{"deep": {nested_array}, "a": {number}}}': (nested_array, number)
        for number in ["1.50", "1e3"]
    }
    check(
        lambda payload: json_text.extract_object_fields(payload, ["deep", "a"]),
        cases,
        tuple,
    )


def test_object_keys_are_distinct_sorted_and_top_level(check):
    check(
        json_text.object_keys,
        {
            '{"b": null, "B": {"c": 1}, "b": 2}': ["B", "b"],
            "{}": [],
            "{} x": None,
            "[]": None,
        },
    )


def test_array_elements_returns_all_elements_or_null(check):
    cases = {
        '[ {"a": 1.50, "a": "]"},\n "x,y"]': ['{"a": 1.50, "a": "]"}', '"x,y"'],
        "[null, [1, 2], -0 ]": ["null", "[1, 2]", "-0"],
        " [] ": [],
        **dict.fromkeys(
            ['[{"a": 1}, {"a"', "[1] [2]", "[1,]", '{"a": 1}', "null", "", None]
        ),
    }
    check(json_text.array_elements, cases)


def test_csv_payloads_preserve_all_fields(check):
    cases = {
        '\ufeffa,b\r\n\r\n"1,""x""\r\n",\r\n': [{"a": '1,"x"\r\n', "b": ""}],
        'a,b\n1\n1,2,,"4"': [
            {"a": "1", "b": None},
            {"a": "1", "b": "2", "_surplus": ["", "4"]},
        ],
        "a,b\n{,}": [{"a": "{", "b": "}"}],
        'a\n5" tall\n""': [{"a": '5" tall'}, {"a": ""}],
        "a,b\n": [],
        "": [],
        None: None,
    }
    check(
        csv_text.file_payloads,
        cases,
        lambda payloads: [json.loads(payload) for payload in payloads],
    )


def test_long_values_are_not_truncated(check):
    value = 'a"b\\,\n' * 50_000
    csv_body = 'a\n"' + value.replace('"', '""') + '"'
    check(
        csv_text.file_payloads,
        {csv_body: {"a": value}},
        lambda payloads: json.loads(*payloads),
    )
    check(
        json_text.array_elements,
        {json.dumps([{"a": value}]): {"a": value}},
        lambda elements: json.loads(*elements),
    )
