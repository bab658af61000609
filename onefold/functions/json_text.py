"""Strictly parse JSON stored in a string column, preserving the original text of its values.

Validation relies on Spark's parser, with workarounds for three behaviors: it ignores content after the
first value, it continues past a malformed field, and it reformats numbers (`1.50` as `1.5`), which would
alter ids and codes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from onefold.functions.logic import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'

# Matches the opening bracket, a run of strings, scalars and flat containers, or a single bracket or comma.
_TOKEN = rf'\A\s*+[\[{{]|(?:[^",\[\]{{}}]++|{_STRING}|{_FLAT_CONTAINER})++|[,\[\]{{}}]'
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"


def split_members(container: Column) -> Column:
    """Split a valid JSON array or object on its top-level commas, regardless of nesting depth.

    The text is tokenized once. The positions of its commas and brackets are written to a JSON array
    with the same nesting, so that Spark's parser can track the depth in linear time.
    """

    def encode_delimiter(token: Column, position: Column) -> Column:
        position_str = position.cast("string")
        return (
            F.when(token == ",", F.concat(position_str, F.lit(",")))
            .when(
                (position == 0) | token.isin("[", "{"),
                F.concat(F.lit("["), position_str, F.lit(",")),
            )
            .when(token.isin("]", "}"), F.concat(position_str, F.lit("],")))
        )

    def split_tokens(tokens: Column) -> Column:
        def extract_member(boundaries: Column, index: Column) -> Column:
            positions = F.sequence(boundaries[index], boundaries[index + 1] - 1)
            member_tokens = F.transform(
                positions,
                lambda position: F.when(position > boundaries[index], tokens[position]),
            )
            return F.btrim(F.array_join(member_tokens, ""), F.lit(" \t\r\n"))

        def extract_members(boundaries: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.array_size(boundaries) - 2),
                lambda index: extract_member(boundaries, index),
            )

        top_level = F.from_json(
            F.array_join(F.transform(tokens, encode_delimiter), ""),
            ArrayType(StringType()),
        )
        delimiter_positions = F.filter(top_level, lambda item: ~item.startswith("["))
        return F.array_remove(
            bind(delimiter_positions.cast("array<int>"), extract_members), ""
        )

    return bind(F.regexp_extract_all(container, F.lit(_TOKEN), 0), split_tokens)


def _stringify_member_value(member: Column) -> Column:
    """Minify and quote an object member's value, unless it is already a string or null."""
    minified = F.regexp_replace(member, rf"({_STRING})|\s++", "$1")
    key, value = (
        F.regexp_extract(minified, rf"(?s)\A({_STRING}:)(.*)", group)
        for group in (1, 2)
    )
    quoted = F.concat(
        key, F.lit('"'), F.regexp_replace(value, r'["\\]', r"\\$0"), F.lit('"')
    )
    return F.when(member.rlike(rf'\A{_STRING}\s*+:\s*+["n]'), member).otherwise(quoted)


def _parse_strict(text: Column, schema: DataType) -> Column:
    """Parse the text, returning null unless it is exactly one well-formed JSON value matching the schema.

    The text is wrapped in an envelope whose end the parser reaches only if there is no trailing content.
    """
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add("closed", BooleanType())
        .add("flaw", StringType())
    )
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(',null],"closed":true}'))

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & F.isnull(parsed["flaw"])
            & (F.array_size(parsed["items"]) == 2)
        )
        return F.when(is_valid, parsed["items"][0])

    return bind(
        F.from_json(
            wrapped,
            envelope_schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
        ),
        unwrap,
    )


def extract_object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the given top-level fields as a struct of strings, or null if the text is not a JSON object.

    Names are case-sensitive, duplicate keys use the last value, and missing keys and JSON nulls become
    null. Non-string values are returned as JSON text, with numbers exactly as written.
    """
    members = F.array_join(
        F.transform(split_members(text), _stringify_member_value), ","
    )
    needs_quoting = text.rlike(_REFORMATTED_NUMBER) & F.isnotnull(
        _parse_strict(text, StructType())
    )
    lossless_json = F.when(
        needs_quoting, F.concat(F.lit("{"), members, F.lit("}"))
    ).otherwise(text)
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return _parse_strict(lossless_json, schema)


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys sorted by code point, or null if the text is not a JSON object."""
    parsed = _parse_strict(text, StructType())
    return F.when(
        F.isnotnull(parsed), F.sort_array(F.array_distinct(F.json_object_keys(text)))
    )


def array_length(text: Column) -> Column:
    """The number of elements; null unless the text is one complete JSON array."""
    return F.array_size(_parse_strict(text, ArrayType(StringType())))


def array_elements(text: Column) -> Column:
    """The JSON text of each element, as written; null unless the text is one complete JSON array."""
    return F.when(F.isnotnull(array_length(text)), split_members(text))


def lines(text: Column) -> Column:
    """Split JSON Lines text into its non-blank lines."""
    return F.regexp_extract_all(text, F.lit(r"\S[^\r\n]*+"), 0)


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    aliased_columns = (value.alias(name) for name, value in fields.items())
    return F.to_json(F.struct(*aliased_columns), {"ignoreNullFields": "false"})
