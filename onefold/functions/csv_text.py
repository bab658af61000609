"""Parse CSV file contents stored in a string column.

`from_csv` parses a single record against a fixed schema and cannot distinguish an empty field from a
missing one. Each delivered file has its own header, and its records can have any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from onefold.functions.logic import bind

# Payload key for any fields beyond the last header column.
EXTRA_FIELDS_KEY = "_surplus"

_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_UNTERMINATED_FIELD = r'(?:"[^"]*+")*+"[^"]*+\z'
_NEXT_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf",({_FIELD})"

# Fast path: most records have no embedded commas or quotes and can simply be split on commas.
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_SIMPLE_RECORD = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"


def split_records(body: Column) -> Column:
    """Split a file into records, including the header. Accepts LF or CRLF and skips empty lines."""
    return F.regexp_extract_all(body, F.lit(_NEXT_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into values, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_NEXT_FIELD), 1),
        unquote,
    )
    return F.when(
        record.rlike(_SIMPLE_RECORD), F.split(F.replace(record, F.lit('"')), ",")
    ).otherwise(parsed_fields)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted value, indicating a multiline record."""
    return line.rlike(
        rf"\A(?:(?!{_UNTERMINATED_FIELD}){_FIELD},)*+{_UNTERMINATED_FIELD}"
    )


def record_to_json(header: Column, record: Column) -> Column:
    """Convert a CSV record to a JSON object keyed by header name.

    Missing fields are null. Extra fields are stored as an array under `EXTRA_FIELDS_KEY`.
    """
    num_columns = F.array_size(header)

    def to_json_member(name: Column, value: Column) -> Column:
        entry_json = F.to_json(F.create_map(name, value))
        return F.btrim(entry_json, F.lit("{}"))

    def build_payload(values: Column) -> Column:
        num_extra = F.array_size(values) - num_columns
        named_members = F.transform(
            header, lambda name, index: to_json_member(name, F.get(values, index))
        )
        extra_member = F.when(
            num_extra > 0,
            to_json_member(
                F.lit(EXTRA_FIELDS_KEY), F.slice(values, num_columns + 1, num_extra)
            ),
        )
        fallback_json = F.concat(
            F.lit("{"), F.concat_ws(",", named_members, extra_member), F.lit("}")
        )
        can_use_map = (num_extra == 0) & (
            F.array_size(F.array_distinct(header)) == num_columns
        )
        return F.when(
            can_use_map, F.to_json(F.map_from_arrays(header, values))
        ).otherwise(fallback_json)

    return bind(split_fields(record), build_payload)


def file_payloads(body: Column) -> Column:
    """Convert each record after the header to a JSON object. Return null for a null body."""

    def build_payloads(records: Column) -> Column:
        data_records = F.filter(records, lambda _, index: index > 0)
        header = split_fields(F.get(records, 0))
        return bind(
            header,
            lambda names: F.transform(
                data_records, lambda record: record_to_json(names, record)
            ),
        )

    return bind(split_records(body), build_payloads)


def get_extra_fields(payload: Column) -> Column:
    """Return the extra fields stored by `record_to_json`, or an empty array if there are none."""
    extra_fields = F.from_json(payload, f"{EXTRA_FIELDS_KEY} array<string>")[
        EXTRA_FIELDS_KEY
    ]
    return F.coalesce(extra_fields, F.array())
