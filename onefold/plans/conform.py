"""Conform raw payloads to the common member schema and validate them for the silver layer.

All feeds are handled in one scan without a shuffle, and each payload is parsed once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.json_text import extract_object_fields
from onefold.functions.logic import any_of, with_pushdown_barrier, case_when
from onefold.functions.text import blank_to_null, clean_name, is_empty
from onefold.model.feeds import FEEDS, Feed
from onefold.model.identity import match_key
from onefold.model.tables import MEMBER_COLUMNS, SILVER

SOURCE_COLUMNS = ["source_member_id", *MEMBER_COLUMNS]


def per_feed(feeds: Sequence[Feed], rule: Callable[[Feed], Column]) -> Column:
    """Evaluate `rule` for the feed that matches each row's source, or return null for unknown sources."""
    source = F.col("source_system")
    return case_when((source == feed.source, rule(feed)) for feed in feeds)


def is_known_source(feeds: Sequence[Feed]) -> Column:
    """Check whether `source_system` exactly matches the source of one of the feeds."""
    return F.col("source_system").isin([feed.source for feed in feeds])


def with_raw_fields(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add `raw`, a struct of uncleansed payload values mapped to the common column names.

    The struct is null if the source is unknown or the payload is not a JSON object.
    """
    field_names = list(
        dict.fromkeys(name for feed in feeds for name in feed.fields.values())
    )
    # Address fields by position because Spark resolves names case-insensitively.
    positional_schema = ", ".join(
        f"slot{index}: string" for index in range(len(field_names))
    )
    parsed = extract_object_fields(F.col("raw_payload"), field_names).cast(
        f"struct<{positional_schema}>"
    )

    def select_feed_fields(feed: Feed) -> Column:
        field_exprs = (
            f"raw.slot{field_names.index(feed.fields[column])} AS {column}"
            for column in SOURCE_COLUMNS
        )
        return F.expr(f"if(raw IS NULL, NULL, struct({', '.join(field_exprs)}))")

    return bronze.withColumn("raw", parsed).withColumn(
        "raw", with_pushdown_barrier(per_feed(feeds, select_feed_fields))
    )


def conform(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add the cleansed `source_member_id` and member columns to bronze without dropping any rows.

    `bad_date` flags values that are intended as a date but do not parse to a valid one.
    """
    raw = {column: F.col(f"raw.{column}") for column in SOURCE_COLUMNS}
    raw_birth_date = raw["date_of_birth"]
    cleansed = with_raw_fields(bronze, feeds).withColumns(
        {
            "source_member_id": raw["source_member_id"],
            "first_name": clean_name(raw["first_name"]),
            "last_name": clean_name(raw["last_name"]),
            "date_of_birth": per_feed(
                feeds, lambda feed: feed.dates.parse(raw_birth_date)
            ),
            "ssn_last4": blank_to_null(raw["ssn_last4"]),
            "zip_code": per_feed(feeds, lambda feed: feed.clean_zip(raw["zip_code"])),
            "plan_code": per_feed(
                feeds, lambda feed: feed.clean_plan(raw["plan_code"])
            ),
        }
    )
    has_date_value = per_feed(
        feeds, lambda feed: feed.dates.claims_a_date(raw_birth_date)
    )
    return cleansed.withColumn(
        "bad_date", F.isnull("date_of_birth") & F.coalesce(has_date_value, F.lit(False))
    )


def is_complete() -> Column:
    """Check whether a row has the required birth date, first name and last name. The result is never null."""
    return F.isnotnull("date_of_birth") & ~(
        is_empty("first_name") | is_empty("last_name")
    )


def validate_rows(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return conformed rows with their `match_key` and `reason`: the first failed check, or null if valid."""
    length_limited_fields = [
        field for field in SILVER.pick(*SOURCE_COLUMNS) if field.max_length
    ]
    raw_birth_date = F.col("raw.date_of_birth")
    rejection_rules = {
        "unknown_source": ~is_known_source(feeds),
        "bad_payload": F.isnull("raw"),
        "negative_epoch": per_feed(
            feeds, lambda feed: feed.dates.refuses_as_negative(raw_birth_date)
        ),
        "bad_date": F.col("bad_date"),
        "no_birth_date": F.isnull("date_of_birth"),
        "blank_name": ~is_complete(),
        "missing_id": F.isnull("source_member_id"),
        "too_long": any_of(
            F.length(field.name) > field.max_length for field in length_limited_fields
        ),
    }
    reason = case_when((condition, name) for name, condition in rejection_rules.items())
    return (
        conform(bronze, feeds)
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumn("match_key", match_key())
    )


def get_valid_rows(bronze: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the conformed rows that pass validation, without deduplicating identifiers."""
    return validate_rows(bronze, feeds).filter("reason IS NULL")


def find_schema_violations(
    bronze: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return each violation that would fail a strict load: `id`, `violation`, `source_system`, `value_length`.

    Invalid dates are always reported. The load skips rows with a missing birth date or name, so
    no other violations are reported for those rows.
    """

    def build_violation(
        name: str, condition: Column, length: Column | None = None
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(name).alias("name"), F.lit(length).cast("int").alias("length")
            ),
        )

    complete = F.col("_complete")
    violations = [
        build_violation("bad_date", F.col("bad_date")),
        build_violation("missing_id", complete & F.isnull("source_member_id")),
    ]
    for field in SILVER.pick(*SOURCE_COLUMNS, "match_key"):
        if field.max_length:
            length = F.length(field.name)
            violations.append(
                build_violation(
                    f"{field.name}_too_long",
                    complete & (length > field.max_length),
                    length,
                )
            )

    return (
        conform(bronze.filter(is_known_source(feeds)), feeds)
        .withColumns({"match_key": match_key(), "_complete": is_complete()})
        .withColumn("found", F.explode(F.array(*violations)))
        .filter("found IS NOT NULL")
        .selectExpr(
            "id",
            "found.name AS violation",
            "source_system",
            "found.length AS value_length",
        )
    )
