"""Identity matching and survivorship rules for member records."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from onefold.functions.text import fold
from onefold.functions.vocabulary import position_in
from onefold.operators.ranking import timestamp_desc_key

# Sources from most to least trusted. Unlisted sources tie for the next rank after these.
SOURCES_BY_PRIORITY = ("source_a", "source_c", "source_b")

MIN_BIRTH_DATE = date(1900, 1, 1)

# Placeholder values that sources use for unidentified members.
PLACEHOLDER_SURNAME = "unknown"
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
PLACEHOLDER_SSN = "0000"


def match_key() -> Column:
    """Build the `surname|yyyy-MM-dd|ssn` key from the member columns; null if the surname or birth date is null.

    The first name is excluded because nicknames vary between sources. A missing SSN is encoded as
    `unknown`, so such a record matches only other records without an SSN.
    """
    separator = F.lit("|")
    ssn = F.coalesce("ssn_last4", F.lit("unknown"))
    return F.concat(
        F.lower("last_name"),
        separator,
        F.col("date_of_birth").cast("string"),
        separator,
        ssn,
    )


def source_priority() -> Column:
    """Return the 1-based rank of the row's source, where lower is more trusted."""
    return position_in(F.col("source_system"), SOURCES_BY_PRIORITY)


def survivorship_order() -> list[Column]:
    """Return sort keys that put a person's most trusted silver row first, with no ties."""
    tie_breakers = [F.col(name) for name in ("source_system", "source_member_id", "id")]
    return [source_priority(), timestamp_desc_key("staged_at"), *tie_breakers]


def is_placeholder() -> Column:
    """Return whether at least two of surname, birth date and SSN are placeholder values; never null."""
    placeholder_flags = (
        fold("last_name").eqNullSafe(PLACEHOLDER_SURNAME),
        F.col("date_of_birth").eqNullSafe(PLACEHOLDER_BIRTH_DATE),
        F.col("ssn_last4").eqNullSafe(PLACEHOLDER_SSN),
    )
    return sum(flag.cast("int") for flag in placeholder_flags) >= 2
