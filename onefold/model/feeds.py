"""Source feed definitions: field mappings and normalization rules for dates, ZIPs and plans.

To add a source, declare a `Feed` and pass it to the jobs along with the others.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column

from onefold.functions.dates import DateRule
from onefold.functions.text import first_five, first_five_or_empty, zero_padded_five
from onefold.functions.vocabulary import translate_exact, translate_like
from onefold.model.schema import Field, Table


@dataclass(frozen=True)
class Feed:
    """Configuration for one source system.

    `fields` maps each canonical column to its source field name. `file_format` is `csv`,
    `json` (one array per file) or `jsonl` (one object per line). A CSV source with no multiline
    values can disable `quoted_line_breaks`, which lets Spark split its large files.
    """

    source: str
    file_format: str
    fields: Mapping[str, str]
    dates: DateRule
    clean_zip: Callable[[Column], Column] = first_five
    clean_plan: Callable[[Column], Column] = lambda plan: plan
    quoted_line_breaks: bool = True

    @property
    def file_name(self) -> str:
        """The export's name in a feed directory. It may be a single file or a directory of numbered part files."""
        return f"{self.source}_members.{self.file_format}"

    def accepting_negative_epochs(self) -> "Feed":
        """Return a copy of this feed that parses pre-1970 epoch timestamps instead of rejecting their records."""
        return replace(self, dates=replace(self.dates, negative_epochs=True))


# Canonical warehouse plan codes, and mappings from the partner and API plan names.
PLAN_CODES = ("PPO_GOLD", "HMO_SILVER", "EPO_BRONZE", "MEDICARE_A")
PARTNER_PLAN_TIERS = {
    "GOLD": "PPO_GOLD",
    "SILVER": "HMO_SILVER",
    "BRONZE": "EPO_BRONZE",
}
API_PLAN_PATTERNS = {
    "%gold%ppo%": "PPO_GOLD",
    "%silver%hmo%": "HMO_SILVER",
    "%bronze%epo%": "EPO_BRONZE",
    "%medicare%": "MEDICARE_A",
}

LEGACY_FEED = Feed(
    source="source_a",
    file_format="csv",
    fields={
        "source_member_id": "member_id",
        "first_name": "first_name",
        "last_name": "last_name",
        "date_of_birth": "date_of_birth",
        "ssn_last4": "ssn_last4",
        "zip_code": "zip",
        "plan_code": "plan_code",
    },
    dates=DateRule(("yyyy-MM-dd", "MM/dd/yyyy")),
    clean_zip=first_five_or_empty,
)

PARTNER_FEED = Feed(
    source="source_b",
    file_format="json",
    fields={
        "source_member_id": "id",
        "first_name": "firstName",
        "last_name": "lastName",
        "date_of_birth": "dob",
        "ssn_last4": "ssnLast4",
        "zip_code": "zipCode",
        "plan_code": "plan",
    },
    dates=DateRule(("yyyy-MM-dd", "MM/dd/yyyy", "yyyyMMdd"), strict=True),
    clean_plan=partial(translate_exact, vocabulary=PARTNER_PLAN_TIERS),
)

API_FEED = Feed(
    source="source_c",
    file_format="csv",
    fields={
        "source_member_id": "memberIdentifier",
        "first_name": "givenName",
        "last_name": "familyName",
        "date_of_birth": "birthDate",
        "ssn_last4": "taxIdLast4",
        "zip_code": "postal_code",
        "plan_code": "planName",
    },
    dates=DateRule(("yyyy-MM-dd",), epochs=True),
    clean_zip=zero_padded_five,
    clean_plan=partial(translate_like, patterns=API_PLAN_PATTERNS),
)

FEEDS = (LEGACY_FEED, PARTNER_FEED, API_FEED)


def _build_export_table(name: str, feed: Feed) -> Table:
    fields = (Field(field.lower()) for field in feed.fields.values())
    return Table(
        name,
        "input",
        (Field("export_seq", "bigint", required=True), *fields),
        key=("export_seq",),
    )


# A source can also deliver its export as a table, with `export_seq` in place of file order.
EXPORT_TABLES = {
    LEGACY_FEED.source: _build_export_table("feed_a", LEGACY_FEED),
    PARTNER_FEED.source: _build_export_table("feed_b", PARTNER_FEED),
    API_FEED.source: _build_export_table("feed_c", API_FEED),
}
