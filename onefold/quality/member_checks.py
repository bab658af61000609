"""The 27 standard data quality checks for the member warehouse.

Names and categories match those historically recorded in the quality log, so a few checks are
only a loose fit for their category.
"""

from datetime import date

from onefold.model.feeds import PLAN_CODES
from onefold.model.identity import MIN_BIRTH_DATE
from onefold.model.tables import BRONZE, GOLD, LINEAGE, SILVER
from onefold.quality.rules import (
    Check,
    ForeignKey,
    matches_regex,
    mixed_case,
    not_null,
    one_of,
    populated,
    trimmed,
    unique,
    in_range,
)

# Valid formats for the last four SSN digits and the ZIP code.
SSN_PATTERN = "[0-9]{4}"
ZIP_PATTERN = "[0-9]{5}"


def _build_category_checks(category: str, *check_specs: tuple) -> list[Check]:
    return [Check(name, category, table, rule) for name, table, rule in check_specs]


def uniqueness_checks() -> list[Check]:
    """Return checks for duplicate keys, IDs and lineage links."""
    return _build_category_checks(
        "uniqueness",
        ("bronze_no_duplicate_source_rows", BRONZE, unique(*BRONZE.key)),
        ("silver_unique_source_identifiers", SILVER, unique(*SILVER.key)),
        ("gold_match_key_unique", GOLD, unique("match_key")),
        ("gold_golden_id_unique", GOLD, unique("golden_id")),
        (
            "gold_source_count_positive",
            GOLD,
            in_range("source_count", 1, shows=("source_count",)),
        ),
        ("lineage_no_orphan_golden_ids", LINEAGE, ForeignKey("golden_id", GOLD)),
        ("lineage_no_duplicate_links", LINEAGE, unique(*LINEAGE.key)),
    )


def completeness_checks() -> list[Check]:
    """Return checks that required values are present and every golden record has lineage."""
    return _build_category_checks(
        "completeness",
        ("bronze_raw_payload_not_null", BRONZE, not_null("raw_payload")),
        ("silver_first_name_populated", SILVER, populated("first_name")),
        ("silver_last_name_populated", SILVER, populated("last_name")),
        ("silver_dob_not_null", SILVER, not_null("date_of_birth")),
        ("silver_match_key_not_null", SILVER, populated("match_key")),
        ("gold_first_name_populated", GOLD, populated("first_name")),
        ("gold_last_name_populated", GOLD, populated("last_name")),
        ("gold_dob_not_null", GOLD, not_null("date_of_birth")),
        ("every_gold_has_lineage", GOLD, ForeignKey("golden_id", LINEAGE)),
    )


def referential_checks(today: date) -> list[Check]:
    """Return checks for valid references to gold, known plan codes and birth dates from 1900 to `today`."""
    return _build_category_checks(
        "referential",
        ("lineage_fk_valid", LINEAGE, ForeignKey("golden_id", GOLD)),
        ("every_silver_has_matching_gold", SILVER, ForeignKey("match_key", GOLD)),
        ("plan_codes_in_known_set", SILVER, one_of("plan_code", PLAN_CODES)),
        (
            "date_of_birth_reasonable",
            SILVER,
            in_range("date_of_birth", MIN_BIRTH_DATE, today),
        ),
    )


def format_checks() -> list[Check]:
    """Return checks that SSNs, ZIP codes and names have the expected format after cleansing."""
    return _build_category_checks(
        "format",
        ("silver_ssn_format", SILVER, matches_regex("ssn_last4", SSN_PATTERN)),
        ("silver_zip_format", SILVER, matches_regex("zip_code", ZIP_PATTERN)),
        ("silver_first_name_no_whitespace", SILVER, trimmed("first_name")),
        ("silver_last_name_no_whitespace", SILVER, trimmed("last_name")),
        ("silver_last_name_title_cased", SILVER, mixed_case("last_name")),
        ("gold_ssn_format", GOLD, matches_regex("ssn_last4", SSN_PATTERN)),
        ("gold_zip_format", GOLD, matches_regex("zip_code", ZIP_PATTERN)),
    )


def member_checks(today: date) -> list[Check]:
    """Return all standard checks, using `today` as the latest valid birth date."""
    return [
        *uniqueness_checks(),
        *completeness_checks(),
        *referential_checks(today),
        *format_checks(),
    ]
