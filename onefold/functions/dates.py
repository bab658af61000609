"""Date parsing helpers that never raise on invalid input or depend on the session time zone."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from onefold.functions.logic import case_when

EPOCH = datetime(1970, 1, 1)

_SECONDS_PER_DAY = 86_400
_MIN_EPOCH_SECONDS = (date.min - EPOCH.date()).days * _SECONDS_PER_DAY
_MAX_EPOCH_SECONDS = ((date.max - EPOCH.date()).days + 1) * _SECONDS_PER_DAY - 1


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores load times."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would shift the value by the local time zone offset."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds_to_date(text: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside years 1 to 9999."""
    seconds = text.try_cast("bigint")
    utc_date = F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))
    return F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), utc_date)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _date_format_to_regex(date_format: str) -> str:
    return re.sub("[yMd]", "[0-9]", re.escape(date_format))


def _date_format_to_regex_without_year_zero(date_format: str) -> str:
    """Build a date regex that excludes year 0, which Spark accepts but is not a valid birth year."""
    return (
        f"(?!.{{{date_format.index('yyyy')}}}0000){_date_format_to_regex(date_format)}"
    )


@dataclass(frozen=True)
class DateRule:
    """Date parsing rules for one source.

    `formats` are fixed-width patterns of `yyyy`, `MM` and `dd` that must match the entire untrimmed
    string. With `epochs`, any other all-digit string is parsed as epoch seconds, and `negative_epochs`
    also allows a minus sign. With `strict`, every non-null value is expected to be a date.
    """

    formats: tuple[str, ...]
    epochs: bool = False
    negative_epochs: bool = False
    strict: bool = False

    @property
    def _epoch_shapes(self) -> list[str]:
        if not self.epochs:
            return []
        return ["-?[0-9]+" if self.negative_epochs else "[0-9]+"]

    def parse(self, text: Column) -> Column:
        """Parse the text as a date, returning null on failure."""
        format_cases = [
            (
                text.rlike(
                    _anchor_pattern(
                        _date_format_to_regex_without_year_zero(date_format)
                    )
                ),
                F.try_to_date(text, date_format),
            )
            for date_format in self.formats
        ]
        epoch_cases = [
            (text.rlike(_anchor_pattern(pattern)), epoch_seconds_to_date(text))
            for pattern in self._epoch_shapes
        ]
        return case_when(format_cases + epoch_cases)

    def claims_a_date(self, text: Column) -> Column:
        """Check whether the text should be a date, making a parse failure an error rather than a missing value."""
        if self.strict:
            return F.isnotnull(text)
        patterns = [*map(_date_format_to_regex, self.formats), *self._epoch_shapes]
        return text.rlike(_anchor_pattern("|".join(patterns)))

    def refuses_as_negative(self, text: Column) -> Column:
        """Check whether the text is a negative (pre-1970) epoch value that this rule rejects."""
        if self.epochs and not self.negative_epochs:
            return text.rlike(_anchor_pattern("-[0-9]+"))
        return F.lit(False)
