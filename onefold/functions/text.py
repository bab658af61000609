"""String cleansing for names, codes and blanks. Trimming removes only U+0020; tabs and line breaks are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"\p{L}\p{Nd}"
_ONE_WORD = rf"\A[{_WORD_CHARACTER}]*+\z"
_WORD_OR_SEPARATOR = rf"[{_WORD_CHARACTER}]++|[^{_WORD_CHARACTER}]++"


def title_case(text: Column) -> Column:
    """Capitalise every run of letters and digits, so that `o'NEIL-smith` becomes `O'Neil-Smith`.

    Spark's `initcap` starts a word only after a space. Most names are a single run and skip the split.
    """

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR), 0),
        lambda token: F.when(token.rlike(_ONE_WORD), capitalize(token)).otherwise(
            token
        ),
    )
    return F.when(text.rlike(_ONE_WORD), capitalize(text)).otherwise(
        F.array_join(tokens, "")
    )


def clean_name(name: Column) -> Column:
    """Title-case and trim a name for storage in the warehouse."""
    return F.trim(title_case(name))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null so that it never matches in equality comparisons."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def fold(name: Column | str) -> Column:
    """Normalize a name for matching: trim, lowercase and convert blanks to null."""
    return F.lower(blank_to_null(name))


def is_empty(text: Column | str) -> Column:
    """Check whether the text is null or empty. Never returns null."""
    return F.coalesce(text, F.lit("")) == ""


def is_digits(text: Column | str, length: int) -> Column:
    """Check whether the text is exactly `length` ASCII digits. Return null for null input."""
    return F.rlike(text, F.lit(rf"\A[0-9]{{{length}}}\z"))


def shape(text: Column | str) -> Column:
    """Build a format mask by replacing every ASCII digit with `9` and every letter with `A`."""
    return F.regexp_replace(F.translate(text, "012345678", "999999999"), r"\p{L}", "A")


def first_five(zip_code: Column) -> Column:
    """Truncate ZIP+4 to a five-digit ZIP code."""
    return F.substring(zip_code, 1, 5)


def first_five_or_empty(zip_code: Column) -> Column:
    """Truncate ZIP+4 to a five-digit ZIP code, returning an empty string for null."""
    return F.coalesce(first_five(zip_code), F.lit(""))


def zero_padded_five(zip_code: Column) -> Column:
    """Restore the leading zeros of a ZIP code stored as a number. Longer values are truncated to five characters."""
    return F.lpad(zip_code, 5, "0")
