"""Normalize member rows for matching by folding names and converting empty values to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.text import empty_to_null, fold
from onefold.operators.skew import salted_join

# Member columns that identify a person. The plan code is not identifying, so it is excluded.
IDENTITY_COLUMNS = ["first_name", "last_name", "date_of_birth", "ssn_last4", "zip_code"]


def comparable(column: str) -> Column:
    """Normalize a member column or the match key for equality comparison."""
    if column == "date_of_birth":
        return F.col(column)
    return (fold if column in ("first_name", "last_name") else empty_to_null)(
        column
    ).alias(column)


def comparable_record(columns: Sequence[str] = IDENTITY_COLUMNS) -> Column:
    """Return a struct of the normalized columns."""
    return F.struct(*map(comparable, columns))


def full_name() -> Column:
    """Return the normalized first and last name separated by a space, or null if either is missing."""
    return F.concat(fold("first_name"), F.lit(" "), fold("last_name"))


def join_pair_records(pairs: DataFrame, df: DataFrame, record: Column) -> DataFrame:
    """Look up both ids of each pair in `df` and add their records as `left` and `right`.

    Pairs with an unknown id are dropped. `pairs` is read more than once, so pass a scan or a materialized DataFrame.
    """
    joined = pairs
    for side in ("left", "right"):
        records = df.select(F.col("id").alias(f"{side}_id"), record.alias(side))
        joined = salted_join(joined, records, [f"{side}_id"], skewed_like=pairs)
    return joined
