"""Helpers for sanitizing text columns and adding output columns, using native Spark SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Using a generator prevents Spark from re-evaluating the struct for a downstream filter on a field.
    """
    replaced_names = {name.lower() for name in names}
    passthrough_cols = (
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in replaced_names
    )
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)).alias(*names))
