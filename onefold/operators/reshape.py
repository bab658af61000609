"""Union, unpivot and normalize DataFrames for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.skew import salted_join
from onefold.sources.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, recording the name of each row's source DataFrame in `label_col`."""
    return union_by_name(
        df.withColumn(label_col, F.lit(name)) for name, df in dfs.items()
    )


def unpivot_as_strings(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `value_cols` to long format: `id_cols`, `column_name`, and `value` cast to string."""
    string_df = df.select(
        *id_cols, *(F.col(name).cast("string") for name in value_cols)
    )
    return string_df.unpivot(list(id_cols), list(value_cols), "column_name", "value")


def with_share(
    counts: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the `value_col` total, either overall or grouped by `within`."""
    counts = materialize(counts)
    if not within:
        return counts.withColumn(
            output_col, F.col(value_col) / counts.agg(F.sum(value_col)).scalar()
        )
    totals = counts.groupBy(*within).agg(F.sum(value_col).alias("_total"))
    return (
        salted_join(counts, totals, within)
        .withColumn(output_col, F.col(value_col) / F.col("_total"))
        .drop("_total")
    )
