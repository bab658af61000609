"""Compare a query's results with those of its reference SQL, run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Columns with implementation-defined values, which the reference SQL may omit.
IGNORED_COLUMNS = {"id", "golden_id", "new_golden_id", "raw_payload", "failure_sample"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 10)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Convert rows to normalized tuples and count the occurrences of each."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert set(actual.column_names) - set(expected.column_names) <= IGNORED_COLUMNS
    actual_rows = to_multiset(actual.select(expected.column_names))
    expected_rows = to_multiset(expected)
    differences = {
        "surplus": list(actual_rows - expected_rows)[:5],
        "missing": list(expected_rows - actual_rows)[:5],
    }
    assert differences == {"surplus": [], "missing": []}, expected.column_names
