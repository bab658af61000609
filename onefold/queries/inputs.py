"""Table access helpers for the named queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.model.schema import Table
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.warehouse import Warehouse, open_tables

# Default load timestamp for queries, also used as "today". Fixed to keep results reproducible.
RUN_AT = datetime(2025, 1, 1)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the current version of a table."""
    return open_tables(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot."""
    snapshot = open_tables(spark, data_dir)
    return [snapshot.read(table) for table in tables]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse containing only the given tables from `data_dir`."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    if tables:
        source_snapshot = open_tables(spark, data_dir)
        with warehouse.transaction() as transaction:
            for table in tables:
                transaction.adopt(table, source_snapshot)
    return warehouse


def with_stored_id(df: DataFrame, table: Table, max_stored_id: int) -> DataFrame:
    """Add `stored_<id>` after the ID column, set to the ID for rows that predate the job and null for new rows."""
    row_id = F.col(table.id_column)
    other_columns = [name for name in df.columns if name != table.id_column]
    return df.select(
        row_id,
        F.when(row_id <= max_stored_id, row_id).alias(f"stored_{table.id_column}"),
        *other_columns,
    )
