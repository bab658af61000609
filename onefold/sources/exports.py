"""Read a source's full export from files, as raw JSON payloads numbered in file order.

An export is a single file or a folder of part files ordered by name. Values are kept as unmodified
strings, and each CSV part is parsed with its own header. Parts are read in parallel, and a part
that is too large for one task is split further. Both paths use the same record parsers, so file
size only affects how the work is distributed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions import csv_text, json_text
from onefold.functions.logic import with_pushdown_barrier
from onefold.operators.numbering import (
    NumberedRows,
    number_rows_in_order,
    number_rows_by_run,
    compute_run_offsets,
)
from onefold.operators.ranking import first_per_key
from onefold.operators.skew import salted_join
from onefold.sources import large_files

# Session config key for the maximum file size that a single task loads into memory.
MAX_FILE_BYTES_SETTING = "spark.onefold.export.maxWholeFileBytes"
DEFAULT_MAX_FILE_BYTES = 64 << 20

_POSITION_COLUMN = "source_row_number"


def read_export(
    spark: SparkSession, path: str, file_format: str, quoted_line_breaks: bool = True
) -> NumberedRows:
    """Read the export's records as `raw_payload`, with a 1-based `source_row_number`.

    The read fails if a JSON file is not a single complete array. JSON Lines records that are not objects
    are still ingested and are quarantined later. The files must not change until the rows are consumed.
    """
    if file_format == "jsonl":
        export = _read_numbered_lines(spark, path, None, r"\S")
    elif file_format == "csv" and not quoted_line_breaks:
        export = _attach_headers(
            _read_numbered_lines(spark, path, large_files.CSV_SEPARATOR, r"\A(?!\r?\z)")
        )
    elif file_format not in ("csv", "json"):
        raise ValueError(
            f"Unknown export format {file_format!r}; expected csv, json or jsonl."
        )
    elif _has_oversized_file(spark, path):
        export = _read_chunked_files(spark, path, file_format)
    else:
        export = _read_whole_files(spark, path, file_format)
    payload = (
        csv_text.record_to_json(F.col("header"), F.col("text"))
        if file_format == "csv"
        else F.col("text")
    )
    return NumberedRows(
        export.rows.select(payload.alias("raw_payload"), _POSITION_COLUMN), export.count
    )


def _has_oversized_file(spark: SparkSession, path: str) -> bool:
    """Check whether any file exceeds the size limit. Uses only the file listing, without reading content."""
    max_bytes = int(spark.conf.get(MAX_FILE_BYTES_SETTING, str(DEFAULT_MAX_FILE_BYTES)))
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > max_bytes)
        .isEmpty()
    )


def _read_text(spark: SparkSession, path: str, **options) -> DataFrame:
    text_df = spark.read.text(path, **options).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    return text_df.toDF("text", "file", "offset")


def _natural_file_order() -> list[Column]:
    """Return natural sort keys for file names, so that `part-2` precedes `part-10`."""
    padded_name = F.regexp_replace(
        F.regexp_replace("file", "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
    return [padded_name, F.col("file")]


def _read_whole_files(spark: SparkSession, path: str, file_format: str) -> NumberedRows:
    """Read each file in a single task. Only validation and counting are eager; using the rows rereads the files."""
    files_df = _read_text(spark, path, wholetext=True)
    text = F.col("text")
    body = F.col("body")
    files_df = files_df.select(
        "file",
        F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2)))
        .otherwise(text)
        .alias("body"),
    )
    if file_format == "csv":
        records = large_files.split_csv_records(body)
        header_rows = 1
        record_count = F.greatest(F.size(records) - 1, F.lit(0))
    else:
        records = json_text.split_members(body)
        header_rows = 0
        record_count = large_files.require_complete_array(json_text.array_length(body))

    offsets = compute_run_offsets(
        files_df.select("file", record_count.alias("size")), _natural_file_order()
    )
    split_df = files_df.join(offsets.rows, "file").select(
        "before", with_pushdown_barrier(records).alias("records")
    )
    if header_rows:
        split_df = split_df.withColumn(
            "header", with_pushdown_barrier(csv_text.split_fields(F.get("records", 0)))
        )
    rows_df = split_df.select(
        "*", F.posexplode("records").alias("index", "text")
    ).filter(F.col("index") >= header_rows)
    return NumberedRows(
        rows_df.withColumn(
            _POSITION_COLUMN, F.expr("before + index") + (1 - header_rows)
        ),
        offsets.count,
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, separator: str | None, line_pattern: str
) -> NumberedRows:
    lines_df = _read_text(spark, path, lineSep=separator).filter(
        F.col("text").rlike(line_pattern)
    )
    lines_df = lines_df.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    return number_rows_by_run(
        lines_df,
        ["file", "offset"],
        [*_natural_file_order(), "offset"],
        _POSITION_COLUMN,
    )


def _read_chunked_files(
    spark: SparkSession, path: str, file_format: str
) -> NumberedRows:
    records_df = (
        large_files.csv_records if file_format == "csv" else large_files.json_elements
    )(spark, path)
    numbered = number_rows_in_order(
        records_df, [*_natural_file_order(), "piece", "index"], _POSITION_COLUMN
    )
    return _attach_headers(numbered) if file_format == "csv" else numbered


def _attach_headers(records: NumberedRows) -> NumberedRows:
    """Attach each file's first record to its data rows as `header`, then renumber the data rows without gaps."""
    first_rows_df = first_per_key(
        records.rows, ["file"], [_POSITION_COLUMN], [_POSITION_COLUMN, "text"]
    )
    headers = first_rows_df.select(
        "file", _POSITION_COLUMN, csv_text.split_fields(F.col("text"))
    ).toDF("file", "start", "header")
    headers = number_rows_in_order(headers, ["start"], "headers_so_far")
    data_df = salted_join(records.rows, headers.rows, ["file"]).filter(
        F.col(_POSITION_COLUMN) > F.col("start")
    )
    renumbered_df = data_df.withColumn(
        _POSITION_COLUMN, F.col(_POSITION_COLUMN) - F.col("headers_so_far")
    )
    return NumberedRows(renumbered_df, records.count - headers.count)
