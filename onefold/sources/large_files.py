"""Read a CSV or JSON file that is too large for one task.

Spark can split a text file on a separator, but a line break or a brace may also occur inside a
value. The file is therefore split on every separator, running counts identify the splits that fall
inside a record, and the adjacent chunks are merged. Each merged segment is parsed like a small file.

Both readers return each record's `file` and `text`, with `piece` and `index` as sort keys within the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions import csv_text, json_text
from onefold.operators.windows import (
    OrderedGroups,
    build_ordered_groups,
    running_max,
    running_sum,
    group_aggregate,
)

CSV_SEPARATOR = "\n"
JSON_SEPARATOR = "{"


def split_csv_records(text: Column) -> Column:
    """Split CSV text that starts at a record boundary into records. A leading byte order mark is treated as data."""
    return csv_text.split_records(
        F.concat(F.lit(CSV_SEPARATOR), text, F.lit(CSV_SEPARATOR))
    )


def require_complete_array(parsed: Column) -> Column:
    """Return a JSON array's parse result. Null means an invalid array and raises an error naming the `file`."""
    return F.coalesce(
        parsed, F.raise_error(F.concat(F.lit("Not one complete JSON array: "), "file"))
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of each CSV file, including its header.

    Whether a line ends inside a quoted value may depend on whether it began in one, so each line preserves,
    toggles or sets the quote state. The current state is the last one set, with all later toggles applied.
    """
    if_outside, if_inside = (
        csv_text.has_unclosed_quote(F.concat(F.lit(prefix), "text"))
        for prefix in ("", '"')
    )
    lines_df = _read_chunks(spark, path, CSV_SEPARATOR).withColumns(
        {
            "flips": (if_outside & ~if_inside).cast("int"),
            "sets": F.when(if_outside == if_inside, if_outside.cast("int")),
            "quoted": F.col("text").contains('"'),
        }
    )
    chunk_id = F.col("piece")
    toggle_count = F.col("flips_so_far")
    state_reset = F.when(
        F.isnotnull("sets"),
        F.struct(chunk_id, (F.col("sets") + toggle_count).alias("state")),
    )
    last_quoted = group_aggregate(F.max, F.when(F.col("quoted"), chunk_id))
    ordered_lines = (
        build_ordered_groups(lines_df, ["file"], ["piece"])
        .with_columns(flips_so_far=running_sum(F.col("flips")), last_quoted=last_quoted)
        .with_columns(last_setting=running_max(state_reset))
    )
    in_quotes = (
        F.coalesce("last_setting.state", F.lit(0)) + toggle_count - F.col("flips")
    ) % 2 == 1
    # A quote that is never closed is treated as a literal character.
    merged_df = _merge_chunks(
        ordered_lines,
        ~in_quotes | (chunk_id > F.col("last_quoted")),
        F.col("text"),
        CSV_SEPARATOR,
    )
    return merged_df.select(
        "file",
        "piece",
        F.posexplode(split_csv_records(F.col("text"))).alias("index", "text"),
    )


def json_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read the elements of each file's top-level JSON array."""
    without_escapes = F.regexp_replace("text", r"\\.", "")

    def compute_depth_delta(prefix: str) -> Column:
        without_strings = F.regexp_replace(
            F.concat(F.lit(prefix), without_escapes), r'"[^"]*+"?', ""
        )
        return _count_characters(without_strings, "[{") - _count_characters(
            without_strings, "]}"
        )

    metrics = {
        "quotes": _count_characters(without_escapes, '"'),
        "bytes": F.octet_length("text") + 1,
    }
    delta_columns = {
        "if_outside": compute_depth_delta(JSON_SEPARATOR),
        "if_inside": compute_depth_delta('"'),
    }
    chunks_df = _read_chunks(spark, path, JSON_SEPARATOR).withColumns(
        metrics | delta_columns
    )

    chunk_id = F.col("piece")
    is_first = chunk_id == F.col("first_piece")
    is_last = chunk_id == F.col("last_piece")
    in_string = (F.col("quotes_so_far") - F.col("quotes")) % 2 == 1
    depth_delta = F.when(in_string, F.col("if_inside")).otherwise(
        F.col("if_outside")
    ) - is_first.cast("int")
    ordered_chunks = (
        build_ordered_groups(chunks_df, ["file"], ["piece"])
        .with_columns(
            first_piece=group_aggregate(F.min, chunk_id),
            last_piece=group_aggregate(F.max, chunk_id),
            all_bytes=group_aggregate(F.sum, F.col("bytes")),
            quotes_so_far=running_sum(F.col("quotes")),
        )
        .with_columns(depth=running_sum(depth_delta))
    )
    # The text reader drops a trailing separator and a byte order mark. Only the file size reveals either.
    dropped_separator = is_last & (F.col("file_size") - F.col("all_bytes")).isin(0, 3)
    text = F.concat_ws(
        "",
        F.when(~is_first, JSON_SEPARATOR),
        "text",
        F.when(dropped_separator, JSON_SEPARATOR),
    )
    starts_element = ~in_string & (F.col("depth") - depth_delta == 1)
    merged_df = _merge_chunks(
        ordered_chunks,
        starts_element,
        text,
        "",
        opens_file=F.max(is_first),
        ends_file=F.max(is_last),
    )

    # Wrap each segment as a standalone array, with an empty object as a placeholder for the next element.
    array_text = F.expr(
        "concat(if(opens_file, '', '['), text, if(ends_file, '', '{}]'))"
    )
    segment_elements = F.expr(
        "slice(elements, 1, size(elements) - if(ends_file, 0, 1))"
    )
    parsed_df = merged_df.withColumn(
        "elements", require_complete_array(json_text.array_elements(array_text))
    )
    return parsed_df.select(
        "file", "piece", F.posexplode(segment_elements).alias("index", "text")
    )


def _read_chunks(spark: SparkSession, path: str, separator: str) -> DataFrame:
    chunk_id = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    columns = ["value", "_metadata.file_path", "_metadata.file_size", chunk_id]
    return (
        spark.read.text(path, lineSep=separator)
        .select(columns)
        .toDF("text", "file", "file_size", "piece")
    )


def _count_characters(text: Column | str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _merge_chunks(
    chunks: OrderedGroups,
    starts_segment: Column,
    text: Column,
    separator: str,
    **aggregates: Column
) -> DataFrame:
    """Concatenate consecutive chunks into one `text` per segment, identified by its first chunk's `piece`."""
    segmented_df = chunks.with_columns(
        stretch=running_sum(starts_segment.cast("int"))
    ).rows
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", text.alias("text"))))
    return segmented_df.groupBy("file", "stretch").agg(
        F.min("piece").alias("piece"),
        F.array_join(sorted_chunks["text"], separator).alias("text"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
