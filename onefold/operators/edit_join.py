"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

Strings are compared directly only in buckets where one side is small. Oversized buckets are split
without losing matches: if a string is divided into k + 1 segments, k edits must leave one segment
intact in the other string, at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2012). Strings that share a segment form a smaller bucket, and their remainders are still within
k edits, so a bucket that is still oversized (e.g. for a very common surname) is split again.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.operators.pairs import tiled_join
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join
from onefold.sources.scratch import materialize, materialize_with_metric

# Shuffling a row costs about this many comparisons, and a split multiplies a bucket's rows by up to
# (k + 1)^2. Splitting therefore pays off once both sides exceed this value times (k + 1)^2 rows.
COMPARISONS_PER_SHUFFLED_ROW = 32

# A bucket that is large on only one side is partitioned into tiles of this many rows.
TILE_SIZE = 1024


@dataclass(frozen=True)
class AbsoluteEditTolerance:
    """Match strings whose edit distance is at most `count`."""

    count: int

    def edits(self, longer_length: Column) -> Column:
        return F.lit(self.count)

    def longest_partner(self, length: Column) -> Column:
        return length + self.count


@dataclass(frozen=True)
class RelativeEditTolerance:
    """Allow one edit per `characters` characters of the longer string. `characters` must be at least 2."""

    characters: int

    def edits(self, longer_length: Column) -> Column:
        return F.floor(longer_length / self.characters).cast("int")

    def longest_partner(self, length: Column) -> Column:
        return F.floor(length * self.characters / (self.characters - 1)).cast("int")


# For a given length, `edits` is the maximum edit distance and `longest_partner` the maximum length of a match.
Tolerance = AbsoluteEditTolerance | RelativeEditTolerance


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[str],
    text_cols: tuple[str, str],
    tolerance: Tolerance,
    split_cost: float = COMPARISONS_PER_SHUFFLED_ROW,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Join rows that have equal `blocking_keys` and whose `text_cols` are within the edit tolerance.

    The result has the columns of both sides plus `distance`, the number of code point insertions,
    deletions and substitutions. Rows with a null text or blocking key never match. The two sides must
    not share column names other than the blocking keys. Splitting cannot separate identical strings,
    so deduplicate each side to at most a few rows per block and text, and join details back afterwards.
    """
    blocking_keys, tile_cols = list(blocking_keys), ["left_tiles", "right_tiles"]

    def match_within_buckets(df: DataFrame) -> DataFrame:
        left_entries = df.filter("_is_left").selectExpr(
            "_bucket", *tile_cols, "_letters AS _left", *left.columns
        )
        right_entries = df.filter("NOT _is_left").selectExpr(
            "_bucket", *tile_cols, "_letters AS _right", *right.columns
        )
        pairs = tiled_join(
            left_entries, right_entries, ["_bucket", *blocking_keys], text_cols
        )
        return _filter_by_edit_distance(pairs, text_cols, tolerance).drop(
            "_bucket", "_left", "_right"
        )

    combined = union_by_name(
        [
            left.withColumn("_is_left", F.lit(True)),
            right.withColumn("_is_left", F.lit(False)),
        ]
    )
    text = F.coalesce(*text_cols)
    non_null = combined.dropna(subset=blocking_keys).filter(F.isnotnull(text))
    entries = materialize(
        non_null.withColumn("_letters", _character_signature(text))
    ).withColumns(
        {
            "_bucket": F.xxhash64(*blocking_keys),
            "_rest": text,
            "_edits": tolerance.edits(F.length(text)),
        }
    )
    matches = []
    while True:
        large_buckets, needs_split = materialize_with_metric(
            _find_large_buckets(entries, split_cost, tile_size), F.bool_or("_crowded")
        )
        with_tile_counts = salted_join(
            entries, large_buckets, ["_bucket"], "left"
        ).fillna(1, tile_cols)
        matches.append(
            match_within_buckets(with_tile_counts.filter("_crowded IS NOT TRUE"))
        )
        if not needs_split:
            break
        oversized = (
            with_tile_counts.filter("_crowded")
            .select(entries.columns)
            .hint("rebalance")
        )
        entries = materialize(
            _split_by_length(oversized, tolerance)
            if len(matches) == 1
            else _split_by_segment(oversized)
        )

    # Only matches from split buckets can contain duplicates.
    unsplit_matches, *split_matches = matches
    return (
        unsplit_matches.unionByName(union_by_name(split_matches).distinct())
        if split_matches
        else unsplit_matches
    )


def _find_large_buckets(
    entries: DataFrame, split_cost: float, tile_size: int
) -> DataFrame:
    """Return buckets that need tiling or splitting (`_crowded`: large on both sides, with strings long enough to segment)."""
    bucket_stats = entries.groupBy("_bucket").agg(
        F.expr("count_if(_is_left) AS lefts"),
        F.expr("count_if(NOT _is_left) AS rights"),
        F.expr("min(_edits) + 1 AS segments"),
        F.expr("max(if(_is_left, 0, length(_rest))) AS characters"),
    )
    exceeds_split_threshold = (
        F.least("lefts", "rights") > F.pow("segments", 2) * split_cost
    )
    buckets = bucket_stats.select(
        "_bucket",
        (exceeds_split_threshold & (F.col("characters") >= F.col("segments"))).alias(
            "_crowded"
        ),
        F.ceil(F.col("lefts") / tile_size).alias("left_tiles"),
        F.ceil(F.col("rights") / tile_size).alias("right_tiles"),
    )
    return buckets.filter("_crowded OR left_tiles > 1 OR right_tiles > 1")


def _character_signature(text: Column) -> Column:
    """Return the string's `length` and a bitmask (`bits`) of which of 32 character classes occur, and which repeat."""

    def add_character(acc: Column, character: Column) -> Column:
        class_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(character) % 32
        )
        return acc.bitwiseOR(class_bit).bitwiseOR(
            F.shiftleft(acc.bitwiseAND(class_bit), 32)
        )

    bitmask = F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), add_character)
    return F.struct(
        F.length(text).alias("length"),
        F.when(text == "", 0).otherwise(bitmask).alias("bits"),
    )


def _filter_by_edit_distance(
    pairs: DataFrame, text_cols: tuple[str, str], tolerance: Tolerance
) -> DataFrame:
    """Keep the pairs within the tolerance and add their `distance`.

    An edit removes and adds at most one character, so character counts prune most pairs cheaply.
    """
    max_edits = tolerance.edits(F.greatest("_left.length", "_right.length"))
    lower_bound = F.expr(
        "greatest(abs(_left.length - _right.length),"
        " bit_count(_left.bits & ~_right.bits), bit_count(_right.bits & ~_left.bits))"
    )
    # `levenshtein` exits early and returns -1 once the threshold is exceeded.
    distance = F.when(
        lower_bound <= max_edits,
        F.call_function("levenshtein", *map(F.col, text_cols), max_edits),
    )
    return pairs.withColumn("distance", distance).filter("distance >= 0")


def _split_by_length(entries: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Split buckets by right string length and allowed edits, which together determine the segment boundaries."""
    length = F.length("_rest")
    match_length = F.col("_partner")
    match_lengths = F.sequence(
        F.greatest(length - tolerance.edits(length), F.lit(0)),
        tolerance.longest_partner(length),
    )
    left_entries = (
        entries.filter("_is_left")
        .withColumn("_partner", F.explode(match_lengths))
        .withColumns(
            {
                "_length": match_length,
                "_edits": tolerance.edits(F.greatest(length, match_length)),
            }
        )
        .drop("_partner")
    )
    edit_limits = F.sequence(
        tolerance.edits(length), tolerance.edits(tolerance.longest_partner(length))
    )
    right_entries = (
        entries.filter("NOT _is_left")
        .withColumn("_length", length)
        .withColumn("_edits", F.explode(edit_limits))
    )
    return left_entries.unionByName(right_entries).withColumn(
        "_bucket", F.xxhash64("_bucket", "_length", "_edits")
    )


def _split_by_segment(entries: DataFrame) -> DataFrame:
    """Split buckets by right string segment, replicating each left string for every possible segment position.

    If segment i is the intact one, at most i edits precede it and at most k - i follow it, which
    bounds how far it can shift.
    """
    segments = entries.withColumn(
        "_segment", F.expr("explode(sequence(0, _edits))")
    ).selectExpr(
        "*",
        "int(_segment * _length DIV (_edits + 1)) AS _start",
        "int((_segment + 1) * _length DIV (_edits + 1)) AS _end",
        "length(_rest) - _length AS _growth",
        "_edits - _segment AS _edits_after",
    )
    shift_bounds = segments.selectExpr(
        "*",
        "if(_is_left, greatest(-_segment, _growth - _edits_after, -_start), 0) AS _back",
        "if(_is_left, least(_segment, _growth + _edits_after, length(_rest) - _end), 0) AS _ahead",
    )
    shifted = shift_bounds.filter("_back <= _ahead").withColumn(
        "_shift", F.explode(F.sequence("_back", "_ahead"))
    )
    segment_text = F.expr("substring(_rest, _start + _shift + 1, _end - _start)")
    return shifted.withColumns(
        {
            "_bucket": F.xxhash64("_bucket", "_segment", segment_text),
            "_rest": F.expr(
                "concat(left(_rest, _start + _shift), substring(_rest, _end + _shift + 1))"
            ),
            "_length": F.expr("_length - (_end - _start)"),
        }
    ).select(entries.columns)
