"""Mix sources to target weights, with Efraimidis-Spirakis sampling for the final partial epoch.

A source whose target is 2.4 times its size contributes every document twice, plus a sample of 0.4
times its word count. For that sample, each document gets an exponential random key divided by its
quality. Selecting documents in ascending key order is weighted sampling without replacement, and
the cumulative word count determines the cutoff. For a large source, the sort and running sum are
distributed across many tasks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import list_sums, is_run_start, offsets_to_parent_indices
from onefold.llm.tasks import broadcast_if_small, map_texts, struct_array
from onefold.llm.words import split_on_whitespace
from onefold.operators.numbering import number_rows_in_order
from onefold.operators.skew import salted_join
from onefold.operators.windows import build_ordered_groups, running_sum
from onefold.sources.scratch import materialize, materialize_with_count

# Matches letters, optionally joined by hyphens or apostrophes and surrounded by typical prose punctuation.
_PROSE_WORD = (
    r"""^["'(\p{Pi}¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]?$"""
)

_MIN_QUALITY = 1e-9


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered_sources = number_rows_in_order(
        sources, [F.isnull("source"), F.col("source")], "place"
    ).rows
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered_sources.select(
        "source",
        weights[((F.col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    The budget is `budget_share` times the total word count, allocated to sources by `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and the excess
    is redistributed to the other sources by weight. A source misses its target by at most half a
    document. `quality` is the sampling weight for the partial epoch and defaults to the fraction of
    a text's words that look like prose.

    Returns `doc_id`, `source`, `size` (in words), `source_size`, `target`, `copies`, `taken` (words
    selected) and `fingerprint` (part of the join key in `apply_mix`). A null source is treated as a
    separate source. Sources without a positive weight and texts without words get no copies.
    Documents with null or non-positive quality are sampled last. Rows with the same id, source and
    text share one plan row, whose `copies` applies to each of them. The plan is deterministic for a
    given seed, regardless of partitioning or row order.
    """
    text_stats = map_texts(_compute_text_stats, "size long, quality double")
    sampling_weight = F.nanvl(
        (text_stats["quality"] if quality is None else quality).cast("double"),
        F.lit(0.0),
    )
    doc_stats = docs.select(
        "doc_id",
        _source_join_key(),
        _fingerprint(),
        text_stats["size"].alias("size"),
        sampling_weight.alias("quality"),
    )
    unique_docs = doc_stats.groupBy("origin", "doc_id", "fingerprint", "size")
    unique_docs = materialize(
        unique_docs.agg(F.sum("size").alias("words"), F.max("quality").alias("quality"))
    )
    targets = _allocate_source_targets(unique_docs, weights, budget_share, max_epochs)

    uniform = (
        F.shiftrightunsigned(F.xxhash64("fingerprint", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    keyed_docs = unique_docs.withColumn(
        "key", -F.log(uniform) / F.greatest("quality", F.lit(_MIN_QUALITY))
    )
    ordered_groups = build_ordered_groups(
        keyed_docs, ["origin"], ["key", "doc_id", "fingerprint"]
    )
    running_totals = ordered_groups.with_columns(
        words_so_far=running_sum(F.col("words"))
    ).rows

    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    is_sampled = F.col("words_so_far") - F.col("words") / 2 <= F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = (
        F.when(F.col("size") > 0, full_epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return salted_join(
        running_totals, targets, ["origin"], skewed_like=unique_docs
    ).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("words")).alias("taken"),
        "fingerprint",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in `plan`, preserving all columns."""
    join_key = F.struct("doc_id", "fingerprint").alias("key")
    copy_counts, num_selected = materialize_with_count(
        plan.filter("copies > 0").select(join_key, "copies")
    )
    keyed_docs = docs.select(
        F.struct("doc_id", _fingerprint()).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(broadcast_if_small(copy_counts, num_selected), "key").select(
        F.inline(F.array_repeat("row", "copies"))
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _fingerprint() -> Column:
    return F.xxhash64("doc_id", "source", F.isnull("source"), "text").alias(
        "fingerprint"
    )


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    """Return each text's word count and smoothed fraction of prose words that do not repeat the previous word."""
    words = split_on_whitespace(texts)
    is_prose = pc.match_substring_regex(words.spellings, _PROSE_WORD).to_numpy(
        zero_copy_only=False
    )[words.codes]
    is_not_repeat = is_run_start(words.codes) | is_run_start(
        offsets_to_parent_indices(words.offsets)
    )
    word_counts = np.diff(words.offsets)
    return struct_array(
        size=word_counts,
        quality=(list_sums(is_prose & is_not_repeat, words.offsets) + 1)
        / (word_counts + 2),
    )


def _allocate_source_targets(
    unique_docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling and return `origin`, `source_size` and `target`.

    The number of words per unit of weight is raised until no additional source reaches its cap.
    """
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = unique_docs.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )

    word_cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        remaining_words_expr = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, word_cap).otherwise(0)
        )
        uncapped_weight_expr = F.sum(F.when(~is_capped, F.col("weight")))
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_words_expr, uncapped_weight_expr
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(F.col("weight") * words_per_weight, word_cap).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped
