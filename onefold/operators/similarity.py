"""Find strings with similar trigram sets using locality-sensitive hashing (LSH).

In each band, a string's signature consists of its trigrams with the lowest hashes (a bottom-k sketch;
see Broder, "On the resemblance and containment of documents", 1997). Strings that share a signature
are candidate pairs, and each pair is verified exactly. False negatives are possible but false
positives are not, and whether a pair is missed depends only on its two strings.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import bind, with_pushdown_barrier
from onefold.operators.skew import salted_join
from onefold.session import estimate_partition_count
from onefold.sources.scratch import materialize, materialize_with_count

# Buckets with more strings than this are compared in tiles of this size. Comparing two fingerprints
# takes only a few instructions, so smaller tiles are not worth replicating to another task.
LARGE_BUCKET_THRESHOLD = 4096

# Approximate number of strings sampled per tile when detecting large buckets.
_SAMPLES_PER_TILE = 32

# Tolerance for floating-point error when comparing against a product.
_EPSILON = 1e-9


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters: trigrams per signature (`width`) and signatures per string (`bands`, an even number).

    Each additional trigram makes a random collision about ten times less likely, but requires more
    bands for the same recall. The defaults miss 1% of pairs that share only 18 of 24 trigrams, and
    fewer for longer or more similar strings.
    """

    width: int = 5
    bands: int = 22

    def signatures(self, text: Column | str) -> Column:
        """Return one signature per band. Each hash ordering yields two bands, one from each end."""

        def hash_both_ends(hashes: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(F.slice(ordered, 1, self.width))
                    for ordered in (hashes, F.reverse(hashes))
                )
            )

        def compute_signatures(trigram_hashes: Column) -> Column:
            def compute_for_seed(seed: Column) -> Column:
                return bind(
                    F.sort_array(
                        F.transform(trigram_hashes, lambda x: F.xxhash64(x, seed))
                    ),
                    hash_both_ends,
                )

            return F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.lit(math.ceil(self.bands / 2))),
                    compute_for_seed,
                )
            )

        return bind(_hashed_trigrams(text), compute_signatures)


def trigrams(text: Column | str) -> Column:
    """Return the distinct substrings of three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3}))."), 1))


def find_similar_pairs(
    texts: DataFrame,
    threshold: float,
    banding: BandingConfig = BandingConfig(),
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return `left`, `right` and their trigram Jaccard `similarity` for pairs at or above the threshold.

    `texts` must have a single column of unique strings. `left` sorts before `right`. The candidates are
    exactly the pairs that share a signature; `crowded_bucket` affects only execution, not the result.
    """
    texts_with_ids, text_count = materialize_with_count(
        texts.toDF("text").withColumn("id", F.monotonically_increasing_id())
    )
    num_partitions = estimate_partition_count(
        texts.sparkSession, text_count * banding.bands
    )

    # Hashing is the expensive step and its input is small, so repartition first for full parallelism.
    fingerprints = texts_with_ids.repartition(num_partitions, "id").withColumn(
        "outline", with_pushdown_barrier(_trigram_fingerprint())
    )
    bucketed = fingerprints.select(
        "id", "outline.*", F.explode(banding.signatures("text")).alias("bucket")
    )
    # Both sides of the self-join reuse this shuffle.
    tiled = _tile_large_buckets(
        bucketed, texts_with_ids, banding, crowded_bucket
    ).repartition(num_partitions, "bucket")
    candidates = (
        _select_join_side(tiled, "a")
        .join(_select_join_side(tiled, "b").hint("merge"), "bucket")
        .filter("a.seat + b.seat = 0")
    )

    pairs = materialize(_prefilter_pairs(candidates, threshold).distinct())
    joined = pairs
    for side in ("low", "high"):
        joined = salted_join(
            joined, texts_with_ids.toDF(f"{side}_text", side), [side], skewed_like=pairs
        )
    return _verify_candidates(joined, threshold)


def _tile_large_buckets(
    bucketed: DataFrame, texts: DataFrame, banding: BandingConfig, tile_size: int
) -> DataFrame:
    """Split each large bucket into one bucket per tile pair. Rows are compared if their `seat` values sum to 0.

    Bucket sizes are estimated from a sample of `texts`. They affect only partitioning, not which pairs are compared.
    """
    fraction = min(1.0, _SAMPLES_PER_TILE / tile_size)
    sampled = texts.sample(fraction, seed=0).select(
        F.explode(banding.signatures("text")).alias("bucket")
    )
    tile_counts = sampled.groupBy("bucket").agg(
        F.ceil(F.count("*") / (fraction * tile_size)).alias("tiles")
    )
    large_buckets, large_bucket_count = materialize_with_count(
        tile_counts.filter("tiles > 1")
    )
    if not large_bucket_count:
        return bucketed.withColumn("seat", F.lit(0))

    with_tile_counts = salted_join(
        bucketed, large_buckets, ["bucket"], "left", skewed_like=sampled
    ).fillna({"tiles": 1})
    replicated = with_tile_counts.selectExpr(
        "*",
        "pmod(xxhash64(id), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    tile_pair_key = F.xxhash64(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    )
    tiled = replicated.withColumns(
        {"bucket": tile_pair_key, "seat": F.col("own") - F.col("other")}
    )
    return tiled.select(*bucketed.columns, "seat")


def _hashed_trigrams(text: Column | str) -> Column:
    return F.transform(trigrams(text), lambda trigram: F.xxhash64(trigram))


def _trigram_fingerprint() -> Column:
    """Return the trigram count (`size`) and a 128-bit fingerprint (`even`, `odd`) in which each trigram flips one bit."""

    def build_bitmask(trigram_hashes: Column, parity: int) -> Column:
        def flip_bit(acc: Column, trigram_hash: Column) -> Column:
            bit = (trigram_hash.bitwiseAND(1) == parity).cast("bigint")
            position = F.shiftright(trigram_hash, 1).bitwiseAND(63).cast("int")
            return acc.bitwiseXOR(F.call_function("shiftleft", bit, position))

        return F.aggregate(trigram_hashes, F.lit(0).cast("bigint"), flip_bit)

    def build_fingerprint(trigram_hashes: Column) -> Column:
        return F.struct(
            F.size(trigram_hashes).alias("size"),
            build_bitmask(trigram_hashes, 0).alias("even"),
            build_bitmask(trigram_hashes, 1).alias("odd"),
        )

    return bind(_hashed_trigrams("text"), build_fingerprint)


def _select_join_side(df: DataFrame, alias: str) -> DataFrame:
    return df.select(
        "bucket", F.struct("id", "size", "even", "odd", "seat").alias(alias)
    )


def _prefilter_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return id pairs with `a.id < b.id`, pruning those whose fingerprints differ too much to meet the threshold."""
    hamming_distance = F.expr("bit_count(a.even ^ b.even) + bit_count(a.odd ^ b.odd)")
    max_distance = (
        F.expr("a.size + b.size") * (1 - threshold) / (1 + threshold) + _EPSILON
    )
    return pairs.filter(
        F.expr("a.id < b.id") & (hamming_distance <= max_distance)
    ).selectExpr("a.id AS low", "b.id AS high")


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    text_cols = ("low_text", "high_text")
    ordered = candidates.select(
        F.least(*text_cols).alias("left"), F.greatest(*text_cols).alias("right")
    )
    with_trigrams = ordered.withColumns(
        {"_left": trigrams("left"), "_right": trigrams("right")}
    )
    with_overlap = with_trigrams.withColumn(
        "_common",
        with_pushdown_barrier(F.array_size(F.array_intersect("_left", "_right"))),
    )
    jaccard = F.expr("try_divide(_common, size(_left) + size(_right) - _common)")
    scored = with_overlap.select("left", "right", jaccard.alias("similarity"))
    return scored.filter(F.col("similarity") >= threshold)
