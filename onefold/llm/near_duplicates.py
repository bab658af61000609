"""Group near-duplicate documents using HyperMinHash LSH, sketch-based filtering and exact Jaccard verification.

1. Documents with identical shingle sets are linked up front, and only the lowest id continues as
   their representative.
2. Each band of a sketch maps to an LSH bucket. Buckets with the same lowest document id (the pivot)
   form one neighbourhood, so documents that share many bands are compared only once or a few times.
3. Each neighbourhood is partitioned into tiles of bounded size that all include the pivot. Within a
   tile, the Jaccard estimate selects candidate pairs, and only their texts are fetched and compared.
   A tile emits a spanning forest rather than all matching pairs, so a group of near duplicates of
   any size is connected in linear work.
4. If a multi-tile neighbourhood still has several connected components, each document outside the
   largest is compared with all the others, tile by tile. No pair that shares a band is missed,
   regardless of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.llm import hyperminhash
from onefold.llm.arrays import list_sums, lengths_to_offsets
from onefold.llm.columns import sanitize_text
from onefold.llm.shingles import hash_shingles, dictionary_encode_shingles
from onefold.llm.tasks import (
    Batches,
    broadcast_if_small,
    map_groups,
    map_texts,
    assign_shard,
    struct_array,
)
from onefold.operators.components import connected_components
from onefold.operators.pairs import filter_multi_value_groups
from onefold.operators.skew import salted_join
from onefold.session import get_shuffle_partitions
from onefold.sources.scratch import materialize, materialize_with_count

# Prune a pair only if its Jaccard estimate is more than this many standard errors below the threshold.
_SAFETY_SIGMAS = 5

# Approximate number of shingles a task holds per tile. Tiles of long documents therefore have fewer rows.
_TILE_SHINGLES = 1_000_000

# Row roles in a tile: peers are compared with all other rows, probes only with targets, and targets never initiate.
_PEER, _PROBE, _TARGET = 0, 1, 2
_TILE = ["pivot", "tile"]


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `percent` percent. LSH banding misses a pair exactly at the threshold with probability
    `miss_rate`, and more similar pairs far less often. `tile_size` only sets the size of a unit of work.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 2e-6
    tile_size: int = 512


def find_near_duplicate_groups(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the component) and `kept`
    (whether that id is the row's own).

    Text is split on ASCII whitespace, with A to Z lowercased. Rows with a null id, null text or no
    words are never linked and are kept. Rows that share an id are treated as one document with the
    edges of all their texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signature = map_texts(
        partial(_compute_signatures, likeness),
        "n_shingles long, digest binary, registers binary",
    )
    sketches = materialize(
        texts.select("doc_id", signature.alias("sketch")).select("doc_id", "sketch.*")
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest", "n_shingles", "registers")
    representatives = materialize(
        representatives.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    duplicate_digests = representatives.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("low")
    )
    exact_match_edges = salted_join(
        valid_sketches.select("digest", "doc_id"), duplicate_digests, ["digest"]
    ).select("low", "doc_id")

    members = _build_neighbourhoods(representatives, likeness)
    tile_counts = members.groupBy("pivot").agg(
        _compute_tile_count(F.count("*"), F.sum("n_shingles"), likeness).alias("tiles")
    )
    multi_tile_pivots, num_multi_tile = materialize_with_count(
        tile_counts.filter("tiles > 1")
    )
    components = connected_components(
        _find_verified_edges(
            _assign_tiles(members, multi_tile_pivots), texts, likeness
        ).union(exact_match_edges)
    )
    components = components.select(F.col("node").alias("doc_id"), "component")
    if num_multi_tile:
        components = _merge_components_across_tiles(
            salted_join(members, multi_tile_pivots, ["pivot"]),
            components,
            texts,
            likeness,
        )

    labelled_docs = _with_component(sketches.select("doc_id", "n_shingles"), components)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component"))
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Rows that share that id are deduplicated to one row. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicate_groups(docs, likeness)
        .dropna(subset=["doc_id"])
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids, num_ids = materialize_with_count(
        id_counts.filter("NOT kept OR count > 1").drop("count")
    )
    nested_docs = docs.select("doc_id", F.struct("*").alias("row"))
    unique_docs = nested_docs.join(
        broadcast_if_small(duplicate_ids, num_ids), "doc_id", "left_anti"
    )
    repeated_kept_ids, num_ids = materialize_with_count(duplicate_ids.filter("kept"))
    if num_ids:
        repeated_docs = nested_docs.join(
            broadcast_if_small(repeated_kept_ids, num_ids), "doc_id", "left_semi"
        )
        unique_docs = unique_docs.union(
            repeated_docs.groupBy("doc_id").agg(
                F.min_by("row", F.xxhash64(F.to_json("row")))
            )
        )
    return unique_docs.select("row.*")


def _build_neighbourhoods(
    representatives: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Pair each `pivot` with the sketch of every document in its LSH buckets, including its own."""
    num_bands, rows_per_band = hyperminhash.choose_bands(
        likeness.percent / 100, likeness.miss_rate
    )
    banded_sketches = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    buckets = banded_sketches.select(
        "doc_id",
        hyperminhash.band_key(F.col("registers"), F.col("band"), rows_per_band).alias(
            "bucket"
        ),
    )
    shared_buckets = filter_multi_value_groups(
        materialize(buckets), ["bucket"], "doc_id"
    )
    members = shared_buckets.select(F.col("lowest").alias("pivot"), "doc_id").distinct()
    return materialize(
        members.join(
            representatives.select("doc_id", "n_shingles", "registers"), "doc_id"
        )
    )


def _compute_tile_count(
    num_docs: Column, num_shingles: Column, likeness: NearDuplicateConfig
) -> Column:
    return F.least(
        num_docs,
        F.ceil(
            F.greatest(num_docs / likeness.tile_size, num_shingles / _TILE_SHINGLES)
        ),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _assign_tiles(members: DataFrame, multi_tile_pivots: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood and replicate the pivot to every tile."""
    with_tile_counts = salted_join(
        members, multi_tile_pivots, ["pivot"], "left"
    ).fillna({"tiles": 1})
    assigned_tile = F.array(assign_shard("doc_id", F.col("tiles")))
    tile_ids = F.when(F.expr("doc_id = pivot"), _index_range("tiles")).otherwise(
        assigned_tile
    )
    return with_tile_counts.withColumn("tile", F.explode(tile_ids)).withColumns(
        {"role": F.lit(_PEER), "component": F.col("doc_id")}
    )


def _merge_components_across_tiles(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    likeness: NearDuplicateConfig,
) -> DataFrame:
    """Compare cross-tile pairs that are not yet connected and return the updated components."""
    members = materialize(_with_component(members, components))
    component_sizes = members.groupBy("pivot", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(F.struct("n", "component", "shingles"))
    num_probe_tiles = _compute_tile_count(
        F.sum("n") - largest["n"], F.sum("shingles") - largest["shingles"], likeness
    )
    multi_component_pivots = component_sizes.groupBy("pivot").agg(
        largest["component"].alias("largest"), num_probe_tiles.alias("probe_tiles")
    )
    multi_component_pivots, num_multi_component = materialize_with_count(
        multi_component_pivots.filter("probe_tiles > 0")
    )
    if not num_multi_component:
        return components

    def replicate_to_tiles(
        df: DataFrame, role: int, shard_count_col: str, replica_count_col: str
    ) -> DataFrame:
        grid_coords = {
            shard_count_col: assign_shard("doc_id", F.col(shard_count_col)),
            replica_count_col: F.col("copy"),
        }
        tile = grid_coords["probe_tiles"] * F.col("tiles") + grid_coords["tiles"]
        return df.withColumn(
            "copy", F.explode(_index_range(replica_count_col))
        ).withColumns({"tile": tile, "role": F.lit(role)})

    members = salted_join(members, multi_component_pivots, ["pivot"])
    probes = replicate_to_tiles(
        members.filter("component != largest"), _PROBE, "probe_tiles", "tiles"
    )
    tiles = probes.union(replicate_to_tiles(members, _TARGET, "tiles", "probe_tiles"))
    merged_components = connected_components(
        _find_verified_edges(tiles, texts, likeness)
    ).select("node", "component")
    remapped_components = salted_join(
        components, merged_components.toDF("component", "joined"), ["component"], "left"
    )
    newly_linked = merged_components.toDF("doc_id", "component").join(
        components, "doc_id", "left_anti"
    )
    return remapped_components.select(
        "doc_id", F.coalesce("joined", "component").alias("component")
    ).union(newly_linked)


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return edges between components that share a tile, verified by exact Jaccard similarity."""
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    sort_cols = ["role", "doc_id"]
    tile_sketches = tiles.select(
        *_TILE, "role", "doc_id", "component", "n_shingles", "registers"
    )
    schema = "pivot long, tile long, role int, doc_id long, component long"
    candidates, num_candidates = materialize_with_count(
        map_groups(
            tile_sketches,
            _TILE,
            sort_cols,
            partial(_filter_tile_candidates, likeness),
            schema,
            num_partitions,
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates, num_candidates), "doc_id"
    ).withColumn("text", sanitize_text())
    return map_groups(
        candidate_texts,
        _TILE,
        sort_cols,
        partial(_verify_tile_candidates, likeness),
        "low long, high long",
        num_partitions,
    )


def _compute_signatures(likeness: NearDuplicateConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = hash_shingles(texts, likeness.shingle_words)
    return struct_array(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        registers=pa.array(
            (
                sketch.tobytes()
                for sketch in hyperminhash.compute_sketches(shingle_sets)
            ),
            pa.binary(),
        ),
    )


def _iter_candidates(
    tile: pa.RecordBatch,
    components: np.ndarray,
    sizes: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with its candidates: later rows of similar size that are currently in another component."""
    roles = tile["role"].to_numpy()
    first_target = np.searchsorted(roles, _TARGET)
    for row in range(first_target):
        start = first_target if roles[row] == _PROBE else row + 1
        is_similar_size = 100 * np.minimum(
            sizes[start:], sizes[row]
        ) >= threshold_percent * np.maximum(sizes[start:], sizes[row])
        candidates = start + np.flatnonzero(
            is_similar_size & (components[start:] != components[row])
        )
        if len(candidates):
            yield row, candidates


def _filter_tile_candidates(
    likeness: NearDuplicateConfig, tile: pa.RecordBatch
) -> Batches:
    """Yield the rows that may have a near duplicate in the tile, based on estimated Jaccard similarity."""
    sizes = tile["n_shingles"].to_numpy()
    threshold = likeness.percent / 100
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    sketches = hyperminhash.Sketches(registers, sizes)
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidates(
        tile, tile["component"].to_numpy(), sizes, likeness.percent
    ):
        estimates, bucket_counts = sketches.jaccard(row, candidates)
        possible_matches = candidates[
            estimates
            >= threshold
            - _SAFETY_SIGMAS * np.sqrt(threshold * (1 - threshold) / bucket_counts)
        ]
        is_candidate[possible_matches] = True
        is_candidate[row] |= len(possible_matches) > 0
    if is_candidate.any():
        yield tile.drop_columns(["n_shingles", "registers"]).filter(is_candidate)


def _verify_tile_candidates(
    likeness: NearDuplicateConfig, tile: pa.RecordBatch
) -> Batches:
    """Compare shingle sets exactly and yield an edge from each merged component to the lowest it reaches in the tile."""
    shingle_sets = dictionary_encode_shingles(tile["text"], likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_current_set = np.zeros(
        max(shingles.max(initial=0) for shingles in shingle_sets) + 1, bool
    )
    original_components = tile["component"].to_numpy()
    components = original_components.copy()
    for row, candidates in _iter_candidates(tile, components, sizes, likeness.percent):
        in_current_set[shingle_sets[row]] = True
        is_shared = in_current_set.take(
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        )
        in_current_set[shingle_sets[row]] = False
        intersection_sizes = list_sums(
            is_shared, lengths_to_offsets(sizes[candidates]), np.int64
        )
        matches = candidates[
            (intersection_sizes > 0)
            & (
                100 * intersection_sizes
                >= likeness.percent
                * (sizes[candidates] + sizes[row] - intersection_sizes)
            )
        ]
        if len(matches):
            components_to_merge = components[np.append(matches, row)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    is_relabelled = components != original_components
    if is_relabelled.any():
        yield pa.record_batch(
            {
                "low": components[is_relabelled],
                "high": original_components[is_relabelled],
            }
        )
