"""Pack vectors into shards of bounded size, and search every corpus shard with every query block.

Neither side is broadcast, so both may be of any size. A task holds one query block and a few
shards, and emits only each query's top matches within those shards.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from onefold.llm.arrays import is_run_start, concat_ranges
from onefold.llm.tasks import Batches, map_groups, assign_shard
from onefold.operators.ranking import top_n_per_key
from onefold.session import get_shuffle_partitions
from onefold.sources.scratch import materialize

QUERY_BLOCK_ROWS = 2048
_SHARDS_PER_SEARCH = 3

Arrays = dict[str, np.ndarray]

# Takes a shard, a query matrix and a count k. Returns the query row index, vector id and score of
# at least the top k matches per query, with ties broken by lowest id.
ShardSearch = Callable[
    [Arrays, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized table with a `shard` number below `count` and a `payload` of named arrays in each row."""

    table: DataFrame
    count: int
    component_type: DataType


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping rows where either is null or a component is null or non-finite."""
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return vectors.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def build_sharded_index(
    vectors: DataFrame, rows_per_shard: int, index: Callable[[Arrays], Arrays] = dict
) -> ShardedIndex:
    """Partition vectors into shards of about `rows_per_shard`, and store `index` applied to their `ids` and `vectors`.

    Rows are deduplicated by id, keeping the vector that sorts first. Short vectors are zero-padded.
    """
    num_shards = max(math.ceil(vectors.count() / rows_per_shard), 1)
    sharded = vectors.withColumn("shard", assign_shard("vec_id", num_shards))
    serialize = partial(_serialize_shard, index)
    num_tasks = _compute_task_count(vectors, num_shards)
    table = map_groups(
        sharded,
        ["shard"],
        ["vec_id", "embedding"],
        serialize,
        "shard int, payload binary",
        num_tasks,
    )
    return ShardedIndex(
        materialize(table), num_shards, vectors.schema["embedding"].dataType.elementType
    )


def search_top_k(
    queries: ShardedIndex, corpus: ShardedIndex, search: ShardSearch, k: int
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` matches, excluding its own id."""
    num_buckets = math.ceil(corpus.count / _SHARDS_PER_SEARCH)

    def replicate(side: ShardedIndex, num_copies: int) -> DataFrame:
        return side.table.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1).cast("long")))
        )

    shard = F.col("shard").cast("long")
    copy = F.col("copy")
    query_side = replicate(queries, num_buckets).select(
        shard * num_buckets + copy, F.lit(0), "payload"
    )
    corpus_side = replicate(corpus, queries.count).select(
        copy * num_buckets + shard % num_buckets, F.lit(1), "payload"
    )
    search_groups = query_side.union(corpus_side).toDF("meeting", "side", "payload")
    schema = f"query_id long, vec_id long, score {corpus.component_type.simpleString()}"
    num_tasks = _compute_task_count(search_groups, queries.count * num_buckets)
    matches = map_groups(
        search_groups,
        ["meeting"],
        ["side"],
        partial(_search_shard_group, search, k),
        schema,
        num_tasks,
    )
    ranked = top_n_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compute_task_count(rows: DataFrame, num_groups: int) -> int:
    return min(num_groups, 4 * get_shuffle_partitions(rows.sparkSession))


def _serialize_shard(
    index: Callable[[Arrays], Arrays], rows: pa.RecordBatch
) -> Batches:
    rows = rows.filter(is_run_start(rows["vec_id"].to_numpy()))
    lengths = rows["embedding"].value_lengths().to_numpy()
    components = rows["embedding"].flatten().to_numpy()
    vectors = np.zeros((len(rows), lengths.max(initial=1)), components.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components
    payload = io.BytesIO()
    np.savez(payload, **index({"ids": rows["vec_id"].to_numpy(), "vectors": vectors}))
    yield pa.record_batch({"shard": rows["shard"][:1], "payload": [payload.getvalue()]})


def _search_shard_group(
    search: ShardSearch, k: int, meeting: pa.RecordBatch
) -> Batches:
    if meeting["side"].to_pylist()[:2] != [0, 1]:
        return
    deserialized = (
        dict(np.load(io.BytesIO(payload.as_py()))) for payload in meeting["payload"]
    )
    query_block = next(deserialized)
    shard_results = []
    for shard in deserialized:
        dim = shard["vectors"].shape[1]
        queries = np.pad(
            query_block["vectors"],
            ((0, 0), (0, max(dim - query_block["vectors"].shape[1], 0))),
        )[:, :dim]
        shard_results.append(search(shard, queries, k + 1))
    rows, ids, scores = map(np.concatenate, zip(*shard_results))

    non_self = np.flatnonzero(query_block["ids"][rows] != ids)
    order = non_self[np.lexsort((ids[non_self], -scores[non_self], rows[non_self]))]
    top_k = order[concat_ranges(0, np.bincount(rows[order])) < k]
    yield pa.record_batch(
        {
            "query_id": query_block["ids"][rows[top_k]],
            "vec_id": ids[top_k],
            "score": scores[top_k],
        }
    )
