"""Approximate nearest neighbour search by inner product, using a robust-pruned directed graph per shard.

The graph is built in batches following Subramanya et al., "DiskANN" (2019): a greedy search finds
candidate neighbours for each new node, pruning keeps those in diverse directions, and each selected
neighbour gets a reverse edge. Distances are computed on the transformed points x / |x|^2, which makes
the graph suitable for inner product search regardless of vector norms (Zhou et al., 2019).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import lengths_to_offsets, concat_ranges, sorted_distinct
from onefold.llm.vector_shards import (
    QUERY_BLOCK_ROWS,
    Arrays,
    ShardedIndex,
    search_top_k,
    filter_finite_vectors,
    build_sharded_index,
)

_ENTRY_NODES = 32
_SEARCH_BATCH_SIZE = 128
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True)
class GraphIndexConfig:
    """Build parameters for the graph index.

    Pruning limits a node to `degree` edges, and 50% more may accumulate before it is pruned again.
    An edge is dropped if a selected neighbour is `alpha` times closer to its target. The search for
    a new node returns `build_width` candidate neighbours.
    """

    shard_rows: int = 4096
    degree: int = 32
    alpha: float = 1.2
    build_width: int = 48
    seed: int = 0


def build_graph_index(
    vectors: DataFrame, shape: GraphIndexConfig = GraphIndexConfig()
) -> ShardedIndex:
    """Build a graph index over all valid rows. The index is materialized and reusable across searches.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite component.
    Duplicate ids keep their smallest vector, and shorter vectors are zero-padded.
    """
    return build_sharded_index(
        _filter_valid_vectors(vectors), shape.shard_rows, partial(_index_shard, shape)
    )


def search_graph_index(
    index: ShardedIndex, queries: DataFrame, k: int = 20, beam_width: int = 64
) -> DataFrame:
    """Return up to `k` best matches found per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Scores are exact double-precision inner products. Ties go to the lower id, and a query never matches
    its own id. Invalid queries return no rows. A wider beam improves recall but is slower.
    """
    return search_top_k(
        build_sharded_index(_filter_valid_vectors(queries), QUERY_BLOCK_ROWS),
        index,
        partial(_search_shard, beam_width),
        k,
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    width: int,
):
    """Return the `width` visited nodes with the largest inner product for each query, best first.

    The last row of `points` and `edges` is a sentinel. Its index pads adjacency lists and the result.
    """
    sentinel = len(points) - 1
    query_indices = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(points)), bool)
    visited[:, entry_nodes] = visited[:, sentinel] = True
    visited = visited.ravel()
    beam = np.full((len(queries), width), sentinel, edges.dtype)
    scores = np.full(beam.shape, -np.inf)
    is_open = np.zeros(beam.shape, bool)

    candidates = np.broadcast_to(entry_nodes, (len(queries), len(entry_nodes)))
    while candidates.size or is_open.any():
        products = (points.take(candidates, axis=0) @ queries[:, :, None])[:, :, 0]
        scores = np.hstack(
            [scores, np.where(candidates == sentinel, -np.inf, products)]
        )
        top_indices = query_indices, np.argsort(-scores, axis=1)[:, :width]
        beam = np.hstack([beam, candidates])[top_indices]
        scores = scores[top_indices]
        is_open = np.hstack([is_open, candidates != sentinel])[top_indices]

        to_expand = (
            query_indices,
            np.argsort(~is_open, axis=1, kind="stable")[:, :_EXPANSION_BATCH_SIZE],
        )
        unvisited_neighbours = []
        for nodes in np.where(is_open[to_expand], beam[to_expand], sentinel).T:
            flat_indices = query_indices * len(points) + edges[nodes]
            unvisited_neighbours.append(
                np.where(visited[flat_indices], sentinel, edges[nodes])
            )
            visited[flat_indices] = True
        is_open[to_expand] = False
        candidates = np.sort(np.hstack(unvisited_neighbours), axis=1)
        candidates = candidates[
            :, : np.count_nonzero(candidates.min(axis=0) != sentinel)
        ]
    return beam


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
):
    """Select up to `degree` of each node's distinct candidates, as a sentinel-padded adjacency list.

    From nearest to farthest, a candidate is selected unless an already selected one is closer to it
    than the node is. A second pass relaxes this rule by `alpha` to fill the remaining slots.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))[:, None]
    offsets = points.take(candidates, axis=0) - points[nodes, None]
    products = offsets @ offsets.transpose(0, 2, 1)
    is_valid = (candidates != sentinel) & (candidates != nodes[:, None])
    sq_dist_to_node = np.where(is_valid, products.diagonal(axis1=1, axis2=2), np.inf)

    sq_dist_to_selected = np.full(candidates.shape, np.inf)
    selected = np.zeros(candidates.shape, bool)
    for relaxation in (1.0, alpha**2):
        while True:
            eligible_sq_dist = np.where(
                ~selected & (relaxation * sq_dist_to_selected > sq_dist_to_node),
                sq_dist_to_node,
                np.inf,
            )
            active = np.flatnonzero(
                (eligible_sq_dist.min(axis=1) < np.inf)
                & (selected.sum(axis=1) < degree)
            )
            if not len(active):
                break
            nearest = active, eligible_sq_dist[active].argmin(axis=1)
            selected[nearest] = True
            sq_dist_to_nearest = (
                sq_dist_to_node[active]
                + sq_dist_to_node[nearest][:, None]
                - 2 * products[nearest]
            )
            sq_dist_to_selected[active] = np.minimum(
                sq_dist_to_selected[active], sq_dist_to_nearest
            )
    return np.where(selected, candidates, sentinel)[
        rows, np.argsort(~selected, axis=1, kind="stable")[:, :degree]
    ]


class _Graph:
    """An incrementally built graph whose first nodes are the entry points for every search."""

    def __init__(self, points: np.ndarray, shape: GraphIndexConfig):
        self._shape, self._nowhere = shape, len(points)
        self._points = np.pad(points, ((0, 1), (0, 0)))
        # With this extra component, maximizing the inner product with (x, 1) minimizes the distance to x.
        self._lifted = np.column_stack(
            [self._points, -0.5 * (self._points**2).sum(axis=1)]
        )
        self.entries = np.arange(min(_ENTRY_NODES, len(points)), dtype=np.int32)
        self.edges = np.full(
            (len(points) + 1, shape.degree + (shape.degree + 1) // 2),
            self._nowhere,
            np.int32,
        )
        self._prune(self.entries, np.tile(self.entries, (len(self.entries), 1)))

    def insert(self, nodes: np.ndarray) -> None:
        queries = np.column_stack([self._points[nodes], np.ones(len(nodes))])
        candidates = beam_search(
            self._lifted, self.edges, self.entries, queries, self._shape.build_width
        )
        # Entry points are always candidates, so a node in a tight cluster gets an edge out of the cluster.
        candidates[candidates < len(self.entries)] = self._nowhere
        self._prune(
            nodes, np.hstack([candidates, np.tile(self.entries, (len(nodes), 1))])
        )
        rows, slots = np.nonzero(self.edges[nodes] != self._nowhere)
        self._add_edges(self.edges[nodes[rows], slots], nodes[rows])

    def reach_every_node(self) -> None:
        """Add entry points until every node is reachable."""
        visited = np.zeros(len(self.edges), bool)
        frontier = self.entries
        visited[self._nowhere] = True
        while not visited.all():
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1].astype(np.int32)
                self.entries = np.append(self.entries, frontier)
            visited[frontier] = True
            frontier = sorted_distinct(self.edges[frontier].ravel())
            frontier = frontier[~visited[frontier]]

    def _add_edges(self, sources: np.ndarray, targets: np.ndarray) -> None:
        order = np.argsort(sources, kind="stable")
        sources, targets = sources[order], targets[order]
        while len(sources):
            slots = (self.edges[sources] != self._nowhere).sum(axis=1) + concat_ranges(
                0, np.bincount(sources)
            )
            fits = slots < self.edges.shape[1]
            self.edges[sources[fits], slots[fits]] = targets[fits]
            sources, targets = sources[~fits], targets[~fits]
            full_nodes = sorted_distinct(sources)
            self._prune(full_nodes, self.edges[full_nodes])

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        neighbours = robust_prune(
            self._points, nodes, candidates, self._shape.degree, self._shape.alpha
        )
        self.edges[nodes] = self._nowhere
        self.edges[nodes, : neighbours.shape[1]] = neighbours


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_zero = filter_finite_vectors(vectors).filter(
        F.exists("embedding", lambda component: component != 0)
    )
    return non_zero.withColumn("embedding", F.col("embedding").cast("array<double>"))


def _index_shard(shape: GraphIndexConfig, shard: Arrays) -> Arrays:
    """Build a graph with one node per distinct vector. Node i maps to the sorted `ids[offsets[i]:offsets[i + 1]]`."""
    vectors, node_indices = np.unique(shard["vectors"], axis=0, return_inverse=True)
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.maximum((scaled**2).sum(axis=1), 1e-100)

    # Half of the entry points are the largest-norm vectors, which top most searches. All other nodes are shuffled.
    sort_keys = np.random.default_rng(shape.seed).random(len(vectors))
    sort_keys[np.argsort(-squared_norms, kind="stable")[: _ENTRY_NODES // 2]] = -1
    order = np.argsort(sort_keys, kind="stable")
    graph = _Graph((scaled / squared_norms[:, None])[order], shape)
    num_inserted = len(graph.entries)
    while num_inserted < len(order):
        batch = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 2, _SEARCH_BATCH_SIZE), len(order)),
        )
        graph.insert(batch)
        num_inserted += len(batch)
    graph.reach_every_node()

    node_indices = np.argsort(order)[node_indices]
    return {
        "vectors": np.pad(vectors[order], ((0, 1), (0, 0))),
        "edges": graph.edges,
        "entries": graph.entries,
        "ids": shard["ids"][np.argsort(node_indices, kind="stable")],
        "offsets": lengths_to_offsets(
            np.bincount(node_indices, minlength=len(order) + 1)
        ),
    }


def _search_shard(
    width: int, shard: Arrays, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    results = []
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = queries[start : start + _SEARCH_BATCH_SIZE]
        nodes = beam_search(
            shard["vectors"], shard["edges"], shard["entries"], batch, max(width, 2 * k)
        )[:, : 2 * k]
        # Sum left to right so that identical vectors get identical scores in every shard.
        scores = np.cumsum(shard["vectors"][nodes] * batch[:, None], axis=2)[
            :, :, -1
        ].ravel()
        query_indices = np.repeat(start + np.arange(len(batch)), nodes.shape[1])
        id_counts = np.minimum(np.diff(shard["offsets"])[nodes.ravel()], k)
        ids = shard["ids"][concat_ranges(shard["offsets"][nodes.ravel()], id_counts)]
        results.append(
            (np.repeat(query_indices, id_counts), ids, np.repeat(scores, id_counts))
        )
    return tuple(map(np.concatenate, zip(*results)))
