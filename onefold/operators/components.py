"""Connected components by iterative graph contraction, similar to Boruvka's algorithm.

In each iteration, every node points to its neighbour with the lowest hash and merges into that neighbour
or that neighbour's own target. Only the edges between merged nodes remain. A star or a clique of
any size converges in one iteration, reseeding the hash each time contracts a chain of n nodes in O(log n)
iterations, and converged components are excluded from later iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.operators.pairs import filter_multi_value_groups
from onefold.operators.skew import SkewProfile, salted_join
from onefold.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (the component's lowest node) and `component_size` for every node with an edge.

    `edges` has two bigint columns. Edge direction, duplicate edges and self-loops are ignored.
    The result is materialized.
    """
    edges, edge_count = materialize_with_count(
        _distinct_edges(edges.toDF("low", "high"))
    )
    if not edge_count:
        return edges.selectExpr(
            "low AS node", "low AS component", "low AS component_size"
        )

    leader_mappings = []
    while edge_count:
        bidirectional_edges = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, target)"
        )
        skew_profile = SkewProfile(bidirectional_edges, ["target"])
        leader_mappings.append(
            materialize(
                _choose_leaders(
                    bidirectional_edges, skew_profile, seed=len(leader_mappings)
                )
            )
        )
        contracted_edges = _replace_with_leader(
            _replace_with_leader(edges, "low", leader_mappings[-1], skew_profile),
            "high",
            leader_mappings[-1],
            skew_profile,
        )
        edges, edge_count = materialize_with_count(_distinct_edges(contracted_edges))

    # Resolve roots from the last (smallest) iteration backwards, so each join is no larger than that iteration's graph.
    roots = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        roots = materialize(
            _replace_with_leader(mapping, "leader", roots, skewed_like=mapping)
        )
    component_stats = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return materialize(salted_join(roots, component_stats, ["leader"]).drop("leader"))


def edges_within(members: DataFrame, group: Sequence[str], node: str) -> DataFrame:
    """Connect each group with one edge from every node to the group's lowest node, rather than one per pair."""
    return (
        filter_multi_value_groups(members.select(*group, node), group, node)
        .select("lowest", node)
        .toDF("low", "high")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    )
    return ordered.filter("low < high").distinct()


def _choose_leaders(
    bidirectional_edges: DataFrame, skew_profile: SkewProfile, seed: int
) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    pointers = bidirectional_edges.groupBy("node").agg(
        F.min_by("target", hash_node("target")).alias("target")
    )
    two_hop_pointers = salted_join(
        pointers,
        pointers.toDF("target", "beyond"),
        ["target"],
        skewed_like=skew_profile,
    )
    leader = F.when(
        hash_node("target") < hash_node("beyond"), F.col("target")
    ).otherwise(F.col("beyond"))
    return two_hop_pointers.select("node", leader.alias("leader"))


def _replace_with_leader(
    df: DataFrame, column: str, leaders: DataFrame, skewed_like: DataFrame | SkewProfile
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    lookup = leaders.select(F.col("node").alias(column), F.col("leader").alias("_next"))
    joined = salted_join(df, lookup, [column], "left", skewed_like)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")
