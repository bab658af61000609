"""Find the golden records most similar to a silver row before it is added as a new person.

A candidate has the same birth date, no conflicting SSN and a similar full name. To make the SSN check an
equi-join, a row with an SSN searches that SSN's block and the `none` block, and a row without one searches `any`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.matching.records import full_name
from onefold.operators.edit_join import RelativeEditTolerance, edit_distance_join
from onefold.operators.ranking import top_n_per_key
from onefold.operators.reshape import union_by_name
from onefold.operators.skew import salted_join, find_unmatched_rows
from onefold.sources.scratch import materialize, materialize_with_count

NAME_TOLERANCE = RelativeEditTolerance(4)

# In a block with this many query names (e.g. sharing a surname), most names are similar to each other.
# These blocks use stricter tolerances first, which are relaxed only for names with too few matches.
LARGE_BLOCK_THRESHOLD = 1000
STRICTER_TOLERANCES = (
    RelativeEditTolerance(12),
    RelativeEditTolerance(7),
    RelativeEditTolerance(5),
)

_BLOCKING_KEYS = ["date_of_birth", "ssn_block"]
_SEARCH_KEYS = [*_BLOCKING_KEYS, "name"]


def find_nearest_golden_records(
    silver: DataFrame,
    gold: DataFrame,
    k: int = 3,
    crowded_block: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the top `k` golden records by name similarity for each silver row whose match key is not in gold."""
    members = silver.select(
        "id", "match_key", "first_name", "last_name", "date_of_birth", "ssn_last4"
    )
    unmatched = find_unmatched_rows(members, gold, ["match_key"])
    ssn_blocks_expr = (
        "if(ssn_last4 IS NULL, array('any'), array('=' || ssn_last4, 'none'))"
    )
    queries = materialize(_assign_blocks(unmatched, "id", "name", ssn_blocks_expr))

    golden_names = _assign_blocks(
        gold,
        "golden_id",
        "known_name",
        "array(coalesce('=' || ssn_last4, 'none'), 'any')",
    )
    golden_names = salted_join(
        golden_names,
        materialize(queries.select(_BLOCKING_KEYS).distinct()),
        _BLOCKING_KEYS,
        "left_semi",
    )
    # Records with the same name tie on similarity, so only the k lowest ids per name can reach the top k.
    golden_names = top_n_per_key(
        golden_names.distinct(), [*_BLOCKING_KEYS, "known_name"], ["golden_id"], k
    ).drop("rank")

    top_candidates = _find_top_candidates(
        queries.select(_SEARCH_KEYS).distinct(), golden_names, k, crowded_block
    )
    candidates = salted_join(queries, top_candidates, _SEARCH_KEYS).repartition("id")
    return _top_k_by_similarity(candidates, ["id"], k).select(
        "id", "golden_id", "match_rank", "similarity"
    )


def _assign_blocks(
    df: DataFrame, id_column: str, name_alias: str, ssn_blocks_expr: str
) -> DataFrame:
    ssn_block = F.explode(F.expr(ssn_blocks_expr)).alias("ssn_block")
    return df.select(
        id_column, "date_of_birth", full_name().alias(name_alias), ssn_block
    ).dropna()


def _find_top_candidates(
    queries: DataFrame, golden_names: DataFrame, k: int, crowded_block: int
) -> DataFrame:
    """Return the top `k` golden ids for each name in each block. The result may contain duplicates.

    A name with `k` matches at a stricter tolerance is not searched again, since any excluded candidate is less similar.
    """

    def search(
        query_names: DataFrame,
        candidate_names: DataFrame,
        tolerance: RelativeEditTolerance,
    ) -> DataFrame:
        similar_names = edit_distance_join(
            query_names,
            candidate_names,
            _BLOCKING_KEYS,
            ("name", "known_name"),
            tolerance,
        )
        similarity = F.expr("1 - distance / greatest(length(name), length(known_name))")
        return _top_k_by_similarity(
            similar_names.withColumn("similarity", similarity), _SEARCH_KEYS, k
        )

    results = []
    block_sizes = queries.groupBy(_BLOCKING_KEYS).count()
    large_blocks, large_block_count = materialize_with_count(
        block_sizes.filter(F.col("count") > crowded_block)
    )
    if large_block_count:
        golden_names = materialize(golden_names)
        large_block_candidates = materialize(
            salted_join(golden_names, large_blocks, _BLOCKING_KEYS, "left_semi")
        )
        for tolerance in STRICTER_TOLERANCES:
            results.append(
                materialize(
                    search(
                        salted_join(queries, large_blocks, _BLOCKING_KEYS, "left_semi"),
                        large_block_candidates,
                        tolerance,
                    )
                )
            )
            queries = materialize(
                queries.join(
                    results[-1].filter(F.col("match_rank") == k),
                    _SEARCH_KEYS,
                    "left_anti",
                )
            )
    return union_by_name([*results, search(queries, golden_names, NAME_TOLERANCE)])


def _top_k_by_similarity(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    deduplicated = candidates.groupBy(*keys, "golden_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_key(
        deduplicated, keys, [-F.col("similarity"), "golden_id"], k, "match_rank"
    )
