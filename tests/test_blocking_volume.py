"""Test the number of shuffles that blocking performs."""

from collections import Counter
from itertools import combinations

from onefold.operators.blocking import generate_candidate_pairs
from onefold.session import create_local_dataframe
from onefold.sources.scratch import materialize
from tests.support.comparison import to_multiset
from tests.support.spark import before_each_write, get_query_plan


def test_small_blocks_are_paired_with_one_shuffle_and_no_materialized_rows(
    spark, as_if_large
):
    rows = [
        (row_id, row_id % 50, row_id % 3 or None, row_id % 4, row_id % 7)
        for row_id in range(400)
    ]
    input_df = materialize(
        create_local_dataframe(spark, rows, "id bigint, a int, b int, c int, d int")
    )
    expected = Counter(
        (left[0], right[0], left[4], right[4])
        for left, right in combinations(rows, 2)
        if any(
            all(left[i] == right[i] is not None for i in key)
            for key in [(1, 2), (1, 3), (2, 3, 4)]
        )
    )
    written_row_counts = []
    with before_each_write(lambda df: written_row_counts.append(df.count())):
        pairs_df = generate_candidate_pairs(
            input_df, [["a", "b"], ["a", "c"], ["b", "c", "d"]], "d"
        )
    assert sum(written_row_counts) == 0
    assert get_query_plan(pairs_df).count("Exchange") == 1
    assert to_multiset(pairs_df) == expected
