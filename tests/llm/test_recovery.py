"""Test that multi-stage operators return the same rows after losing shuffle outputs, as on executor failure."""

import pytest

from onefold.llm import queries
from tests.support.comparison import to_multiset


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.source_mix, queries.token_round_trip]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, request, query
):
    expected = to_multiset(query(spark, sample_dir))
    request.getfixturevalue("vanishing_shuffles")
    assert to_multiset(query(spark, sample_dir)) == expected
