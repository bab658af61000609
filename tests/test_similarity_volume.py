"""Tests for the volume of intermediate data written by the similarity search, using synthetic strings."""

from onefold.operators.similarity import find_similar_pairs
from tests.support.comparison import to_multiset
from tests.support.spark import before_each_write


def test_oversized_buckets_do_not_materialize_a_row_per_band_or_trigram(
    spark, as_if_large
):
    texts_df = spark.range(200).selectExpr(
        "concat('ana berg 1985-06-15 ', left(md5(string(id div 2)), 12), id % 2)"
    )
    written_row_counts = []
    with before_each_write(lambda df: written_row_counts.append(df.count())):
        pairs = to_multiset(find_similar_pairs(texts_df, 0.75, crowded_bucket=4))
    assert len(pairs) == pairs.total() == 100
    assert sum(written_row_counts) < 4 * 200
