"""Tests comparing the generic operators with brute-force results on skewed data with one hot key."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from onefold.operators import windows
from onefold.operators.blocking import generate_candidate_pairs
from onefold.operators.components import connected_components
from onefold.operators.edit_join import (
    RelativeEditTolerance,
    AbsoluteEditTolerance,
    edit_distance_join,
)
from onefold.operators.merge import BucketedLookup, find_new_rows, update_matched
from onefold.operators.numbering import number_rows_in_order, with_new_ids
from onefold.operators.pairs import find_co_occurring_pairs, many_to_many_join
from onefold.operators.ranking import first_per_key, integer_desc_key, top_n_per_key
from onefold.operators.similarity import BandingConfig, find_similar_pairs
from onefold.operators.skew import find_hot_keys, salted_join
from onefold.session import settings, create_local_dataframe
from onefold.sources.scratch import materialize, materialize_with_count
from tests.support import brute_force
from tests.support.comparison import to_multiset
from tests.support.rows import values
from tests.support.spark import max_partition_fraction, get_query_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "16"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 700 END AS key"
    return spark.range(6000, numPartitions=4).selectExpr(
        "id", key_expr, "id * 7919 % 101 AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1000, 2).selectExpr("id % 900 AS key", "id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(skewed, lookup, how):
    assert to_multiset(salted_join(skewed, lookup, ["key"], how)) == to_multiset(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_broadcasts_small_batch(spark, skewed, how):
    batch_df = create_local_dataframe(
        spark, [(0,), (1,), (1,), (700,), (None,)], "key bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = salted_join(batch_df, skewed, ["key"], how)
        assert "BroadcastHashJoin" in get_query_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(batch_df.join(skewed, "key", how))


def test_salted_join_supports_struct_and_mixed_width_integer_keys(skewed, lookup):
    struct_key = F.struct("key", F.isnull("key").alias("is_missing"))
    for left_key, right_key in [
        (struct_key, struct_key),
        (F.col("key"), F.col("key").cast("int")),
    ]:
        left_df = skewed.withColumn("key", left_key)
        right_df = materialize(lookup.withColumn("key", right_key))
        assert to_multiset(
            salted_join(left_df, right_df, ["key"]).drop("key")
        ) == to_multiset(skewed.join(lookup, "key").drop("key"))


def test_salting_spreads_hot_key_across_partitions(spark, skewed, lookup):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(salted_join(skewed, lookup, ["key"], "left")) < 0.15
        )


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, lookup, ["key"], "full")


def test_uniform_and_empty_tables_have_no_hot_keys(skewed):
    assert find_hot_keys(skewed, ["id"]) is None
    assert find_hot_keys(skewed.filter("id < 0"), ["key"]) is None


def test_sliced_windows_match_native_windows(spark, skewed):
    df = skewed.dropna()
    order_by = ["value", "id"]
    value = F.col("value")
    window_spec = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.sum(value).over(window_spec),
        F.lag("id").over(window_spec),
        F.lead("id").over(window_spec),
        F.max(value).over(Window.partitionBy("key")),
        F.first("id").over(window_spec),
        F.max("id").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        window_columns = {
            "total": windows.running_sum(value),
            "before": windows.lag(F.col("id")),
            "after": windows.lead(F.col("id")),
            "highest": windows.group_aggregate(F.max, value),
            "first": windows.first_in_group(F.col("id")),
            "record": windows.running_max(F.col("id")),
        }
        actual_df = (
            windows.build_ordered_groups(df, ["key"], order_by)
            .with_columns(**window_columns)
            .rows.select(*df.columns, *window_columns)
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)
        assert max_partition_fraction(actual_df) < 0.15


def test_top_rows_per_key_are_selected_before_shuffle(skewed):
    order_by = [integer_desc_key("value"), "id"]
    first_df = first_per_key(skewed, ["key"], order_by, ["id"])
    top_df = top_n_per_key(skewed, ["key"], order_by, 1)
    assert to_multiset(first_df) == to_multiset(top_df.select("key", "id"))
    assert "partial_min" in get_query_plan(first_df)
    assert "row_number(), 1, Partial" in get_query_plan(top_df)


def test_row_numbers_are_consecutive_in_sort_order(skewed):
    numbered = number_rows_in_order(skewed, ["value", "id"], "number", after=1 << 40)
    assert numbered.count == 6000
    expected = [
        ((1 << 40) + position, *row)
        for position, row in enumerate(values(skewed, "value", "id"), start=1)
    ]
    assert values(numbered.rows, "number", "value", "id") == expected


def test_new_ids_are_unique_and_bounded(skewed):
    ids = values(with_new_ids(skewed.repartition(9), "new_id", after=100), "new_id")
    assert len(set(ids)) == 6000
    assert 100 < ids[0] and ids[-1] <= 100 + 4 * 6000


def test_row_numbers_ids_and_counts_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    df = spark.range(100_000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, count = materialize_with_count(with_new_ids(df, "new_id", after=0))
    assert (
        count
        == materialized_df.select("new_id").distinct().count()
        == materialized_df.count()
        == 100_000
    )
    assert (
        number_rows_in_order(df, ["id"], "number")
        .rows.filter("number = id + 1")
        .count()
        == 100_000
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1k", "10m"])
def test_new_keys_are_found_at_any_broadcast_threshold(spark, skewed, broadcast_limit):
    batch_df = create_local_dataframe(spark, [(0,), (1,), (700,)], "key bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert values(find_new_rows(batch_df, skewed, ["key"]), "key") == [700]


def test_update_matched_writes_nulls_and_preserves_other_columns(spark):
    target_df = create_local_dataframe(
        spark,
        [(1, "old", "x"), (1, "old", "y"), (2, "old", "z")],
        "key int, a string, b string",
    )
    batch_df = create_local_dataframe(
        spark, [(1, None, "new"), (3, "new", "new")], target_df.schema
    )
    expected = [(1, None, "x", True), (1, None, "y", True), (2, "old", "z", False)]
    assert (
        values(
            update_matched(target_df, batch_df, ["key"], ["a"]),
            "key",
            "a",
            "b",
            "matched",
        )
        == expected
    )


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 2500) for leaf in range(2000, 3000)),
        *((rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(350)),
        *[(5000, 5000), (1 << 62, 6000), (6000, 1 << 62)],
    ]
    expected = sorted(
        (node, min(component), len(component))
        for node, component in brute_force.find_connected_components(edges).items()
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert values(components_df, "node", "component", "component_size") == expected


def test_tiling_emits_each_co_occurring_pair_once(spark):
    rows = [("big", value) for value in range(40)] * 2 + [
        ("two", 1),
        ("two", 2),
        ("one", 1),
        ("one", None),
        (None, 3),
    ]
    expected = [("big", *pair) for pair in combinations(range(40), 2)] + [("two", 1, 2)]
    pairs_df = find_co_occurring_pairs(
        create_local_dataframe(spark, rows, "team string, value int"),
        "team",
        "value",
        tile_size=7,
    )
    assert values(pairs_df, "team", "left", "right") == expected


@pytest.mark.parametrize(
    ("tolerance", "allowed"),
    [
        (AbsoluteEditTolerance(1), lambda _: 1),
        (AbsoluteEditTolerance(2), lambda _: 2),
        (RelativeEditTolerance(4), lambda max_length: max_length // 4),
    ],
)
@pytest.mark.parametrize("split_cost", [1000, 0.3])
def test_edit_distance_join_emits_each_pair_within_tolerance_once(
    spark, tolerance, allowed, split_cost
):
    rng = random.Random(1)

    def generate_rows() -> list[tuple]:
        words = {"".join(rng.choices("abé𠮷", k=rng.randrange(9))) for _ in range(110)}
        texts = {*words, *(f"{word[:4]} berg" for word in words), ""}
        return [(0, text) for text in sorted(texts)] + [
            (1, "berg"),
            (1, None),
            (None, "berg"),
        ]

    left_rows = generate_rows()
    right_rows = generate_rows()
    expected = Counter(
        (left_block, left_text, right_text, distance)
        for (left_block, left_text), (right_block, right_text) in product(
            left_rows, right_rows
        )
        if left_block == right_block and None not in (left_block, left_text, right_text)
        if (distance := brute_force.edit_distance(left_text, right_text))
        <= allowed(max(len(left_text), len(right_text)))
    )
    left_df = create_local_dataframe(spark, left_rows, "block int, a string")
    right_df = create_local_dataframe(spark, right_rows, "block int, b string")
    pairs_df = edit_distance_join(
        left_df, right_df, ["block"], ("a", "b"), tolerance, split_cost, tile_size=5
    )
    assert to_multiset(pairs_df.select("block", "a", "b", "distance")) == expected


def test_similar_pairs_have_perfect_precision_high_recall_and_ignore_unrelated_texts(
    spark,
):
    rng = random.Random(2)
    originals = ["".join(rng.choices("abcdefg é𠮷\n", k=30)) for _ in range(150)]
    misspelled = [
        f"{text[:index]}x{text[index + 1:]}"
        for text in originals
        for index in rng.sample(range(30), 2)
    ]
    shared_prefix_texts = [
        f"unknown unknown 1900-01-01 {rng.randrange(100_000):05}" for _ in range(150)
    ]
    texts = {
        *originals,
        *misspelled,
        *shared_prefix_texts,
        "",
        "a",
        "ab",
        "aaaa",
        "aaaaa",
    }
    unrelated = {"".join(rng.choices("HIJKLMNOPQRSTUVW", k=12)) for _ in range(10_000)}

    def collect_pairs(corpus: set[str], **options) -> Counter:
        return to_multiset(
            find_similar_pairs(
                create_local_dataframe(
                    spark, [(text,) for text in corpus], "text string"
                ),
                0.75,
                **options,
            )
        )

    actual = collect_pairs(texts, crowded_bucket=1000)
    ground_truth = Counter(
        (*pair, round(similarity, 10))
        for pair, similarity in brute_force.similar_pairs(texts, 0.75).items()
    )
    assert actual <= ground_truth
    assert len(actual) >= 0.98 * len(ground_truth) > 300
    assert collect_pairs(texts, crowded_bucket=2) == actual

    four_band_pairs = collect_pairs(
        texts, banding=BandingConfig(bands=4), crowded_bucket=1000
    )
    assert four_band_pairs < actual
    assert (
        collect_pairs(
            texts | unrelated, banding=BandingConfig(bands=4), crowded_bucket=2
        )
        == four_band_pairs
    )


def test_blocking_emits_each_pair_sharing_a_key_once(spark):
    rng = random.Random(3)
    block_keys = [size for size in (1, 2, 16, 17, 120) for _ in range(size)]
    rows = [
        (row_id, block_key, rng.choice([*range(9), None]), row_id % 2)
        for row_id, block_key in enumerate(block_keys)
    ]
    df = materialize(
        create_local_dataframe(spark, rows, "id bigint, a int, b int, c int")
    )
    expected = Counter(
        (left[0], right[0], left[2], right[2])
        for left, right in combinations(rows, 2)
        if left[1] == right[1] or (left[2:] == right[2:] and left[2] is not None)
    )
    assert (
        to_multiset(
            generate_candidate_pairs(df, [["a"], ["b", "c"]], "b", tile_size=16)
        )
        == expected
    )


def test_large_block_emits_all_pairs_across_many_tasks(spark):
    same_name_df = materialize(spark.range(2000).withColumn("name", F.lit("same")))
    with settings(spark, MANY_PARTITIONS_CONF):
        pairs_df = generate_candidate_pairs(
            same_name_df, [["name"]], "name"
        ).withColumn("task", F.spark_partition_id())
        pairs_pdf = pairs_df.select("left_id", "right_id", "task").toPandas()
    assert (
        len(pairs_pdf)
        == len(
            pairs_pdf.query("left_id < right_id").drop_duplicates(
                ["left_id", "right_id"]
            )
        )
        == 1_999_000
    )
    assert pairs_pdf["task"].value_counts().max() < 0.25 * len(pairs_pdf)


def test_many_to_many_join_tiles_keys_skewed_on_both_sides(spark, skewed):
    left_df, right_df = (
        skewed.filter("id < 900").select("key", F.col("id").alias(name))
        for name in "ab"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = many_to_many_join(
            left_df, right_df, ["key"], ("a", "b"), tile_size=30
        )
        assert to_multiset(joined_df.select("key", "a", "b")) == to_multiset(
            left_df.join(right_df, "key")
        )
        assert max_partition_fraction(joined_df) < 0.2


def test_bucketed_lookup_reads_only_requested_buckets(spark):
    bucketed_lookup = BucketedLookup(
        spark.range(1000), ["id"], size=1000, bucket_rows=50
    )
    ids = values(
        bucketed_lookup.rows_for(
            create_local_dataframe(spark, [(7,), (500,)], "id bigint")
        ),
        "id",
    )
    assert {7, 500} <= set(ids) and len(ids) < 200
