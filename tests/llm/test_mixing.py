"""Test mix targets against a reference implementation and sampling rates against their weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from onefold.llm import queries
from onefold.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from onefold.session import create_local_dataframe
from onefold.sources.scratch import materialize
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.comparison import to_multiset


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes.keys() - capped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def assert_meets_targets(plan_rows: list, doc_rows: list[tuple]) -> None:
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, _, source in doc_rows:
        sizes[source] += len(split_words(text))
    for row in plan_rows:
        plan_by_source[row.source].append(row)
    assert {(row.doc_id, row.size) for row in plan_rows} == {
        (row[0], len(split_words(row[1]))) for row in doc_rows
    }

    for source, target in compute_expected_targets(sizes).items():
        source_rows = plan_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.copies - target // sizes[source] in (0, 1) and row.copies <= 3
            for row in source_rows
            if row.size
        )


def test_upsamples_small_sources_to_cap_and_downsamples_skewed_source(
    spark, as_if_large
):
    rng = random.Random(0)
    doc_counts = {
        "hot": 400,
        "Z": 3,
        "a": 25,
        "é": 90,
        "𠮷": 1,
        "￿": 60,
        "": 40,
        None: 50,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (-i, text, None, "a")
        for i, text in enumerate(NON_ALPHABETIC_TEXTS + EDGE_CASE_TEXTS, start=1)
    ]
    rows += [(-99, None, None, "silent"), *[(None, "twice over", None, "Z")] * 2]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'x' AS size", "'x' AS copies", "'x' AS key", "'x' AS fingerprint"
    )

    weights_df = assign_round_robin_weights(docs_df, (1, 2, 3))
    plan_df = materialize(plan_mix(docs_df, weights_df))
    plan_rows = plan_df.collect()
    assert_meets_targets(plan_rows, rows)
    assert to_multiset(
        plan_mix(docs_df.orderBy("text").repartition(3), weights_df)
    ) == to_multiset(plan_df)

    copies = {row.doc_id: row.copies for row in plan_rows}
    assert to_multiset(apply_mix(docs_df, plan_df)) == Counter(
        (*row, *"xxxx") for row in rows for _ in range(copies[row[0]])
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "if(id < 9000, 'kept', 'other') AS source",
    )
    quality = F.array(F.lit(1.0), F.lit(4.0), F.lit(None))[
        (F.col("doc_id") % 3).cast("int")
    ]
    plan_df = plan_mix(
        docs_df,
        create_local_dataframe(spark, [("kept", 1.0)], "source string, weight double"),
        0.05,
        quality=quality,
    )
    sampled_counts = Counter(
        (row.source, row.doc_id % 3) for row in plan_df.filter("copies > 0").collect()
    )
    assert (
        set(sampled_counts) == {("kept", 0), ("kept", 1)}
        and sampled_counts.total() == 600
    )
    assert 2.9 < sampled_counts["kept", 1] / sampled_counts["kept", 0] < 5


def test_sample_document_mix_meets_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
