"""Test approximate and sampling queries against exact results, within their documented bounds."""

import math
from collections import defaultdict
from itertools import product

import pytest

from onefold.cli import get_named_queries
from onefold.model.tables import CHANGES, GOLD, SILVER
from onefold.queries import matching, reports
from onefold.queries.inputs import read
from onefold.reports.clusters import draw_audit_sample
from tests.support import brute_force
from tests.support.comparison import to_multiset


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_member_counts_are_within_five_percent(spark, data_dir):
    keys_by_group = defaultdict(list)
    for row in read(spark, data_dir, SILVER).collect():
        for group in product(
            [row.source_system, "(all)"], [f"{row.staged_at:%Y-%m}", "(all)"]
        ):
            keys_by_group[group].append(row.match_key)

    estimates = reports.approx_distinct_members(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(keys_by_group)
    for source, month, row_count, estimate in estimates:
        exact_count = len(set(keys_by_group[source, month]) - {None})
        assert row_count == len(keys_by_group[source, month])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags_by_source = defaultdict(list)
    for row in set(read(spark, data_dir, CHANGES).collect()):
        lags_by_source[row.source_system].append(
            (row.received_at - row.changed_at).total_seconds()
        )

    estimates = reports.approx_change_lag_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        product(lags_by_source, [50, 90, 99])
    )
    for source, percentile, count, max_lag, estimate in estimates:
        sorted_lags = sorted(lags_by_source[source])
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100) + 1
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        assert (
            sorted_lags[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_lags[min(max_rank, count) - 1]
        )


def test_approx_similar_members_has_perfect_precision_and_high_recall(spark, data_dir):
    ids_by_text = defaultdict(list)
    for row in read(spark, data_dir, GOLD).collect():
        fields = [row.first_name, row.last_name, row.date_of_birth, row.zip_code]
        if None not in fields:
            ids_by_text[" ".join(map(str, fields)).lower()].append(row.golden_id)
    expected = {
        (left, right, min(ids_by_text[left]), min(ids_by_text[right]), similarity)
        for (left, right), similarity in brute_force.similar_pairs(
            ids_by_text, 0.75
        ).items()
    }

    actual = [
        tuple(row) for row in matching.approx_similar_members(spark, data_dir).collect()
    ]
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_audit_sample_is_unbiased_and_deterministic(spark, data_dir):
    silver_df = read(spark, data_dir, SILVER)
    sources_by_key = defaultdict(list)
    for row in silver_df.filter("match_key <> ''").collect():
        sources_by_key[row.match_key].append(row.source_system)
    strata = defaultdict(list)
    for key in sorted(key for key in sources_by_key if len(sources_by_key[key]) > 1):
        strata["+".join(sorted(set(sources_by_key[key])))].append(key)

    sample = to_multiset(reports.review_sample(spark, data_dir))
    assert sample == to_multiset(draw_audit_sample(silver_df.repartition(5)))
    assert sample.total() == sum(min(100, len(keys)) for keys in strata.values())
    for stratum, keys in strata.items():
        is_sampled = [
            (key, stratum, len(sources_by_key[key]), len(keys)) in sample
            for key in keys
        ]
        assert sum(is_sampled) == min(100, len(keys))
        assert len(keys) <= 200 or 25 <= sum(is_sampled[: len(keys) // 2]) <= 75


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_members",
        "approx_change_lag_quantiles",
        "approx_similar_members",
        "review_sample",
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert get_named_queries()[name](spark, empty_dir).collect() == []
