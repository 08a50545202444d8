"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from clubmart import sketches
from clubmart.sketches.distributions import MONITORED_KEYS, find_frequent_values
from tests.support import run_duckdb_query, get_expected_rows, collect_sorted_rows


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (sketches.approx_consulted_members, "exact_consulted_members"),
        (sketches.approx_rolling_reach, "exact_rolling_reach"),
    ],
)
def test_distinct_member_estimates_are_within_five_percent(
    spark, data_dir, query, statement
):
    estimated = {
        row[:-1]: row[-1] for row in collect_sorted_rows(query(spark, data_dir))
    }
    exact = {row[:-1]: row[-1] for row in get_expected_rows(data_dir, statement)}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_rolling_reach_is_accurate_when_cardinality_exceeds_sketch_buckets(
    spark, tables
):
    activities = [{"customer_key": key} for key in range(100_000)]
    reach_df = sketches.approx_rolling_reach(
        spark, tables(club_events=[{}], activities=activities)
    )
    assert reach_df.first().members_12m == pytest.approx(100_000, rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = {
        row[:3]: row[3] for row in get_expected_rows(data_dir, "sorted_sale_values")
    }
    estimates = collect_sorted_rows(
        sketches.approx_sale_value_quantiles(spark, data_dir)
    )
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(groups[key]) for key in groups
    }
    for row in estimates:
        values = groups[row[:3]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert value in values
            assert bisect_left(values, value) / len(values) <= quantile + 0.005
            assert bisect_right(values, value) / len(values) >= quantile - 0.005


def test_dominant_accounts_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, data_dir
):
    result_rows = collect_sorted_rows(
        sketches.approx_dominant_accounts(spark, data_dir)
    )
    for table, column in MONITORED_KEYS:
        _, count_rows = run_duckdb_query(
            data_dir, f"SELECT {column}, count({column}) FROM {table} GROUP BY 1"
        )
        exact_counts = dict(count_rows)
        total = sum(exact_counts.values())
        estimates = {
            row[1]: row[2:] for row in result_rows if row[0] == f"{table}.{column}"
        }
        assert {
            key for key in exact_counts if exact_counts[key] >= total * 0.01
        } <= set(estimates)
        for key, (total_rows, estimate) in estimates.items():
            assert total_rows == total
            assert exact_counts[key] >= total * 0.005
            assert abs(estimate - exact_counts[key]) <= total * 0.005


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    assert collect_sorted_rows(
        find_frequent_values(keys_df, "key", share=0.01), "key_value"
    ) == [(-1,)]
