"""Tests that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from clickloom.analytics import estimates
from clickloom.plain_sql import expand_subqueries
from clickloom.schema import AD_EVENTS
from clickloom.sources.tables import read_table
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return sorted(connect_duckdb(data_dir).sql(expand_subqueries(query)).fetchall())


def test_reach(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT advertiser_name, period_name, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest([strftime(event_ts, '%Y-%m'), 'all']) AS period_name FROM ${identified_events})
           JOIN campaigns USING (campaign_id) GROUP BY ALL""",
    )
    actual = collect_sorted(estimates.approx_reach_rollup(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(actual, expected)
    )


def test_cost_percentiles(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT device, ad_slot_size, count(*), list_sort(list(ad_cost::DOUBLE))
           FROM ad_events JOIN campaigns USING (campaign_id) GROUP BY ALL""",
    )
    actual = collect_sorted(estimates.approx_cost_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, (_, _, row_count, costs) in zip(actual, expected):
        assert costs[0] <= row[3] <= row[4] <= row[5] <= row[6] <= costs[-1]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert bisect_left(costs, estimate) <= (quantile + 0.005) * row_count + 1
            assert bisect_right(costs, estimate) >= (quantile - 0.005) * row_count - 1


def assert_heavy_hitters(actual, exact_counts: dict[int, int]):
    total = sum(exact_counts.values())
    reported_ids = {user_id for user_id, _, _ in actual}
    assert (
        reported_ids
        >= {
            user_id for user_id, count in exact_counts.items() if count >= 0.001 * total
        }
        > set()
    )
    for user_id, estimate, total_impressions in actual:
        assert total_impressions == total
        assert (
            exact_counts[user_id]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[user_id])
        )


def test_heavy_users(spark, data_dir):
    counts = run_exact_query(
        data_dir,
        "SELECT user_id, count(*) FROM ad_events WHERE user_id IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitters(
        collect_sorted(estimates.approx_heavy_users(spark, data_dir)), dict(counts)
    )


def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(1_500_000, numPartitions=12).select(
        F.floor(F.exp(F.rand(0) * 18)).alias("user_id")
    )
    counts = events.groupBy("user_id").count().toArrow().to_pydict()
    assert len(counts["user_id"]) > 400_000
    assert_heavy_hitters(
        collect_sorted(estimates.find_heavy_users(events)),
        dict(zip(counts["user_id"], counts["count"])),
    )


def test_preview(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT device, count(*), count(*) FILTER (was_clicked), sum(ad_cost)::DOUBLE,
                  15 * sqrt(sum(ad_cost::DOUBLE ** 2)) + 50 * max(abs(ad_cost::DOUBLE))
           FROM ${recent_events} GROUP BY ALL""",
    )
    actual = {
        row.device: row
        for row in estimates.approx_report_preview(spark, data_dir).collect()
    }
    for device, impressions, clicks, spending, spending_tolerance in expected:
        if row := actual.get(device):
            assert row.estimated_impressions == 10 * row.sampled_rows
            assert (
                abs(row.estimated_impressions - impressions)
                <= 15 * math.sqrt(impressions) + 50
            )
            assert abs(row.estimated_clicks - clicks) <= 15 * math.sqrt(clicks) + 50
            assert abs(row.estimated_spending - spending) <= spending_tolerance
        else:
            assert impressions < 200


def test_sample_is_independent_of_row_order(spark, awkward_dir):
    events = read_table(spark, awkward_dir, AD_EVENTS)
    assert_same_rows(
        estimates.estimate_totals_from_sample(events),
        estimates.estimate_totals_from_sample(events.repartition(5)),
    )
