"""Tests for sketch accuracy on stored tables and on inputs too large to count exactly."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, date_from_unix_date, when

from footfall.operators import sketches
from footfall.queries import estimates
from footfall.queries.sql import EVENTS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium", "odd"])
def data(request, data_dirs):
    return data_dirs[request.param]


def query_grouped_values(data_dir, sql):
    groups = defaultdict(list)
    for key, value in run_sql(data_dir, f"WITH {EVENTS} {sql}")[1]:
        groups[key].append(value)
    return groups


def test_active_user_estimates_are_within_five_percent(spark, data):
    users = query_grouped_values(data, "SELECT event_date, user_id FROM events")
    rows = collect_sorted_rows(estimates.approx_active_users(spark, data))
    assert [row[:2] for row in rows] == [
        (day, len(users[day])) for day in sorted(users)
    ]
    for day, _, *approx_counts in rows:
        for estimate, window_days in zip(approx_counts, (1, 7, math.inf)):
            exact = len(
                {
                    u
                    for d in users
                    if 0 <= (day - d).days < window_days
                    for u in users[d]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_price_quantile_rank_error_is_within_half_a_percent(spark, data):
    prices = query_grouped_values(
        data, "SELECT region, price FROM events WHERE NOT isnan(price)"
    )
    prices[None] = [price for group in prices.values() for price in group]
    rows = collect_sorted_rows(estimates.approx_price_quantiles(spark, data))
    assert {row[0]: row[1] for row in rows} == {
        key: len(group) for key, group in prices.items()
    }
    for region, count, *approx_quantiles in rows:
        sorted_prices = sorted(prices[region])
        for estimate, quantile in zip(approx_quantiles, sketches.QUANTILES.values()):
            assert bisect_left(sorted_prices, estimate) / count <= quantile + 0.005
            assert bisect_right(sorted_prices, estimate) / count >= quantile - 0.005


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, data):
    columns, rows = run_sql(
        data, "SELECT user_id, session_id, product_id FROM clickstream"
    )
    exact = Counter(
        key for row in rows for key in zip(columns, row) if key[1] is not None
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_heavy_keys(spark, data))
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * len(rows)
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] >= 0.004 * len(rows)
        assert abs(estimate - exact[key]) <= 0.001 * len(rows)


def test_region_overlap_estimates_are_within_four_percent(spark, data):
    users = query_grouped_values(data, "SELECT region, user_id FROM user_events")
    rows = collect_sorted_rows(estimates.approx_region_overlap(spark, data))
    assert [row[:2] for row in rows] == list(combinations(sorted(users), 2))
    for region_a, region_b, union_size, overlap in rows:
        a, b = set(users[region_a]), set(users[region_b])
        tolerance = max(2, 0.04 * len(a | b))
        assert (
            abs(union_size - len(a | b)) <= tolerance
            and abs(overlap - len(a & b)) <= tolerance
        )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    row_id = col("id")
    is_second_half = col("id") >= 500_000
    events = spark.range(1_000_000).select(
        (row_id % 800_000).cast("string").alias("user_id"),
        when(row_id % 200 == 0, "heavy")
        .when(row_id % 260 == 1, "light")
        .alias("session_id"),
        when(row_id % 200 == 0, "heavy")
        .otherwise(row_id.cast("string"))
        .alias("product_id"),
        is_second_half.cast("string").alias("region"),
        (row_id / 1000).alias("price"),
        date_from_unix_date(is_second_half.cast("int")).alias("event_date"),
    )
    overlap = sketches.region_overlap(events).first()
    assert overlap[2:] == pytest.approx((800_000, 200_000), abs=16_000)
    second_day = collect_sorted_rows(
        sketches.active_users(sketches.daily_user_sketches(events))
    )[1]
    assert second_day[2:] == pytest.approx((500_000, 800_000, 800_000), rel=0.025)
    overall_quantiles = collect_sorted_rows(sketches.price_quantiles(events))[0]
    assert overall_quantiles[:2] == (None, 1_000_000)
    assert overall_quantiles[2:] == pytest.approx((250, 500, 750, 990), abs=5)
    expected_count = pytest.approx(5000, abs=500)
    assert collect_sorted_rows(sketches.find_heavy_hitters(events)) == [
        ("product_id", "heavy", expected_count),
        ("session_id", "heavy", expected_count),
    ]
