"""Tests for the cleaning rules and the standard aggregates."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from footfall.operators import activity
from footfall.operators.cleaning import clean_events
from footfall.queries import quality, runs
from footfall.schema import CLEANED_SCHEMA
from tests import odd_data
from tests.support import (
    assert_same_rows,
    cleaned,
    event,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


def test_cleaned_events_match_declared_schema(spark):
    assert cleaned(spark, []).schema.simpleString() == CLEANED_SCHEMA.simpleString()


def test_fills_nulls_but_not_empty_strings(spark):
    rows = [
        event(0, user_id=None, region=None, device=None),
        event(1, region="", device=""),
        event(2, user_id=""),
        event(
            3,
            user_id=" ",
            device="smart_watch",
            action="unknown_action",
            session_id=None,
        ),
    ]
    assert collect_sorted_rows(cleaned(spark, rows), "user_id", "region", "device") == [
        (" ", "north", "smart_watch"),
        ("u1", "", ""),
        ("unknown_user", "Неизвестно", "unknown"),
    ]


def test_requires_positive_duration_and_non_negative_price(spark):
    cases = [
        (1, 0.0),
        (1, math.nan),
        (0, 1.0),
        (-1, 1.0),
        (None, 1.0),
        (1, -0.01),
        (1, None),
    ]
    rows = [
        event(n, duration_sec=d, price=p, product_id=str(n))
        for n, (d, p) in enumerate(cases)
    ]
    assert collect_sorted_rows(cleaned(spark, rows), "product_id") == [("0",), ("1",)]


def test_deduplication_picks_smallest_row_even_if_invalid(spark):
    rows = [
        event(0, action="view"),
        event(0, action=None),
        event(1, duration_sec=7),
        event(1, duration_sec=-1),
        event(2, user_id=None, session_id=None, action="search"),
        event(2, user_id=None, session_id=None, action="click"),
    ]
    assert collect_sorted_rows(cleaned(spark, rows), "action") == [(None,), ("click",)]


def test_medium_category_bounds_are_inclusive(spark):
    cases = [(59, 99.99), (60, 100.0), (300, 500.0), (301, 500.01)]
    events = cleaned(spark, [event(d, duration_sec=d, price=p) for d, p in cases])
    assert collect_sorted_rows(
        events, "duration_sec", "session_category", "price_category"
    ) == [
        (59, "short", "low"),
        (60, "medium", "medium"),
        (300, "medium", "medium"),
        (301, "long", "high"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_keeps_only_valid_timestamps_in_exact_format(spark, ansi):
    values = [
        *odd_data.EDGE_CASE_VALUES["timestamp"],
        "2026-03-02 00:00:00\n",
        "2026-03-29 02:30:00",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        events = cleaned(spark, [event(timestamp=value) for value in values])
        time_columns = (
            "timestamp",
            "event_timestamp",
            "event_date",
            "event_hour",
            "event_dayofweek",
        )
        assert collect_sorted_rows(events, *time_columns) == [
            (
                "2026-03-29 02:30:00",
                datetime(2026, 3, 29, 2, 30),
                date(2026, 3, 29),
                2,
                1,
            )
        ]


def test_cleaning_is_independent_of_row_order_and_partitioning(spark):
    rows = odd_data.history()
    reshuffled = clean_events(make_df(spark, reversed(rows)).repartition(5))
    assert_same_rows(reshuffled.collect(), cleaned(spark, rows).collect())


def test_aggregate_totals_match_event_count(spark):
    events = cleaned(spark, odd_data.history())
    totals = {
        aggregate(events).groupBy().sum(column).first()[0]
        for aggregate, column in [
            (activity.activity_by_region_hour, "total_events"),
            (activity.device_statistics, "session_count"),
            (activity.user_totals, "total_sessions"),
            (activity.daily_activity, "daily_events"),
        ]
    }
    assert totals == {events.count()}


def test_tied_users_are_ranked_by_id_without_gaps(spark):
    events = cleaned(spark, [event(user_id=f"u{n:03}") for n in range(150)])
    expected = [(n + 1, f"u{n:03}") for n in range(100)]
    assert (
        collect_sorted_rows(activity.top_users(events), "rank", "user_id") == expected
    )


def test_samples_are_subsets_of_source_tables(spark, data_dirs):
    data_dir = data_dirs["small"]
    cleaned_sql = (
        f"SELECT {', '.join(activity.SAMPLE_COLUMNS)} FROM ({runs.CLEAN_EVENTS_SQL})"
    )
    cases = [
        (runs.clean_sample, cleaned_sql, 5),
        (quality.raw_sample, "FROM clickstream", 3),
    ]
    for query, sql, sample_size in cases:
        sample = Counter(collect_sorted_rows(query(spark, data_dir)))
        assert sample.total() == sample_size
        assert sample <= Counter(run_sql(data_dir, sql)[1])
