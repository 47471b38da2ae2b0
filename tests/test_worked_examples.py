"""Small boundary cases for each operator, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from footfall.functions.times import DAY, HOUR, WEEK
from footfall.operators import (
    audits,
    conversions,
    products,
    sessions,
    traffic,
    users,
    visits,
)
from footfall.schema import LINES_SCHEMA
from footfall.sources.csv_exports import HEADER, parse_lines
from tests.support import (
    assert_same_rows,
    timestamp_at,
    cleaned,
    event,
    make_df,
    collect_sorted_rows,
    settings,
)

CART = {"action": "add_to_cart"}
BUY = {"action": "purchase"}


def march_date(day):
    return date(2026, 3, day)


@pytest.fixture
def check(spark):
    def assert_operator_output(operator, rows, expected):
        assert_same_rows(operator(cleaned(spark, rows)).collect(), expected)

    return assert_operator_output


def make_concurrent_events(count, second=0, name="s", **overrides):
    """Build `count` events with the same timestamp and distinct session IDs."""
    return [event(second, session_id=f"{name}{n}", **overrides) for n in range(count)]


def test_purchase_funnel_requires_strictly_ordered_steps(check):
    steps_by_session = {
        "whole": [(DAY - 2, "view"), (DAY - 1, "add_to_cart"), (DAY, "purchase")],
        "cart first": [(0, "add_to_cart"), (1, "view"), (2, "purchase")],
        "same second": [(0, "view"), (1, "add_to_cart"), (1, "purchase")],
        "no view": [(DAY, "purchase")],
        "": [(0, "view")],
    }
    rows = [
        event(second, session_id=session, action=action, user_id=action)
        for session, steps in steps_by_session.items()
        for second, action in steps
    ]
    expected = [(march_date(2), 3, 3, 2, 1, 1 / 3), (march_date(3), 1, 0, 0, 0, None)]
    check(sessions.purchase_funnel, rows, expected)


def test_cart_is_abandoned_unless_purchased_one_second_to_one_day_later(check):
    lags = {"at once": 0, "next second": 1, "a day": DAY, "too late": DAY + 1}
    rows = [event(0, user_id=user, **CART) for user in [*lags, "other product", None]]
    rows += [
        event(lag, user_id=user, session_id="s2", **BUY) for user, lag in lags.items()
    ]
    rows += [event(5, user_id="other product", product_id="p2", **BUY)]
    rows += [
        event(1, user_id="just decided", **CART),
        event(2, user_id="undecided", **CART),
    ]
    abandoned = {"at once": 0, "too late": 0, "other product": 0, "just decided": 1}
    expected = [
        (user, "s1", timestamp_at(second), "p1", 1.0)
        for user, second in abandoned.items()
    ]
    check(conversions.abandoned_carts, rows, expected)


def test_attribution_lookback_is_one_second_to_one_week(check):
    touches = [
        ("search", "desktop"),
        ("click", "tablet"),
        ("click", "mobile"),
        ("view", "desktop"),
    ]
    rows = [
        event(0, session_id=action + device, action=action, device=device)
        for action, device in touches
    ]
    rows += [event(second, **BUY) for second in (0, 1, WEEK, WEEK + 1)]
    rows += [event(9, user_id=None, **BUY)]
    attributions = {
        0: (None,) * 3,
        1: ("click", "mobile", 1),
        WEEK: ("click", "mobile", WEEK),
    }
    attributions[WEEK + 1] = attributions[0]
    expected = [
        ("u1", "s1", timestamp_at(second), 1.0, *touch)
        for second, touch in attributions.items()
    ]
    check(conversions.attribute_purchases, rows, expected)


def test_visit_ends_only_when_inactivity_exceeds_1800_seconds(check):
    rows = [
        event(DAY - 900),
        event(DAY + 900),
        *make_concurrent_events(2, DAY + 2701),
        event(0, user_id=None),
    ]
    first_visit = (timestamp_at(DAY - 900), timestamp_at(DAY + 900))
    second_visit = (timestamp_at(DAY + 2701), timestamp_at(DAY + 2701))
    check(
        visits.inactivity_visits,
        rows,
        [("u1", 1, *first_visit, 2, 20), ("u1", 2, *second_visit, 2, 20)],
    )


def test_burst_window_includes_preceding_59_seconds(check):
    rows = [
        *make_concurrent_events(19, 0),
        event(59),
        *make_concurrent_events(20, 500),
        *make_concurrent_events(30, user_id=None),
    ]
    rows += [*make_concurrent_events(19, 0, user_id="slow"), event(60, user_id="slow")]
    check(users.burst_users, rows, [("u1", 20, timestamp_at(59), 40)])


def test_rolling_windows_span_7_and_28_calendar_days(check):
    days_by_user = {"a": [0], "b": [6, 27], "c": [7, 28], None: [1]}
    rows = [
        event(day * DAY, user_id=user)
        for user in days_by_user
        for day in days_by_user[user]
    ]
    expected = [
        (march_date(2), 1, 1, 1, 1, 1.0),
        (march_date(8), 1, 1, 2, 2, 1 / 2),
        (march_date(9), 1, 1, 2, 3, 1 / 3),
        (march_date(29), 1, 0, 1, 3, 1 / 3),
        (march_date(30), 1, 0, 2, 2, 1 / 2),
    ]
    check(users.rolling_active_users, rows, expected)


def test_cohort_weeks_end_on_sunday_night(check):
    seconds_by_user = {
        "a": [0, 2 * WEEK],
        "b": [WEEK - 1, WEEK],
        "c": [WEEK, 2 * WEEK - 1],
    }
    rows = [
        event(second, user_id=user)
        for user in seconds_by_user
        for second in seconds_by_user[user]
    ]
    first_cohort = [
        (march_date(2), 0, 2, 2, 1.0),
        (march_date(2), 1, 2, 1, 0.5),
        (march_date(2), 2, 2, 1, 0.5),
    ]
    check(users.weekly_retention, rows, [*first_cohort, (march_date(9), 0, 1, 1, 1.0)])


def test_tied_buyers_get_same_rfm_score(check):
    purchases = [
        ("a", 0, 0.1),
        ("a", 1, 0.2),
        ("b", 0, 0.295),
        ("c", DAY, 0.1),
        ("d", DAY, 9.0),
    ]
    rows = [
        event(second, user_id=user, price=price, **BUY)
        for user, second, price in purchases
    ]
    expected = [
        ("a", 3, 2, 0.3, 1, 4, 2),
        ("b", 3, 1, 0.3, 1, 1, 2),
        ("c", 2, 1, 0.1, 3, 1, 1),
        ("d", 2, 1, 9.0, 3, 1, 4),
    ]
    check(users.rfm_scores, [*rows, event(3 * DAY, user_id=None)], expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_price_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        events_df = cleaned(spark, [event(price=1e36, **BUY)])
        with pytest.raises(PySparkException, match="too large to sum"):
            products.revenue_concentration(events_df).collect()


def test_concurrency_can_peak_at_midnight_and_adjacent_events_do_not_overlap(check):
    rows = [event(0), event(10), event(DAY - 5), event(DAY - 4), event(DAY + 6)]
    check(
        traffic.peak_concurrency,
        rows,
        [
            (march_date(2), 2, timestamp_at(DAY - 4)),
            (march_date(3), 2, timestamp_at(DAY)),
        ],
    )


def test_percentiles_use_nearest_rank_method(check):
    rows = [event(n, duration_sec=n) for n in range(1, 102)]
    rows += [
        event(-n, duration_sec=duration, action=None)
        for n, duration in enumerate([5, 5, 7, 900])
    ]
    expected = [
        ("mobile", "view", 101, 51, 91, 100, 101),
        ("mobile", None, 4, 5, 900, 900, 900),
    ]
    check(traffic.duration_percentiles, rows, expected)


def test_hour_without_events_is_flagged_as_drop(check):
    counts_by_hour = {0: (10, 0), 1: (10, 1), 2: (1, 11), 3: (1, 10)}
    rows = [
        row
        for hour, (baseline, observed) in counts_by_hour.items()
        for day, count in enumerate([baseline] * 7 + [observed])
        for row in make_concurrent_events(count, day * DAY + hour * HOUR)
    ]
    expected = [
        ("north", march_date(9), 0, 0, 10.0, "drop"),
        ("north", march_date(9), 2, 11, 1.0, "spike"),
    ]
    check(traffic.hourly_anomalies, rows, expected)


def test_rejected_row_gets_first_matching_reason(spark):
    rejected = [
        (event(0), "duplicate"),
        (event(1), "duplicate"),
        (event(1, price=None), "bad_price"),
        (event(2, user_id="", duration_sec=0), "empty_user"),
        (event(3, duration_sec=0, price=-1.0), "bad_duration"),
        (event(price=-0.01, timestamp=None), "bad_price"),
        (event(timestamp="2026-02-30 00:00:00"), "bad_timestamp"),
    ]
    raw_df = make_df(
        spark,
        [event(0), event(4, user_id=None, price=0.0), *(row for row, _ in rejected)],
    )
    expected = [(*row.values(), reason) for row, reason in rejected]
    assert_same_rows(audits.rejected_rows(raw_df).collect(), expected)


def test_row_funnel_counts_remaining_rows_at_each_stage(spark):
    # Synthetic input: a duplicate, a negative price, an invalid timestamp and a malformed line.
    valid_line = "u,s,view,2026-03-02 00:00:00,r,d,1,p,1"
    lines = [
        HEADER,
        "",
        " ",
        valid_line,
        valid_line,
        "u,s,view,x,r,d,1,p,-1",
        ",,,y,,,1,,0",
        "broken",
    ]
    rows = [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines, 1)]
    funnel_df = audits.row_funnel(parse_lines(make_df(spark, rows, LINES_SCHEMA)))
    assert collect_sorted_rows(funnel_df) == [(5, 1, 3, 2, 1)]


def test_table_comparison_counts_changed_event_on_both_sides(spark, check):
    unknown_user_rows = [event(2, user_id=None), event(2, user_id="unknown_user")]
    old_df = cleaned(
        spark, [event(0, session_id=None), event(1), *unknown_user_rows, event(DAY)]
    )
    new_rows = [
        event(0, session_id=None),
        event(1, price=2.0),
        unknown_user_rows[0],
        event(2 * DAY),
    ]
    expected = [
        (march_date(2), 4, 3, 2, 1),
        (march_date(3), 1, 0, 1, 0),
        (march_date(4), 0, 1, 0, 1),
    ]
    check(lambda new_df: audits.compare_tables(old_df, new_df), new_rows, expected)


def test_time_to_first_purchase_censors_users_at_end_of_data(check):
    rows = [event(0, user_id=user) for user in "abc"] + [event(2 * DAY, user_id="late")]
    rows += [event(1, user_id="a", **BUY), event(2 * DAY, user_id="b", **BUY)]
    expected = [(0, 4, 1, 0.25), (1, 3, 0, 0.25), (2, 2, 1, 0.625), (3, 1, 0, 0.625)]
    check(
        conversions.time_to_first_purchase,
        [*rows, event(3 * DAY, user_id=None)],
        expected,
    )


def test_discounts_are_compared_with_same_product_at_regular_price(check):
    rows = [
        *make_concurrent_events(4, price=100.0),
        *make_concurrent_events(1, 1, **CART),
        event(session_id="dear", price=120.0),
    ]
    rows += [
        *make_concurrent_events(2, name="sale", price=81.0),
        *make_concurrent_events(2, 1, name="sale", **CART),
    ]
    check(products.discount_effects, rows, [(20, 2, 2, 0.5, 4.0)])


def test_association_rules_have_confidence_and_lift(check):
    rows = [
        event(second, session_id=f"s{i}", product_id=product, **CART)
        for i, basket in enumerate(["ab", "ab", "a", "c"])
        for second, product in enumerate(basket)
    ]
    expected = [(["a"], "b", 2, 2 / 3, 4 / 3), (["b"], "a", 2, 1.0, 4 / 3)]
    check(
        lambda events_df: products.derive_association_rules(
            products.frequent_baskets(events_df)
        ),
        rows,
        expected,
    )


def test_drift_is_total_variation_distance(spark):
    old_df, new_df = (
        cleaned(spark, [event(n, device=device) for n, device in enumerate(devices)])
        for devices in ("aaab", "abbc")
    )
    drift_by_column = {
        column: metrics
        for column, *metrics in audits.measure_drift(old_df, new_df).collect()
    }
    assert drift_by_column.pop("device") == [0.5, "a", 0.75, 0.25]
    assert {distance for distance, *_ in drift_by_column.values()} == {0.0}


def test_outlier_price_does_not_split_validity_period(check):
    prices_by_hour = {
        0: [7],
        1: [10],
        2: [10, 3, 10],
        5: [99],
        6: [10],
        20: [8],
        30: [8],
        40: [10, 10],
    }
    rows = [
        event(hour * HOUR + n, price=float(price))
        for hour in prices_by_hour
        for n, price in enumerate(prices_by_hour[hour])
    ]
    expected = [
        ("p1", 1, 10.0, timestamp_at(HOUR), timestamp_at(20 * HOUR), 4, 3),
        ("p1", 2, 8.0, timestamp_at(20 * HOUR), timestamp_at(40 * HOUR), 2, 0),
        ("p1", 3, 10.0, timestamp_at(40 * HOUR), None, 2, 0),
    ]
    check(products.price_history, rows, expected)
