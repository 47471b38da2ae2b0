"""Tests for shuffle skew when one user, session, product or duplicate row is a third of the data."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    overlay,
    pmod,
    rank,
    when,
    xxhash64,
)

from footfall.models import anomalies
from footfall.operators import (
    activity,
    audits,
    cleaning,
    conversions,
    journeys,
    products,
    sessions,
    traffic,
    users,
    visits,
)
from footfall.schema import RAW_COLUMNS
from footfall.sinks import scratch
from footfall.sources.generator import generate_events
from tests.support import event, settings, measure_shuffle_sizes

ROWS = 60_000
PARTITIONS = 24

# A uniform distribution gives each partition 4%; an unsplit hot key gives one of them over 20%.
MAX_PARTITION_SHARE = 0.12


def make_skewed_rows(spark, *columns):
    raw_df = generate_events(spark, ROWS, datetime(2026, 3, 31), days=7)
    is_hot_key = pmod(xxhash64("user_id"), lit(3)) == 0
    overrides = {
        name: when(is_hot_key, event()[name]).otherwise(col(name)) for name in columns
    }
    return scratch.stage(raw_df.withColumns(overrides).select(*RAW_COLUMNS))


@pytest.fixture(scope="module")
def events(spark):
    raw_df = make_skewed_rows(spark, "user_id", "session_id", "product_id")
    return scratch.stage(cleaning.clean_events(raw_df))


def make_burst_events(spark, *columns):
    """Build events with all hot-key rows in one minute, to mimic a large table's per-second volume."""
    raw_df = make_skewed_rows(spark, *columns)
    is_hot_key = col(columns[0]) == event()[columns[0]]
    burst_timestamp = when(is_hot_key, overlay("timestamp", lit("2026-03-27 12:00"), 1))
    raw_df = raw_df.withColumn("timestamp", coalesce(burst_timestamp, "timestamp"))
    events = scratch.stage(cleaning.clean_events(raw_df))
    assert events.filter(is_hot_key).count() > 0.3 * events.count()
    return events


@pytest.fixture
def largest_share(spark, frames_of):
    """Yield a function giving the size ratio of the largest shuffle partition to the largest shuffle."""

    def measure_skew(operator, input_df):
        shuffles = [
            s for df in frames_of(operator, input_df) for s in measure_shuffle_sizes(df)
        ]
        return max(map(max, shuffles)) / max(map(sum, shuffles))

    large_cluster_conf = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_cluster_conf):
        yield measure_skew


def test_metric_detects_skew_in_naive_window(events, largest_share):
    def rank_per_user(df):
        return df.select(
            "*", rank().over(Window.partitionBy("user_id").orderBy("price"))
        )

    assert largest_share(rank_per_user, events) > 0.2


@pytest.mark.parametrize(
    "operator",
    [
        activity.daily_activity,
        anomalies.session_traits,
        conversions.abandoned_carts,
        conversions.attribute_purchases,
        journeys.action_transitions,
        journeys.top_paths,
        products.price_history,
        sessions.purchase_funnel,
        sessions.session_summary,
        traffic.sales_cube,
        users.burst_users,
        users.region_history,
        visits.inactivity_visits,
    ],
)
def test_hot_keys_do_not_skew_shuffles(events, largest_share, operator):
    assert largest_share(operator, events) < MAX_PARTITION_SHARE


@pytest.mark.parametrize(
    "operator, key",
    [
        (conversions.abandoned_carts, "user_id"),
        (conversions.attribute_purchases, "user_id"),
        (journeys.action_transitions, "session_id"),
        (products.price_history, "user_id"),
        (products.product_moves, "session_id"),
        (users.region_history, "user_id"),
    ],
)
def test_hot_key_burst_does_not_skew_shuffles(spark, largest_share, operator, key):
    assert (
        largest_share(operator, make_burst_events(spark, key, "product_id"))
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("operator", [cleaning.clean_events, audits.duplicate_keys])
def test_duplicate_rows_are_combined_before_shuffle(spark, largest_share, operator):
    assert (
        largest_share(operator, make_skewed_rows(spark, *RAW_COLUMNS))
        < MAX_PARTITION_SHARE
    )
