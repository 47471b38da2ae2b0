"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col, when

from footfall.operators import activity, conversions, journeys, products, traffic
from footfall.operators.ranking import top_per_group
from footfall.operators.spreading import join_lookup
from footfall.queries import quality
from footfall.queries.inputs import load_history_events
from tests.support import executed_plan, settings


@pytest.fixture
def events(spark, data_dirs):
    return load_history_events(spark, data_dirs["small"])


def test_cleaning_shuffles_once_after_map_side_deduplication(events):
    _, before_shuffle = executed_plan(events).split("Exchange")
    assert "partial_min" in before_shuffle


def test_date_filter_is_pushed_below_cleaning_shuffle(events):
    _, before_shuffle = executed_plan(events.filter("event_date = '2026-03-03'")).split(
        "Exchange"
    )
    assert "2026-03-03" in before_shuffle


def test_top_users_avoids_global_sort(events):
    plan = executed_plan(activity.top_users(events))
    assert "TakeOrderedAndProject(limit=100" in plan and "rangepartitioning" not in plan


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    _, before_shuffle = executed_plan(top_per_group(df, ["group"], ["id"], 3)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "operator",
    [
        journeys.action_transitions,
        conversions.attribute_purchases,
        conversions.abandoned_carts,
        products.product_moves,
        traffic.peak_concurrency,
    ],
)
def test_lookback_operators_scan_input_once(events, frames_of, operator):
    plan = "\n".join(map(executed_plan, frames_of(operator, events)))
    assert len(re.findall("FileScan.*ReadSchema.*timestamp:string", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_lookup_join_splits_skewed_partition_without_broadcast(spark):
    join_key = when(col("id") % 3 > 0, col("id") % 5000).otherwise(0)
    df = spark.range(300_000, numPartitions=8).withColumn("key", join_key)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined_df.groupBy("key").sum("id", "count"))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="int in the rows but bigint"):
        join_lookup(
            spark.range(5).select(col("id").cast("int")), spark.range(5), ["id"]
        )


def test_profiling_prunes_unused_columns(spark, data_dirs):
    plan = executed_plan(quality.unexpected_values(spark, data_dirs["small"]))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<action:string,device:string>"
    }
