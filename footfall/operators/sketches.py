"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling all users.

Each task builds one sketch per group. A large job has too many tasks for a single reducer to
merge them all, so they are merged in two stages: within salt buckets, then across buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
)

from footfall.functions.rules import is_known_user
from footfall.operators.ranking import with_preceding_sums
from footfall.operators.spreading import join_lookup

# Base-2 logarithms of the sketch sizes. Both give a standard error of under 0.6%.
HLL_SIZE = 15
THETA_SIZE = 15

# Keeps the rank error of an estimated quantile within 0.15%.
KLL_SIZE = 2048

SALT_BUCKETS = 256

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
KEY_COLUMNS = ("user_id", "session_id", "product_id")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return each date's exact ``daily_events`` count and a HyperLogLog sketch of its ``users``."""
    partial_sketches = events.groupBy("event_date", _partition_salt()).agg(
        count("*").alias("events"), hll_sketch_agg("user_id", HLL_SIZE).alias("users")
    )
    return partial_sketches.groupBy("event_date").agg(
        F.sum("events").alias("daily_events"), hll_union_agg("users").alias("users")
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative users from :func:`daily_user_sketches`.

    The windows are unpartitioned but process only one row of about 16 KB per calendar day.
    """
    date_window = Window.orderBy(unix_date("event_date"))
    merged_sketch = hll_union_agg("users")
    return sketches.select(
        "event_date",
        "daily_events",
        hll_sketch_estimate("users").alias("daily_users"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "users_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("users_to_date"),
    )


def price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate price quartiles and the 99th percentile per region and overall (null region)."""
    region_sketches = (
        events.filter(~isnan("price"))
        .groupBy("region", _partition_salt())
        .agg(kll_sketch_agg_double("price", KLL_SIZE).alias("prices"))
        .rollup("region")
        .agg(kll_merge_agg_double("prices", KLL_SIZE).alias("prices"))
    )
    quantiles = [
        kll_sketch_get_quantile_double("prices", lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    event_count = kll_sketch_get_n_double("prices").alias("event_count")
    return region_sketches.select("region", event_count, *quantiles)


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users, sessions and products that account for at least ``min_share`` of raw rows.

    Builds a frequent-items sketch per column in a single pass, sized to keep the count error
    below a tenth of ``min_share``. Values estimated at 90% of ``min_share`` or more are reported.
    """
    threshold = 0.9 * min_share
    top_k = lit(int(2 / min_share))
    max_items_tracked = lit(int(50 / min_share))
    sketches = [
        call_function("approx_top_k_accumulate", name, max_items_tracked).alias(name)
        for name in KEY_COLUMNS
    ]
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    estimates = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        raw.groupBy(_partition_salt())
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(KEY_COLUMNS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "rows",
            "column_name",
            inline(estimates).alias("key_value", "estimated_rows"),
        )
        .filter(
            isnotnull("key_value") & (col("estimated_rows") >= col("rows") * threshold)
        )
        .drop("rows")
    )


def region_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of regions.

    Events are aggregated to one theta sketch per region. Only those sketches are joined, once
    per output row.
    """
    region_sketches = (
        events.filter(is_known_user())
        .groupBy("region", _partition_salt())
        .agg(theta_sketch_agg("user_id", THETA_SIZE).alias("users"))
        .groupBy("region")
        .agg(theta_union_agg("users", THETA_SIZE).alias("users"))
    )
    indexed = with_preceding_sums(region_sketches, ["region"], number=lit(1))
    regions_a = indexed.toDF("region_a", "users_a", "number")
    regions_b = (
        indexed.toDF("region_b", "users_b", "number")
        .filter(col("number") > 0)
        .withColumn("number", explode(sequence(lit(0), col("number") - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", THETA_SIZE))
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        join_lookup(regions_b, regions_a, ["number"])
        .select(
            "region_a",
            "region_b",
            union_size.alias("either_users"),
            intersection_size.alias("shared_users"),
        )
        .withColumn("shared_users", least("shared_users", "either_users"))
    )


def _partition_salt() -> Column:
    return (spark_partition_id() % SALT_BUCKETS).alias("lane")
