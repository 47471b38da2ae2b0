"""Aggregate traffic metrics: seasonality, subtotals, percentiles, peak concurrency and anomalies."""

from itertools import compress, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from footfall.functions.rules import is_action
from footfall.functions.times import DAY, event_second, from_epoch_second, period_index
from footfall.functions.values import sum_where
from footfall.operators.timelines import with_preceding_aggregates, running_sum
from footfall.sinks.scratch import stage_with_metrics

ACTION_COLUMNS = {
    "view": "view_events",
    "click": "click_events",
    "search": "search_events",
    "add_to_cart": "cart_events",
    "purchase": "purchase_events",
}
PERCENTILES = (50, 90, 99)


def weekday_hour_profile(events: DataFrame) -> DataFrame:
    """Count events, users and actions for all 168 hours of the week, zero-filling empty hours."""
    group_keys = ["event_dayofweek", "event_hour"]
    counts = events.groupBy(*group_keys).agg(
        count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        *(
            count_if(is_action(action)).alias(name)
            for action, name in ACTION_COLUMNS.items()
        ),
        count_if(~is_action(*ACTION_COLUMNS)).alias("other_events"),
    )
    hour_spine = events.sparkSession.range(7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("event_dayofweek"),
        (col("id") % 24).cast("int").alias("event_hour"),
    )
    return hour_spine.join(broadcast(counts), group_keys, "left").fillna(0)


def sales_cube(events: DataFrame) -> DataFrame:
    """Cube events, users and revenue by region, device and price category; null means "all".

    A distinct count in a cube would shuffle every user eight times. Instead, one of each user's
    few pre-aggregated cells is flagged per group the user belongs to, and the cube counts the flags.
    """
    dimensions = ["region", "device", "price_category"]
    user_cells = events.groupBy(*dimensions, "user_id").agg(
        count("*").alias("events"),
        F.sum("price").alias("shown"),
        sum_where(is_action("purchase"), "price").alias("paid"),
    )
    cells_by_user = user_cells.groupBy("user_id").agg(
        collect_list(struct(*dimensions, "events", "shown", "paid")).alias("cells")
    )
    # The grouping sets are generated in grouping id order.
    flags, position = {}, col("place")
    for grouping_id, dimension_mask in enumerate(
        product((True, False), repeat=len(dimensions))
    ):
        groups = arrays_zip(
            *(f"cells.{name}" for name in compress(dimensions, dimension_mask))
        )
        first_position = (
            array_position(groups, groups[position]) - 1 if any(dimension_mask) else 0
        )
        flags[f"mark_{grouping_id}"] = lit(all(dimension_mask)) | (
            position == first_position
        )
    unique_users = array(*map(count_if, flags))[F.grouping_id().cast("int")]
    return (
        cells_by_user.select("cells", posexplode("cells").alias("place", "cell"))
        .withColumns(flags)
        .select("cell.*", *flags)
        .cube(*dimensions)
        .agg(
            F.sum("events").alias("total_events"),
            unique_users.alias("unique_users"),
            F.sum("shown").alias("total_revenue"),
            F.sum("paid").alias("purchase_revenue"),
        )
    )


def duration_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact nearest-rank duration percentiles for each device and action.

    Percentiles are derived from a histogram whose size scales with the maximum duration in
    seconds rather than the number of events.
    """
    group_keys = ["device", "action"]
    duration_window = Window.partitionBy(*group_keys).orderBy("duration_sec")
    full_group_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        events.groupBy(*group_keys, "duration_sec")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "up_to": F.sum("n").over(duration_window),
                "all": F.sum("n").over(full_group_window),
            }
        )
    )
    duration = col("duration_sec")
    percentiles = [
        F.min(when(col("up_to") * 100 >= col("all") * p, duration)).alias(f"p{p}")
        for p in PERCENTILES
    ]
    return histogram.groupBy(*group_keys).agg(
        F.sum("n").alias("event_count"),
        *percentiles,
        F.max("duration_sec").alias("max_duration"),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the peak concurrent event count and its time for each date on which an event starts.

    Uses a sweep line: starts and ends are netted per second, then accumulated with days processed
    in parallel. A zero delta at midnight captures peaks caused by events from earlier days.
    """
    second = col("second")
    day = period_index(second, DAY)
    boundaries = [(second, 1), (second + col("duration_sec"), -1), (day * DAY, 0)]
    deltas = [
        struct(ts.alias("second"), lit(delta).alias("move")) for ts, delta in boundaries
    ]
    net_changes = (
        events.select(event_second(), "duration_sec")
        .select(inline(array(*deltas)))
        .groupBy("second")
        .agg(F.sum("move").alias("change"), bool_or(col("move") == 1).alias("starts"))
    )
    running_totals = with_preceding_aggregates(
        net_changes, [], day, ["second"], before=running_sum(col("change"))
    )
    active_count = (col("before") + col("change")).alias("active")
    peak = F.max(struct(active_count, (-second).alias("earliness")))
    return (
        running_totals.groupBy(date_from_unix_date(day).alias("event_date"))
        .agg(
            peak["active"].alias("peak_active"),
            from_epoch_second(-peak["earliness"]).alias("peak_at"),
            bool_or("starts").alias("starts"),
        )
        .filter("starts")
        .drop("starts")
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` per region, date and hour, omitting empty hours."""
    return events.groupBy("region", "event_date", "event_hour").agg(
        count("*").alias("events")
    )


def hourly_anomalies(
    events: DataFrame, days: int = 7, min_difference: int = 10, deviations: int = 4
) -> DataFrame:
    """Detect spikes and drops in a region's traffic relative to the same hour on previous days.

    Hours without events count as 0. Instead of zero-filling a date spine, each count is exploded
    to the next ``days`` dates, whose baselines include it. The threshold check is rearranged into
    integer arithmetic so that floating-point error cannot affect borderline cases.
    """
    day = unix_date("event_date")
    counts, date_range = stage_with_metrics(
        hourly_counts(events), first=F.min(day) + days, last=F.max(day)
    )
    age_days = col("age")
    decimal_type = "decimal(18,0)"
    baseline_count = when(age_days > 0, col("events")).otherwise(0).cast(decimal_type)
    hourly_stats = (
        counts.withColumn("age", explode(sequence(lit(0), lit(days))))
        .withColumn("event_date", date_add("event_date", age_days))
        .filter(day.between(lit(date_range["first"]), lit(date_range["last"])))
        .groupBy("region", "event_date", "event_hour")
        .agg(
            sum_where(age_days == 0, "events").alias("event_count"),
            sum_where(age_days > 0, "events").alias("total"),
            F.sum(baseline_count * baseline_count).alias("squares"),
        )
    )
    baseline_total = col("total").cast(decimal_type)
    scaled_diff = (col("event_count") * days - col("total")).cast(decimal_type)
    scaled_variance = col("squares") * days - baseline_total * baseline_total
    is_anomaly = (F.abs(scaled_diff) >= min_difference * days) & (
        scaled_diff * scaled_diff > scaled_variance * deviations**2
    )
    return hourly_stats.filter(is_anomaly).select(
        "region",
        "event_date",
        "event_hour",
        "event_count",
        (col("total") / days).alias("baseline"),
        when(scaled_diff > 0, "spike").otherwise("drop").alias("direction"),
    )
