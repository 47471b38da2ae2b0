"""Standard aggregations over cleaned events.

Distinct user counts are exact. Spark groups by user first, with partial aggregation in every
task, so a skewed user, region or date does not overload a single task.
"Revenue" and "spent" here are the sum of the price on every event, regardless of action.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, desc, lit, zeroifnull

from footfall.operators.ranking import top_ranked

TOP_USERS = 100
SAMPLE_COLUMNS = ("user_id", "action", "region", "device", "duration_sec", "event_date")


def activity_by_region_hour(events: DataFrame) -> DataFrame:
    """Aggregate events, users, mean duration and revenue by region, date and hour."""
    return events.groupBy("region", "event_date", "event_hour").agg(
        F.count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        avg("duration_sec").alias("avg_duration"),
        F.sum("price").alias("total_revenue"),
        avg("price").alias("avg_price"),
    )


def device_statistics(events: DataFrame) -> DataFrame:
    """Aggregate events (as ``session_count``), mean duration and users by device and duration category."""
    return events.groupBy("device", "session_category").agg(
        F.count("*").alias("session_count"),
        avg("duration_sec").alias("avg_duration"),
        count_distinct("user_id").alias("unique_users"),
    )


def user_totals(events: DataFrame) -> DataFrame:
    """Aggregate events (as ``total_sessions``), duration and spend by user and region."""
    return events.groupBy("user_id", "region").agg(
        F.count("*").alias("total_sessions"),
        F.sum("duration_sec").alias("total_time"),
        F.sum("price").alias("total_spent"),
    )


def rank_users(totals: DataFrame, count: int = TOP_USERS) -> DataFrame:
    """Return the top :func:`user_totals` rows by event count; ties sort by user, then region."""
    return top_ranked(totals, [desc("total_sessions"), "user_id", "region"], count)


def top_users(events: DataFrame, count: int = TOP_USERS) -> DataFrame:
    """Return the most active (user, region) pairs, ranked from 1."""
    return rank_users(user_totals(events), count)


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate events, users and revenue by date."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("daily_events"),
        count_distinct("user_id").alias("daily_users"),
        F.sum("price").alias("daily_revenue"),
    )


def daily_regions(events: DataFrame) -> DataFrame:
    """Aggregate events, users, duration and revenue by date and region."""
    return events.groupBy("event_date", "region").agg(
        F.count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        F.sum("duration_sec").alias("total_time"),
        F.sum("price").alias("total_revenue"),
    )


def daily_actions(events: DataFrame) -> DataFrame:
    """Count events and distinct users by date and action."""
    return events.groupBy("event_date", "action").agg(
        F.count("*").alias("event_count"),
        count_distinct("user_id").alias("unique_users"),
    )


def daily_volume(events: DataFrame) -> DataFrame:
    """Compute control totals for a stored table: event count and total duration by date."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("event_count"), F.sum("duration_sec").alias("total_time")
    )


def top_regions(hourly: DataFrame, count: int = 5) -> DataFrame:
    """Return the top regions by event count, rolled up from :func:`activity_by_region_hour`."""
    regions = hourly.groupBy("region").agg(F.sum("total_events").alias("total_events"))
    return regions.orderBy(desc("total_events"), "region").limit(count)


def latest_days(daily: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recent rows of :func:`daily_activity`."""
    return daily.orderBy(desc("event_date")).limit(count)


def earliest_days(daily: DataFrame, count: int = 3) -> DataFrame:
    """Return the oldest rows of :func:`daily_activity`."""
    return daily.orderBy("event_date").limit(count)


def sample(events: DataFrame, count: int = 5) -> DataFrame:
    """Return the :data:`SAMPLE_COLUMNS` of up to ``count`` arbitrary events."""
    return events.select(*SAMPLE_COLUMNS).limit(count)


def table_statistics(
    totals: DataFrame, daily: DataFrame, column_count: int
) -> DataFrame:
    """Summarise a cleaned table in one row from its :func:`user_totals` and :func:`daily_activity`."""
    return totals.unionByName(daily, allowMissingColumns=True).agg(
        zeroifnull(F.sum("total_sessions")).alias("clean_rows"),
        lit(column_count).alias("column_count"),
        F.min("event_date").alias("min_date"),
        F.max("event_date").alias("max_date"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("region").alias("unique_regions"),
    )
