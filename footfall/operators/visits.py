"""Sessionise each user's events into visits, splitting on gaps over 30 minutes, not session IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from footfall.functions.rules import is_known_user
from footfall.functions.times import (
    MINUTE,
    epoch_second,
    period_index,
    interval_seconds,
)

INACTIVITY_TIMEOUT = 30 * MINUTE


def inactivity_visits(events: DataFrame, pause: int = INACTIVITY_TIMEOUT) -> DataFrame:
    """Return one row per visit for each known user, numbered chronologically from 1."""
    return _merge_spans(_activity_spans(events, pause), pause)


def _activity_spans(events: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of ``pause`` seconds.

    Events in the same window always belong to the same visit. With the default timeout, this
    leaves at most 48 rows per user per day, regardless of event volume.
    """
    period = period_index(epoch_second(col("event_timestamp")), pause)
    return (
        events.filter(is_known_user())
        .groupBy("user_id", period.alias("period"))
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("last_event_at"),
            count("*").alias("event_count"),
            F.sum("duration_sec").alias("total_time"),
        )
        .drop("period")
    )


def _merge_spans(spans: DataFrame, pause: int) -> DataFrame:
    """Merge each user's spans into visits when they are at most ``pause`` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = lag("last_event_at").over(user_window)
    return (
        spans.withColumn(
            "after_pause", col("started_at") > previous_end + interval_seconds(pause)
        )
        .withColumn("visit_no", 1 + count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("total_time").alias("total_time"),
        )
    )
