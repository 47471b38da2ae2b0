"""The standard aggregates, updated incrementally from the live feed.

Running totals are kept in the state store, so a micro-batch never rereads earlier events for the
days or users it updates.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions.times import DAY, HOUR
from footfall.operators import activity
from footfall.schema import AGGREGATE_SCHEMAS, FEED_SCHEMA
from footfall.sinks.files import Location
from footfall.streaming import feed
from footfall.streaming.follower import TwoStageStreamJob
from footfall.streaming.job import create_update_writer
from footfall.streaming.stores import AppendLog, Snapshots


class _IncrementalAggregateJob(TwoStageStreamJob):
    """Upserts the updates from a streaming aggregation into a small snapshot table."""

    table_name: str

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        schema = StructType.fromDDL(AGGREGATE_SCHEMAS[self.table_name])
        self.table = Snapshots(folder / self.table_name, schema)

    @abstractmethod
    def aggregate(self, events_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over the event log."""

    @abstractmethod
    def upsert(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge a micro-batch's updates into the previous snapshot and return the new snapshot."""

    def follow(self, events_df: DataFrame) -> DataStreamWriter:
        return create_update_writer(self.aggregate(events_df), self._store)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            self.upsert(self.table.as_of(batch_id - 1), updates_df), batch_id
        )


class _ExactUserCountJob(_IncrementalAggregateJob):
    """Maintains totals and an exact distinct user count per group.

    Streaming does not support distinct aggregations, so the state holds one row per group, with a
    null ``member``, and one row per user in that group. Group rows emit the totals; user rows are
    emitted only once, when they first appear.
    """

    group: tuple[str, ...]
    users_column: str

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return the aggregate expressions by column name. The event count must come first."""

    def aggregate(self, events_df: DataFrame, *extra_keys: str) -> DataFrame:
        totals = struct(*(expr.alias(name) for name, expr in self.measures().items()))
        return (
            feed.with_batch_time(events_df)
            .withColumn("member", explode(array("user_id", lit(None))))
            .groupBy(*self.group, *extra_keys, "member")
            .agg(totals.alias("totals"), feed.is_new_group().alias("is_new"))
            .filter(isnull("member") | col("is_new"))
            .select(
                *self.group,
                when(isnull("member"), col("totals")).alias("totals"),
                isnotnull("member").cast("long").alias(self.users_column),
            )
        )

    def upsert(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        previous_df = existing_df.withColumn("totals", struct(*self.measures())).select(
            *updates_df.columns
        )
        # The event count only increases, so the maximum totals struct is the latest.
        return (
            previous_df.union(updates_df)
            .groupBy(*self.group)
            .agg(
                F.max("totals").alias("totals"),
                F.sum(self.users_column).alias(self.users_column),
            )
            .select(*self.group, self.users_column, "totals.*")
        )


class DailyActivity(_ExactUserCountJob):
    """Aggregates events, users and revenue per date, including arbitrarily late events."""

    table_name = "daily_activity"
    logged = ("user_id", "event_date", "price")
    group = ("event_date",)
    users_column = "daily_users"

    def measures(self) -> dict[str, Column]:
        return {"daily_events": count("*"), "daily_revenue": F.sum("price")}


class HourlyActivity(_ExactUserCountJob):
    """Aggregates activity per region and hour.

    Records that arrive more than a day early or late are stored separately for backfill.
    """

    table_name = "activity_by_region_hour"
    logged = ("user_id", "region", "event_date", "event_hour", "duration_sec", "price")
    timely_only = True
    group = ("region", "event_date", "event_hour")
    users_column = "unique_users"

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        self.set_aside = AppendLog(folder / "set_aside", FEED_SCHEMA)

    def measures(self) -> dict[str, Column]:
        return {
            "total_events": count("*"),
            "avg_duration": avg("duration_sec"),
            "total_revenue": F.sum("price"),
            "avg_price": avg("price"),
        }

    def aggregate(self, events_df: DataFrame, *extra_keys: str) -> DataFrame:
        hour_start_epoch = (
            unix_date("event_date").cast("long") * DAY + col("event_hour") * HOUR
        )
        watermarked_df = events_df.withColumn(
            "hour_start", timestamp_seconds(hour_start_epoch)
        ).withWatermark("hour_start", f"{feed.WATERMARK_DELAY + HOUR} seconds")
        return super().aggregate(watermarked_df, "hour_start", *extra_keys)

    def writers(self) -> dict[str, DataStreamWriter]:
        backfill_df = self.deliveries().filter(feed.exceeds_max_lag())
        return {
            "set_aside": create_update_writer(backfill_df, self.set_aside.append),
            **super().writers(),
        }


class TopUsers(_IncrementalAggregateJob):
    """Ranks the most active (user, region) pairs by running totals over the whole stream."""

    table_name = "top_users"
    logged = ("user_id", "region", "duration_sec", "price")

    def aggregate(self, events_df: DataFrame) -> DataFrame:
        return activity.user_totals(events_df)

    def upsert(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Totals only increase, so every top user was either already ranked or just updated.
        latest_totals = F.max(struct("total_sessions", "total_time", "total_spent"))
        grouped_candidates = (
            existing_df.drop("rank")
            .unionByName(updates_df)
            .groupBy("user_id", "region")
        )
        totals_df = grouped_candidates.agg(latest_totals.alias("totals")).select(
            "user_id", "region", "totals.*"
        )
        return activity.rank_users(totals_df)
