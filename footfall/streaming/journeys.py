"""Streaming jobs whose results can be updated by late events: visits and cart outcomes.

Only on-time events are processed, so state is bounded to two days of traffic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions.rules import is_action, is_known_user
from footfall.functions.times import MINUTE, interval_seconds
from footfall.functions.values import is_nonempty
from footfall.operators.spreading import join_lookup
from footfall.operators.visits import INACTIVITY_TIMEOUT
from footfall.sinks.files import Location
from footfall.streaming import feed
from footfall.streaming.follower import FOLLOWING, TwoStageStreamJob
from footfall.streaming.job import create_update_writer
from footfall.streaming.stores import AppendLog

CART_CONVERSION_WINDOW = 30 * MINUTE


class Visits(TwoStageStreamJob):
    """Sessionize each user's events into visits; a late event can merge two adjacent visits.

    Visits are session windows. Each is appended to the ``closed_visits`` table once the watermark
    passes its end; until then it is read from the state store.
    """

    logged = ("user_id", "event_timestamp", "duration_sec")
    timely_only = True

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        schema_ddl = (
            "user_id string, started_at timestamp_ntz, last_event_at timestamp_ntz, "
            "event_count long, total_time long"
        )
        self.closed = AppendLog(
            folder / "closed_visits", StructType.fromDDL(schema_ddl)
        )

    def wanted(self) -> Column:
        return is_known_user()

    def follow(self, events: DataFrame) -> DataStreamWriter:
        # Timestamps are whole seconds, so adding 0.5 keeps a gap equal to the timeout in one visit.
        session_window = F.session_window(
            feed.WATERMARK_COLUMN, f"{INACTIVITY_TIMEOUT + 0.5} seconds"
        )
        visits = (
            feed.with_watermark(events)
            .groupBy("user_id", session_window)
            .agg(
                F.min("event_timestamp").alias("started_at"),
                F.max("event_timestamp").alias("last_event_at"),
                count("*").alias("event_count"),
                F.sum("duration_sec").alias("total_time"),
            )
        )
        return visits.writeStream.outputMode("append").foreachBatch(self.closed.append)

    def result(self) -> DataFrame:
        batch_id = self.last_batch(FOLLOWING)
        closed_visits = self.closed.read(up_to_batch=batch_id)
        if batch_id < 0:
            return closed_visits
        state_df = self.read_state(FOLLOWING, batch_id)
        # State store columns are named after their aggregate functions.
        column_mapping = {
            "min": "started_at",
            "max": "last_event_at",
            "count": "event_count",
            "sum": "total_time",
        }
        return closed_visits.unionByName(
            state_df.withColumnsRenamed(column_mapping).select(closed_visits.columns)
        )


class CartOutcomes(TwoStageStreamJob):
    """Match each cart event to the first purchase of its session and product within 30 minutes.

    A stream-stream join would pair every cart event in a busy session with every purchase.
    Instead, one-hour sliding windows collect the distinct timestamps of both, at most 3600 each.
    Every cart event shares at least one window with all of its candidate purchases.
    """

    logged = ("arrival_id", "session_id", "product_id", "action", "event_timestamp")
    timely_only = True

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        schema_ddl = (
            "session_id string, product_id string, carted_at timestamp_ntz, "
            "purchased_at timestamp_ntz"
        )
        self.matches = AppendLog(folder / "matches", StructType.fromDDL(schema_ddl))

    def wanted(self) -> Column:
        is_cart_or_purchase = is_action("add_to_cart", "purchase")
        return (
            is_cart_or_purchase & is_nonempty("session_id") & is_nonempty("product_id")
        )

    def follow(self, events: DataFrame) -> DataStreamWriter:
        sliding_window = window(
            feed.WATERMARK_COLUMN,
            f"{2 * CART_CONVERSION_WINDOW} seconds",
            f"{CART_CONVERSION_WINDOW} seconds",
        )
        later_purchases = F.filter(
            "purchases", lambda purchased_at: purchased_at > col("carted_at")
        )
        matches = (
            feed.with_watermark(events)
            .groupBy("session_id", "product_id", sliding_window)
            .agg(
                _collect_action_timestamps("add_to_cart").alias("carts"),
                _collect_action_timestamps("purchase").alias("purchases"),
            )
            .withColumn("carted_at", explode("carts"))
            .withColumn("purchased_at", array_min(later_purchases))
            .filter(
                col("purchased_at")
                <= col("carted_at") + interval_seconds(CART_CONVERSION_WINDOW)
            )
        )
        return create_update_writer(matches, self.matches.append)

    def result(self) -> DataFrame:
        join_keys = ["session_id", "product_id", "carted_at"]
        carts = self.log.read().filter(is_action("add_to_cart"))
        carts = carts.withColumnRenamed("event_timestamp", "carted_at")
        # A late purchase can only move a match earlier, so the earliest logged match is current.
        first_purchases = (
            self.matches.read()
            .groupBy(*join_keys)
            .agg(F.min("purchased_at").alias("purchased_at"))
        )
        return join_lookup(carts, first_purchases, join_keys, "left").select(
            "arrival_id", *join_keys, "purchased_at"
        )


def _collect_action_timestamps(action: str) -> Column:
    return collect_set(when(is_action(action), col("event_timestamp")))
