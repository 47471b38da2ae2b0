"""Session analytics. A session is keyed by a nonempty ``session_id`` and may span users and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    nullif,
    size,
    struct,
    try_divide,
    when,
)

from footfall.functions.rules import is_action, is_known_user
from footfall.functions.times import event_second
from footfall.functions.values import is_nonempty, sum_where
from footfall.operators.spreading import KEY_HASH, prepend_key_hash
from footfall.operators.timelines import hourly_slice


def session_events(events: DataFrame) -> DataFrame:
    """Return events that have a session id, with their start time in epoch seconds as ``second``."""
    return events.filter(is_nonempty("session_id")).select("*", event_second())


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, entry and exit actions, and purchases."""
    timed_action = struct("event_timestamp", "action")
    is_purchase = is_action("purchase")
    return (
        session_events(events)
        .groupBy(*prepend_key_hash("session_id"))
        .agg(
            F.min(timed_action)["event_timestamp"].alias("started_at"),
            F.max(timed_action)["event_timestamp"].alias("last_event_at"),
            count("*").alias("event_count"),
            F.sum("duration_sec").alias("total_time"),
            count_distinct(nullif("product_id", lit(""))).alias("products"),
            F.min(timed_action)["action"].alias("entry_action"),
            F.max(timed_action)["action"].alias("exit_action"),
            count_if(is_purchase).alias("purchases"),
            sum_where(is_purchase, "price").alias("purchase_revenue"),
        )
        .drop(KEY_HASH)
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per start date at each ordered funnel stage: view, add to cart, purchase.

    The funnel depends on the first add-to-cart after the session's first view. That event is
    either the first add-to-cart of its hour or the first after that hour's first view, so the
    hourly pre-aggregation keeps only those two candidates per session.
    """
    second = col("second")
    session_hours = (
        session_events(events)
        .withColumn("hour", hourly_slice())
        .groupBy("hour", "session_id")
        .agg(
            F.min("event_date").alias("start_date"),
            F.min(when(is_action("view"), second)).alias("first_view"),
            F.max(when(is_action("purchase"), second)).alias("last_purchase"),
            collect_set(when(is_action("add_to_cart"), second)).alias("carts"),
        )
    )
    cart_candidates = array(array_min("carts"), _first_cart_after_view())
    session_hours = session_hours.withColumn(
        "candidates", when(size("carts") > 0, cart_candidates)
    )
    sessions = session_hours.groupBy(*prepend_key_hash("session_id")).agg(
        F.min("start_date").alias("start_date"),
        F.min("first_view").alias("first_view"),
        F.max("last_purchase").alias("last_purchase"),
        flatten(collect_list("candidates")).alias("carts"),
    )
    return (
        sessions.withColumn("carted_at", _first_cart_after_view())
        .groupBy("start_date")
        .agg(
            count("*").alias("sessions"),
            count("first_view").alias("viewed"),
            count("carted_at").alias("carted"),
            count_if(col("last_purchase") > col("carted_at")).alias("purchased"),
        )
        .withColumn("conversion", try_divide("purchased", "viewed"))
    )


def recover_unknown_users(events: DataFrame) -> DataFrame:
    """Return each session with anonymous events, and its known user if there is exactly one."""
    session_users = (
        session_events(events)
        .groupBy("session_id", "user_id")
        .agg(count("*").alias("n"))
    )
    known_user_count = count_if(is_known_user())
    return (
        session_users.groupBy("session_id")
        .agg(
            sum_where(~is_known_user(), "n").alias("unknown_events"),
            known_user_count.alias("candidates"),
            when(
                known_user_count == 1, F.max(when(is_known_user(), col("user_id")))
            ).alias("recovered_user_id"),
        )
        .filter(col("unknown_events") > 0)
    )


def _first_cart_after_view() -> Column:
    return array_min(F.filter("carts", lambda cart_time: cart_time > col("first_view")))
