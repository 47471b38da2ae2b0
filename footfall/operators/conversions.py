"""Conversion analysis: last-touch attribution, cart abandonment and time to first purchase.

A range join would pair every purchase of a highly active user with each of their earlier events.
An as-of join instead puts both event types on one timeline and finds each row's nearest match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    product,
    unix_date,
    when,
)

from footfall.functions.rules import is_action, is_known_user
from footfall.functions.times import DAY, WEEK, event_second, from_epoch_second
from footfall.functions.values import is_nonempty
from footfall.operators.timelines import join_as_of
from footfall.sinks.scratch import stage, stage_with_metrics

TOUCH_ACTIONS = ("click", "search")


def attribute_purchases(events: DataFrame, within: int = WEEK) -> DataFrame:
    """Attribute purchases to the user's last click or search 1 to ``within`` seconds earlier."""
    is_purchase = is_action("purchase")
    timeline = events.filter(
        is_known_user() & is_action("purchase", *TOUCH_ACTIONS)
    ).select(
        "user_id",
        event_second(),
        "action",
        "device",
        when(is_purchase, col("session_id")).alias("session_id"),
        when(is_purchase, col("price")).alias("price"),
    )
    timeline = stage(timeline)
    touches = timeline.filter(~is_purchase).select(
        "user_id", "second", "action", "device"
    )
    purchases = join_as_of(timeline.filter(is_purchase), touches, ["user_id"])
    lag = col("second") - col("latest.second")
    return purchases.select(
        "user_id",
        "session_id",
        from_epoch_second(col("second")).alias("purchased_at"),
        "price",
        when(lag <= within, col("latest.action")).alias("touch_action"),
        when(lag <= within, col("latest.device")).alias("touch_device"),
        when(lag <= within, lag).alias("lag_sec"),
    )


def abandoned_carts(events: DataFrame, within: int = DAY) -> DataFrame:
    """Return cart events whose user did not buy the product in the next ``within`` seconds.

    Carts whose window extends past the end of the data have no known outcome and are excluded.
    """
    timeline, metrics = stage_with_metrics(
        events.select(
            "user_id", "product_id", "session_id", "action", "price", event_second()
        ),
        keep=is_known_user()
        & is_nonempty("product_id")
        & is_action("add_to_cart", "purchase"),
        end=F.max("second"),
    )
    # Negate the time so that the as-of join matches the first purchase after the cart event.
    is_purchase = is_action("purchase")
    deadline = col("second") + within
    reversed_time_cols = {
        "second": -col("second"),
        "carted_at": from_epoch_second(col("second")),
    }
    carts = timeline.filter(
        ~is_purchase & (deadline <= lit(metrics["end"]))
    ).withColumns(reversed_time_cols)
    join_keys = ["user_id", "product_id"]
    purchases = (
        timeline.filter(is_purchase)
        .withColumns(reversed_time_cols)
        .select(*join_keys, "second")
    )
    return (
        join_as_of(carts, purchases, join_keys)
        .filter(isnull("latest") | (col("second") - col("latest.second") > within))
        .select("user_id", "session_id", "carted_at", "product_id", "price")
    )


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of ``days`` from a user's first event to first purchase.

    Users without a purchase are right-censored: they count as at risk (``waiting``) only until
    the data ends. A simple conversion rate would be biased downwards by recently acquired users.
    """
    users = events.groupBy("user_id").agg(
        F.min("event_date").alias("came"),
        F.max("event_date").alias("seen"),
        F.min(when(is_action("purchase"), col("event_date"))).alias("bought"),
    )
    cohorts, metrics = stage_with_metrics(
        users.groupBy("came", "bought", is_known_user().alias("known")).agg(
            count("*").alias("users"),
            count("bought").alias("buyers"),
            F.max("seen").alias("seen"),
        ),
        keep=col("known"),
        end=F.max(unix_date("seen")),
    )
    days = coalesce(unix_date("bought"), lit(metrics["end"])) - unix_date("came")
    counts_by_duration = cohorts.groupBy(days.alias("days")).agg(
        F.sum("users").alias("users"), F.sum("buyers").alias("buyers")
    )
    # These unpartitioned windows process at most one row per day in the data's date range.
    at_risk = F.sum("users").over(Window.orderBy(desc("days")))
    survival = product(1 - col("buyers") / col("waiting")).over(Window.orderBy("days"))
    curve = counts_by_duration.select("days", at_risk.alias("waiting"), "buyers")
    return curve.withColumn("bought_share", 1 - survival)
