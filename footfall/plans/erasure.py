"""Process user data erasure requests and produce a receipt for each one.

IDs entered in a form may be padded or uppercase, and so may logged IDs. Both are normalised
before matching, so every logged variant of an ID is erased.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lower,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from footfall.operators.spreading import join_lookup
from footfall.plans.maintenance import remove_users
from footfall.schema import UNKNOWN_USER
from footfall.sinks.event_table import EventTable
from footfall.sinks.scratch import stage


def visitor_id(name: str) -> Column:
    """Trim and lowercase the ID in column ``name``. Blank and placeholder IDs become null."""
    normalised_id = lower(trim(name))
    return when(~normalised_id.isin("", UNKNOWN_USER), normalised_id)


def process_erasure_requests(table: EventTable, requests: DataFrame) -> DataFrame:
    """Erase the users listed in ``requests`` and return a receipt for each ``request_id``.

    Receipts contain no user IDs. The ``outcome`` is one of:

    - ``invalid``: the ID is null, blank or the placeholder for anonymous events.
    - ``repeated``: a duplicate of the user's earlier request, which ``served_by`` references.
    - ``not_found``: the user is not in the table, for example when the job is rerun.
    - ``erased``: the table contained events for the user.

    ``events_before`` and ``events_left`` are the user's event counts in the stored table before
    and after erasure. No receipts are returned if files from an interrupted job may still contain
    a user; :func:`~footfall.plans.maintenance.remove_users` then fails and reports their location.
    """
    table.recover()
    normalised_id = visitor_id("user_id").alias("user_id")
    staged_requests = stage(
        requests.select("request_id", "requested_at", normalised_id)
    )
    first_request = min_by("request_id", struct("requested_at", "request_id")).alias(
        "served_by"
    )
    users = stage(
        staged_requests.dropna(subset="user_id").groupBy("user_id").agg(first_request)
    )

    def count_user_events(name: str) -> DataFrame:
        user_events = join_lookup(
            table.read().select(normalised_id), users, ["user_id"], "semi"
        )
        return stage(user_events.groupBy("user_id").agg(count("*").alias(name)))

    event_counts = users.join(count_user_events("events_before"), "user_id", "left")
    remove_users(table, users, visitor_id)
    event_counts = event_counts.join(
        count_user_events("events_left"), "user_id", "left"
    )
    outcome = (
        when(isnull("user_id"), "invalid")
        .when(col("request_id") != col("served_by"), "repeated")
        .when(isnull("events_before"), "not_found")
        .otherwise("erased")
    )
    return join_lookup(staged_requests, event_counts, ["user_id"], "left").select(
        "request_id",
        outcome.alias("outcome"),
        "served_by",
        *(zeroifnull(name).alias(name) for name in ("events_before", "events_left")),
    )
