"""Event exports for downstream consumers, external analysts and the data warehouse."""

import logging
import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from footfall.plans import handover
from footfall.plans.run_folder import RunFolder
from footfall.plans.warehouse import KEYS, Warehouse
from footfall.queries.inputs import load_history_events, store_history
from footfall.queries.sql import (
    PARTITION_BY_EVENT_KEY,
    EVENTS,
    TIEBREAK_ORDER,
    PARSED_TIME,
    VALID_VALUES_PREDICATE,
)
from footfall.sinks.scratch import release, stage, resolve_output_location
from footfall.sources.tables import read_feed, read_history

log = logging.getLogger(__name__)

SECRET_VARIABLE = "FOOTFALL_EXPORT_SECRET"
# For demo use only. This secret is public, so pseudonyms derived from it provide no privacy.
TRIAL_SECRET = "trial"


def feed_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a change data capture (CDC) log of the feed's inserts, updates and deletes."""
    folder = resolve_output_location(spark, output_dir) / "change_log"
    history_df = read_history(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    event = coalesce("after", "before")
    return handover.write_change_log(history_df, feed_df, folder).select(
        "arrival_id",
        "change_type",
        event["user_id"].alias("user_id"),
        event["session_id"].alias("session_id"),
        "event_timestamp",
        col("before.duration_sec").alias("old_duration"),
        col("before.price").alias("old_price"),
        col("after.duration_sec").alias("new_duration"),
        col("after.price").alias("new_price"),
    )


FEED_CHANGE_LOG_SQL = f"""
WITH versions AS (
    FROM clickstream_feed UNION ALL BY NAME
    (FROM clickstream QUALIFY row_number() OVER ({PARTITION_BY_EVENT_KEY} ORDER BY {TIEBREAK_ORDER}) = 1)),
judged AS (
    SELECT *, {PARSED_TIME} AS event_timestamp,
           if({VALID_VALUES_PREDICATE},
              struct_pack(action, r := coalesce(region, 'Неизвестно'),
                          d := coalesce(device, 'unknown'), duration_sec, product_id, price),
              NULL) AS later
    FROM versions),
chained AS (
    SELECT *, lag(later) OVER ({PARTITION_BY_EVENT_KEY} ORDER BY received_at NULLS FIRST, arrival_id) AS earlier
    FROM judged WHERE event_timestamp IS NOT NULL)
SELECT arrival_id,
       if(earlier IS NULL, 'insert', if(later IS NULL, 'delete', 'update')) AS change_type,
       coalesce(user_id, 'unknown_user') AS user_id, session_id, event_timestamp,
       earlier.duration_sec AS old_duration, earlier.price AS old_price,
       later.duration_sec AS new_duration, later.price AS new_price
FROM chained WHERE arrival_id IS NOT NULL AND earlier IS DISTINCT FROM later
"""


def pseudonymised_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export pseudonymised events with hourly timestamps and rare regions and devices suppressed.

    The ``secret`` defaults to the environment variable ``FOOTFALL_EXPORT_SECRET``.
    """
    if not (secret := secret or os.environ.get(SECRET_VARIABLE)):
        log.warning("%s is not set; do not share this export", SECRET_VARIABLE)
        secret = TRIAL_SECRET
    events_df = stage(load_history_events(spark, data_dir, by_time=True))
    folder = resolve_output_location(spark, output_dir) / "pseudonymised"
    exported_df = handover.write_pseudonymised(events_df, folder, secret.encode())
    release(events_df)
    return exported_df


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a star schema, adding the last week incrementally, and return its dimension members."""
    folder = resolve_output_location(spark, output_dir)
    table = RunFolder(folder).cleaned
    warehouse = Warehouse(folder / "warehouse")
    store_history(table, data_dir)
    dates = table.dates()
    last_week = {day for day in dates if dates[-1] - day < timedelta(days=7)}
    for load_id, load_dates in enumerate([set(dates) - last_week, last_week], 1):
        warehouse.load(table.read(load_dates), load_id)
    return warehouse.members()


STAR_SCHEMA_LOAD_SQL = f"""
WITH {EVENTS},
members AS (
    SELECT dimension, member_value, min(event_timestamp) AS first_seen,
           max(event_timestamp) AS last_seen, count(*) AS event_count,
           sum(duration_sec)::BIGINT AS total_time,
           if(min(event_date) > (SELECT max(event_date) - 7 FROM events), 2, 1) AS first_load
    FROM (SELECT *, unnest({list(KEYS)}) AS dimension, unnest([{", ".join(KEYS)}]) AS member_value
          FROM events)
    GROUP BY dimension, member_value)
SELECT dimension, member_value,
       row_number() OVER (PARTITION BY dimension ORDER BY first_load, member_value NULLS FIRST)
           AS member_key,
       first_load, first_seen, last_seen, event_count, total_time
FROM members
"""
