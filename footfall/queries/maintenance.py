"""Table maintenance: upserts, backfills, erasure and retention."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import event_date_in
from footfall.operators import activity, audits, cleaning, users
from footfall.plans import erasure, maintenance, retention
from footfall.plans.run_folder import DAILY, RunFolder
from footfall.queries.inputs import load_history_events, store_history
from footfall.queries.sql import EVENTS, MERGED_EVENTS, PARSED_TIME, daily_activity_sql
from footfall.queries.users import BURST_USERS_SQL
from footfall.session import run_concurrently
from footfall.sinks.event_table import EventTable, as_given, date_partition_name
from footfall.sinks.scratch import ManagedFolder, resolve_output_location
from footfall.sources.tables import read_feed, read_history, read_erasure_requests


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, upsert the feed into it and read the table back."""
    table = RunFolder(resolve_output_location(spark, output_dir)).cleaned
    store_history(table, data_dir)
    maintenance.merge_feed(table, read_feed(spark, data_dir))
    return table.read()


FEED_UPSERT_SQL = f"WITH {MERGED_EVENTS} SELECT * FROM merged_events"


def daily_activity_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history's daily activity, then recompute only the dates affected by the feed."""
    run = RunFolder(resolve_output_location(spark, output_dir))
    feed_df = read_feed(spark, data_dir)
    run.write_aggregate(DAILY, DAILY.compute(load_history_events(spark, data_dir)))
    affected_dates = maintenance.get_affected_dates(feed_df)
    events_df = maintenance.build_events_for_dates(
        affected_dates, read_history(spark, data_dir), feed_df
    )
    refreshed_df = maintenance.refresh_aggregate(run, events_df, affected_dates)
    return refreshed_df.withColumn("refreshed", event_date_in(affected_dates))


DAILY_ACTIVITY_REFRESH_SQL = f"""
WITH {MERGED_EVENTS},
touched AS (SELECT ({PARSED_TIME})::DATE AS day FROM clickstream_feed WHERE day IS NOT NULL)
SELECT *, event_date IN (SELECT day FROM touched) AS refreshed
FROM ({daily_activity_sql("merged_events")})
"""


def date_range_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 3
) -> DataFrame:
    """Write the cleaned history and backfill its last ``days`` days with the feed merged in."""
    table = RunFolder(resolve_output_location(spark, output_dir)).cleaned
    history_df = read_history(spark, data_dir)
    table.write(
        cleaning.clean_events(history_df, mark_filled=True, by_time=True), as_given
    )
    backfilled_dates = []
    if end_date := table.latest_date():
        start_date = end_date - timedelta(days=days - 1)
        backfilled_dates = maintenance.backfill(
            table, history_df, read_feed(spark, data_dir), start_date, end_date
        )
    volume_df = activity.daily_volume(table.read())
    return volume_df.withColumn("rebuilt", event_date_in(backfilled_dates))


DATE_RANGE_BACKFILL_SQL = f"""
WITH {EVENTS}, {MERGED_EVENTS},
span AS (SELECT max(event_date) - 2 AS first_day, max(event_date) AS last_day FROM events)
SELECT event_date, count(*) AS event_count, sum(duration_sec)::BIGINT AS total_time, rebuilt
FROM (SELECT *, false AS rebuilt FROM events WHERE event_date < (SELECT first_day FROM span)
      UNION ALL
      SELECT *, true FROM merged_events
      WHERE event_date BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span))
GROUP BY event_date, rebuilt
"""


def robot_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, delete bots detected by event rate and return daily volume."""
    table = RunFolder(resolve_output_location(spark, output_dir)).cleaned
    store_history(table, data_dir)
    rewritten_dates = maintenance.remove_users(table, users.burst_users(table.read()))
    volume_df = activity.daily_volume(table.read())
    return volume_df.withColumn("rewritten", event_date_in(rewritten_dates))


ROBOT_REMOVAL_SQL = f"""
WITH {EVENTS},
flagged AS (SELECT *, user_id IN (SELECT user_id FROM ({BURST_USERS_SQL})) AS robot FROM events)
SELECT event_date, count(*) FILTER (NOT robot) AS event_count,
       (sum(duration_sec) FILTER (NOT robot))::BIGINT AS total_time, bool_or(robot) AS rewritten
FROM flagged GROUP BY event_date HAVING event_count > 0
"""


def requested_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, process user erasure requests and return their outcomes."""
    table = RunFolder(resolve_output_location(spark, output_dir)).cleaned
    store_history(table, data_dir)
    return erasure.process_erasure_requests(
        table, read_erasure_requests(spark, data_dir)
    )


_VISITOR = "nullif(nullif(lower(trim(user_id, ' ')), ''), 'unknown_user') AS visitor"

REQUESTED_ERASURE_SQL = f"""
WITH {EVENTS},
logged AS (SELECT {_VISITOR}, count(*) AS stored FROM events GROUP BY visitor),
asked AS (
    SELECT *, CASE WHEN visitor IS NOT NULL THEN first(request_id) OVER (
                  PARTITION BY visitor ORDER BY requested_at, request_id) END AS served_by
    FROM (SELECT request_id, requested_at, {_VISITOR} FROM erasure_requests))
SELECT request_id,
       CASE WHEN visitor IS NULL THEN 'invalid' WHEN request_id <> served_by THEN 'repeated'
            WHEN stored IS NULL THEN 'not_found' ELSE 'erased' END AS outcome,
       served_by, coalesce(stored, 0) AS events_before, 0::BIGINT AS events_left
FROM asked LEFT JOIN logged USING (visitor)
"""


def cleaned_table_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Write the cleaned history, then summarise and drop partitions before the last ``days`` days."""
    root = resolve_output_location(spark, output_dir)
    events_folder = ManagedFolder(root, "events")
    summary_folder = ManagedFolder(root, "summary")
    table = EventTable(events_folder)
    store_history(table, data_dir, mark_filled=False)
    if latest_date := table.latest_date():
        cutoff_date = date.fromordinal(max(latest_date.toordinal() - days + 1, 1))
        for day in retention.summarise_expired_dates(
            table, summary_folder, cutoff_date
        ):
            events_folder.remove_part(date_partition_name(day))
    return retention.get_daily_metrics(table, summary_folder)


CLEANED_TABLE_RETENTION_SQL = f"""
WITH {EVENTS}
SELECT event_date, region, event_date < (SELECT max(event_date) - 29 FROM events) AS expired,
       count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       sum(duration_sec)::BIGINT AS total_time, sum(price) AS total_revenue
FROM events GROUP BY event_date, region
"""


def run_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write runs with and without the feed and count the rows that differ per day."""
    root = resolve_output_location(spark, output_dir)
    history_df = read_history(spark, data_dir)
    run_builders = {
        "run_old": partial(cleaning.clean_events, history_df),
        "run_new": partial(
            cleaning.clean_with_feed, history_df, read_feed(spark, data_dir)
        ),
    }

    def write_run(run_name: str) -> DataFrame:
        table = RunFolder(root / run_name).cleaned
        table.write(run_builders[run_name](mark_filled=True, by_time=True), as_given)
        return table.read()

    return audits.compare_tables(*run_concurrently(spark, write_run, run_builders))


RUN_COMPARISON_SQL = f"""
WITH {EVENTS}, {MERGED_EVENTS},
tagged(event_date, tag) AS (
    SELECT event_date, 'old' FROM events
    UNION ALL SELECT event_date, 'new' FROM merged_events
    UNION ALL SELECT event_date, 'gone' FROM (FROM events EXCEPT ALL FROM merged_events)
    UNION ALL SELECT event_date, 'come' FROM (FROM merged_events EXCEPT ALL FROM events))
SELECT event_date, count(*) FILTER (tag = 'old') AS old_rows,
       count(*) FILTER (tag = 'new') AS new_rows, count(*) FILTER (tag = 'gone') AS only_old,
       count(*) FILTER (tag = 'come') AS only_new
FROM tagged GROUP BY event_date
"""
