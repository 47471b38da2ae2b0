"""Queries that run the streaming jobs over a replay of the archived feed or exports.

The feed is replayed in chunks. After each chunk the job processes all available data and stops,
so every subsequent chunk also restarts it from its checkpoints.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import sql
from footfall.queries.inputs import restore_exports_to_scratch
from footfall.queries.sql import CSV_LINES, PARSED_TIME
from footfall.sinks.files import Location
from footfall.sinks.scratch import (
    ManagedFolder,
    create_scratch_folder,
    resolve_output_location,
)
from footfall.sources.replay import replay_feed
from footfall.sources.tables import read_feed, read_history
from footfall.streaming import activity, ingest, journeys, monitors
from footfall.streaming.job import StreamJob

INSTALMENTS = 2

_FIRST_WINS = {"order": "received_at, arrival_id", "leading": "arrival_id,"}
_TIMELY_FEED = f"""(SELECT * FROM clickstream_feed
    WHERE {PARSED_TIME} BETWEEN received_at - INTERVAL 1 DAY AND received_at + INTERVAL 1 DAY)"""
_FEED_EVENTS = f"events AS {sql.cleaning_sql('clickstream_feed', **_FIRST_WINS)}"
_TIMELY_EVENTS = f"events AS {sql.cleaning_sql(_TIMELY_FEED, **_FIRST_WINS)}"


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each export once into raw and quarantine tables; return their row counts per file."""
    input_folder = Location(spark, restore_exports_to_scratch(spark, data_dir))
    job = ingest.CsvIngest(input_folder, _create_job_folder(spark, output_dir))
    job.catch_up()
    return job.result()


STREAM_CSV_INGEST_SQL = f"""
WITH {CSV_LINES}
SELECT file_name, count(*) FILTER (sound) AS stored_rows,
       count(*) FILTER (NOT sound) AS quarantined_rows,
       coalesce(sum(duration_sec) FILTER (sound), 0)::BIGINT AS total_duration
FROM parsed_lines GROUP BY file_name
"""


def stream_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the feed, appending each event once even if it is redelivered."""
    return _run_feed_replay(ingest.CleanEvents, spark, data_dir, output_dir)


STREAM_CLEAN_EVENTS_SQL = f"WITH {_FEED_EVENTS} SELECT * FROM events"


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate feed activity by day, updating past days as late events arrive."""
    return _run_feed_replay(activity.DailyActivity, spark, data_dir, output_dir)


STREAM_DAILY_ACTIVITY_SQL = f"WITH {_FEED_EVENTS} {sql.daily_activity_sql('events')}"


def stream_activity_by_region_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate feed activity by region and hour, accepting events up to a day late."""
    return _run_feed_replay(activity.HourlyActivity, spark, data_dir, output_dir)


STREAM_ACTIVITY_BY_REGION_HOUR_SQL = (
    f"WITH {_TIMELY_EVENTS} {sql.hourly_activity_sql('events')}"
)


def stream_top_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the feed's 100 most active user-region pairs."""
    return _run_feed_replay(activity.TopUsers, spark, data_dir, output_dir)


STREAM_TOP_USERS_SQL = f"WITH {_FEED_EVENTS} {sql.top_users_sql('events')}"


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the feed's data quality failure rates over one-hour sliding windows."""
    return _run_feed_replay(monitors.QualityMonitor, spark, data_dir, output_dir)


STREAM_QUALITY_MONITOR_SQL = f"""
WITH checked AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           coalesce(user_id, '') = '' AS no_user, coalesce(duration_sec <= 0, true) AS bad_duration,
           coalesce(price < 0, true) AS bad_price, ({PARSED_TIME}) IS NULL AS bad_time
    FROM clickstream_feed)
SELECT window_start, count(*) AS row_count, count(*) FILTER (no_user) AS missing_users,
       count(*) FILTER (bad_duration) AS bad_durations, count(*) FILTER (bad_price) AS bad_prices,
       count(*) FILTER (bad_time) AS bad_timestamps,
       count(*) FILTER (no_user OR bad_duration OR bad_price OR bad_time) / count(*) AS faulty_share
FROM checked GROUP BY window_start
"""


def stream_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the feed into user visits, merging visits when a late event closes the gap."""
    return _run_feed_replay(journeys.Visits, spark, data_dir, output_dir)


STREAM_VISITS_SQL = f"""
WITH {_TIMELY_EVENTS} SELECT * EXCLUDE (visit_no) FROM ({sql.visits_sql("events")})
"""


def stream_cart_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each add-to-cart event in the feed to its first purchase within 30 minutes, if any."""
    return _run_feed_replay(journeys.CartOutcomes, spark, data_dir, output_dir)


STREAM_CART_OUTCOMES_SQL = f"""
WITH {_TIMELY_EVENTS}
SELECT arrival_id, session_id, product_id, event_timestamp AS carted_at,
       (SELECT min(buy.event_timestamp) FROM events buy
        WHERE buy.action = 'purchase' AND buy.session_id = cart.session_id
          AND buy.product_id = cart.product_id
          AND epoch(buy.event_timestamp) - epoch(cart.event_timestamp) BETWEEN 1 AND 1800)
           AS purchased_at
FROM events cart WHERE action = 'add_to_cart' AND session_id <> '' AND product_id <> ''
"""


def stream_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first feed record for each user ID that is absent from the history."""
    make_job = partial(monitors.NewUsers, history=read_history(spark, data_dir))
    return _run_feed_replay(make_job, spark, data_dir, output_dir)


STREAM_NEW_USERS_SQL = """
SELECT user_id, arrival_id, received_at, region, device
FROM clickstream_feed ANTI JOIN clickstream USING (user_id) WHERE user_id <> ''
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, arrival_id) = 1
"""


def _run_feed_replay(
    make_job: Callable[[Location, Location], StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    job = make_job(create_scratch_folder(spark), _create_job_folder(spark, output_dir))
    for _ in replay_feed(read_feed(spark, data_dir), job.inbox, INSTALMENTS):
        job.catch_up()
    return job.result()


def _create_job_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Create a new folder per replay, because checkpoints are tied to their input folder."""
    return ManagedFolder(resolve_output_location(spark, output_dir), "stream")
