"""Session-level analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import journeys, sessions
from footfall.queries.inputs import load_history_events
from footfall.queries.sql import EVENTS


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, entry and exit actions, and purchases."""
    return sessions.session_summary(load_history_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {EVENTS}
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS last_event_at,
       count(*) AS event_count, sum(duration_sec)::BIGINT AS total_time,
       count(DISTINCT nullif(product_id, '')) AS products,
       list(action ORDER BY event_timestamp, action NULLS FIRST)[1] AS entry_action,
       list(action ORDER BY event_timestamp, action NULLS FIRST)[-1] AS exit_action,
       count(*) FILTER (action = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (action = 'purchase'), 0) AS purchase_revenue
FROM session_events GROUP BY session_id
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day at each step of the ordered view, cart and purchase funnel."""
    return sessions.purchase_funnel(load_history_events(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH {EVENTS},
viewing AS (SELECT *, min(event_timestamp) FILTER (action = 'view')
                          OVER (PARTITION BY session_id) AS viewed_at FROM session_events),
carting AS (SELECT *, min(event_timestamp)
                          FILTER (action = 'add_to_cart' AND event_timestamp > viewed_at)
                          OVER (PARTITION BY session_id) AS carted_at FROM viewing),
progress AS (SELECT min(event_date) AS start_date, viewed_at, carted_at,
                    bool_or(action = 'purchase' AND event_timestamp > carted_at) AS bought
             FROM carting GROUP BY session_id, viewed_at, carted_at)
SELECT start_date, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought) AS purchased, purchased / nullif(viewed, 0) AS conversion
FROM progress GROUP BY start_date
"""


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, probability and mean time gap of action transitions within sessions."""
    return journeys.action_transitions(load_history_events(spark, data_dir))


ACTION_TRANSITIONS_SQL = f"""
WITH {EVENTS},
moves AS (SELECT lag(action) OVER in_order AS from_action, action AS to_action,
                 epoch(event_timestamp) - lag(epoch(event_timestamp)) OVER in_order AS gap
          FROM session_events WHERE action IS NOT NULL
          WINDOW in_order AS (PARTITION BY session_id ORDER BY event_timestamp, action))
SELECT from_action, to_action, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability,
       avg(gap) AS avg_gap_sec
FROM moves WHERE from_action IS NOT NULL GROUP BY from_action, to_action
"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common full-session action paths."""
    return journeys.top_paths(load_history_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""
WITH {EVENTS},
changes AS (SELECT * FROM session_events WHERE action <> ''
            QUALIFY action IS DISTINCT FROM
                    lag(action) OVER (PARTITION BY session_id ORDER BY event_timestamp, action)),
paths AS (SELECT string_agg(action, '>' ORDER BY event_timestamp, action) AS path
          FROM changes GROUP BY session_id)
SELECT path, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, path) AS "rank"
FROM paths GROUP BY path QUALIFY "rank" <= 100
"""


def action_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much purchase probability remains when each action is removed from sessions."""
    return journeys.removal_effects(load_history_events(spark, data_dir))


def unknown_user_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the user ID of anonymous events in sessions with exactly one identified user."""
    return sessions.recover_unknown_users(load_history_events(spark, data_dir))


UNKNOWN_USER_RECOVERY_SQL = f"""
WITH {EVENTS}
SELECT session_id, count(*) FILTER (user_id = 'unknown_user') AS unknown_events,
       count(DISTINCT nullif(user_id, 'unknown_user')) AS candidates,
       if(candidates = 1, max(nullif(user_id, 'unknown_user')), NULL) AS recovered_user_id
FROM session_events GROUP BY session_id HAVING unknown_events > 0
"""
