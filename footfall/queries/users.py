"""Cross-session analytics queries for identified users."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import conversions, users, visits
from footfall.queries.inputs import load_history_events
from footfall.queries.sql import EVENTS, RAW_COLUMN_LIST, periods_sql, visits_sql


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than 30 minutes."""
    return visits.inactivity_visits(load_history_events(spark, data_dir))


INACTIVITY_VISITS_SQL = f"WITH {EVENTS} {visits_sql('events')}"


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a user added to the cart but did not purchase within a day."""
    return conversions.abandoned_carts(load_history_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""
WITH {EVENTS}
SELECT user_id, session_id, event_timestamp AS carted_at, product_id, price
FROM user_events cart
WHERE action = 'add_to_cart' AND product_id <> ''
  AND event_timestamp + INTERVAL 1 DAY <= (SELECT max(event_timestamp) FROM events)
  AND NOT EXISTS (
      SELECT 1 FROM user_events buy
      WHERE buy.action = 'purchase' AND buy.user_id = cart.user_id
        AND buy.product_id = cart.product_id
        AND epoch(buy.event_timestamp) - epoch(cart.event_timestamp) BETWEEN 1 AND 86400)
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last click or search in the preceding seven days."""
    return conversions.attribute_purchases(load_history_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {EVENTS},
purchases AS (SELECT * FROM user_events WHERE action = 'purchase'),
touches AS (SELECT * FROM user_events WHERE action IN ('click', 'search')
            QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp
                                       ORDER BY action, device) = 1),
matched AS (SELECT buy.user_id, buy.session_id, buy.event_timestamp AS purchased_at, buy.price,
                   touch.action, touch.device,
                   date_diff('second', touch.event_timestamp, buy.event_timestamp) AS lag
            FROM purchases buy ASOF LEFT JOIN touches touch
              ON buy.user_id = touch.user_id AND buy.event_timestamp > touch.event_timestamp)
SELECT user_id, session_id, purchased_at, price, if(lag <= 604800, action, NULL) AS touch_action,
       if(lag <= 604800, device, NULL) AS touch_device, if(lag <= 604800, lag, NULL) AS lag_sec
FROM matched
"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs with 20 or more events in a minute, which indicates a bot or a shared ID."""
    return users.burst_users(load_history_events(spark, data_dir))


BURST_USERS_SQL = f"""
WITH {EVENTS},
paced AS (SELECT user_id, event_timestamp,
                 count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                RANGE INTERVAL 59 SECOND PRECEDING) AS recent
          FROM user_events)
SELECT user_id, max(recent) AS peak_events,
       first(event_timestamp ORDER BY recent DESC, event_timestamp) AS peak_at,
       count(*) AS total_events
FROM paced GROUP BY user_id HAVING peak_events >= 20
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-day, 7-day and 28-day active users for each day."""
    return users.rolling_active_users(load_history_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {EVENTS},
active AS (SELECT DISTINCT user_id, event_date AS day,
                  min(event_date) OVER (PARTITION BY user_id) AS first_day FROM user_events)
SELECT event_date, count(*) FILTER (day = event_date) AS daily_users,
       count(*) FILTER (first_day = event_date) AS new_users,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, daily_users / users_28d AS stickiness
FROM (SELECT DISTINCT event_date FROM user_events)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.weekly_retention(load_history_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {EVENTS},
cohorts AS (SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week,
                   count(*) OVER (PARTITION BY cohort_week) AS cohort_users
            FROM user_events GROUP BY user_id)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM user_events JOIN cohorts USING (user_id) GROUP BY cohort_week, week_offset, cohort_users
"""


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return users.rfm_scores(load_history_events(spark, data_dir))


USER_RFM_SCORES_SQL = f"""
WITH {EVENTS},
buyers AS (SELECT user_id,
                  ((SELECT max(event_date) FROM events) - max(event_date))::INT AS recency_days,
                  count(*) AS frequency, sum(price::VARCHAR::DECIMAL(38, 2)) AS money,
                  count(*) OVER () AS everyone
           FROM user_events WHERE action = 'purchase' AND isfinite(price) GROUP BY user_id)
SELECT user_id, recency_days, frequency, money::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY money) - 1) // everyone)::INT AS m_score
FROM buyers
"""


def user_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's region history with validity periods (SCD Type 2)."""
    return users.region_history(load_history_events(spark, data_dir))


USER_REGION_HISTORY_SQL = f"""
WITH {EVENTS}, located AS (SELECT * FROM user_events WHERE region NOT IN ('Неизвестно', ''))
{periods_sql("located", "user_id", "region")}
"""


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative new-user conversion by day, allowing for censoring (Kaplan-Meier)."""
    return conversions.time_to_first_purchase(load_history_events(spark, data_dir))


TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {EVENTS},
waits AS (SELECT min(event_date) FILTER (action = 'purchase') AS bought,
                 coalesce(bought, (SELECT max(event_date) FROM events)) - min(event_date) AS days
          FROM user_events GROUP BY user_id),
steps AS (SELECT days::INT AS days, (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS waiting,
                 count(bought) AS buyers
          FROM waits GROUP BY waits.days)
SELECT *, 1 - product(1 - buyers / waiting) OVER (ORDER BY days) AS bought_share FROM steps
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that share sessions into connected components, one per visitor or device."""
    return users.find_linked_user_groups(load_history_events(spark, data_dir))


LINKED_USER_GROUPS_SQL = f"""
WITH RECURSIVE {EVENTS},
presence AS (SELECT DISTINCT user_id, session_id FROM user_events WHERE session_id <> ''),
links AS (SELECT DISTINCT one.user_id, other.user_id AS partner
          FROM presence one JOIN presence other USING (session_id)),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM user_events
    UNION SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE origin < partner),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(count(*)) OVER (PARTITION BY group_id))::BIGINT AS group_events
FROM members JOIN user_events USING (user_id) GROUP BY user_id, group_id
"""


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of users deterministically, keeping all their events to preserve journeys."""
    return users.sample_users(load_history_events(spark, data_dir))


USER_SAMPLE_SQL = f"""
WITH {EVENTS}
SELECT {RAW_COLUMN_LIST} FROM user_events WHERE ('0x' || md5(user_id)[:8])::BIGINT / 16 ^ 8 < 0.1
"""
