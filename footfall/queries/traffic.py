"""Aggregate traffic queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import traffic
from footfall.queries.inputs import load_history_events
from footfall.queries.sql import EVENTS


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by weekday and hour, with a column for each shopping action."""
    return traffic.weekday_hour_profile(load_history_events(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {EVENTS},
slots AS (SELECT (slot // 24 + 1)::INT AS event_dayofweek, (slot % 24)::INT AS event_hour
          FROM range(168) week(slot))
SELECT event_dayofweek, event_hour, count(user_id) AS total_events,
       count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (action = 'view') AS view_events,
       count(*) FILTER (action = 'click') AS click_events,
       count(*) FILTER (action = 'search') AS search_events,
       count(*) FILTER (action = 'add_to_cart') AS cart_events,
       count(*) FILTER (action = 'purchase') AS purchase_events,
       total_events - view_events - click_events - search_events - cart_events - purchase_events
           AS other_events
FROM slots LEFT JOIN events USING (event_dayofweek, event_hour)
GROUP BY event_dayofweek, event_hour
"""


def region_device_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users and revenue over a cube of region, device and price category."""
    return traffic.sales_cube(load_history_events(spark, data_dir))


REGION_DEVICE_PRICE_CUBE_SQL = f"""
WITH {EVENTS}
SELECT region, device, price_category, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users, sum(price) AS total_revenue,
       coalesce(sum(price) FILTER (action = 'purchase'), 0) AS purchase_revenue
FROM events GROUP BY CUBE (region, device, price_category) HAVING count(*) > 0
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per device and action to show tails the mean hides."""
    return traffic.duration_percentiles(load_history_events(spark, data_dir))


DURATION_PERCENTILES_SQL = f"""
WITH {EVENTS},
sorted AS (SELECT device, action, count(*) AS n, list(duration_sec ORDER BY duration_sec) AS ordered
           FROM events GROUP BY device, action)
SELECT device, action, n AS event_count, ordered[(50 * n + 99) // 100] AS p50,
       ordered[(90 * n + 99) // 100] AS p90, ordered[(99 * n + 99) // 100] AS p99,
       ordered[n] AS max_duration
FROM sorted
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent events per day, for capacity planning."""
    return traffic.peak_concurrency(load_history_events(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""
WITH {EVENTS},
moves(moment, move) AS (
    SELECT event_timestamp, 1 FROM events
    UNION ALL SELECT event_timestamp + to_seconds(duration_sec), -1 FROM events
    UNION ALL SELECT event_date::TIMESTAMP, 0 FROM events),
levels AS (SELECT moment, (sum(move) OVER (ORDER BY moment))::BIGINT AS active FROM moves)
SELECT moment::DATE AS event_date, max(active) AS peak_active,
       first(moment ORDER BY active DESC, moment) AS peak_at
FROM levels WHERE moment::DATE IN (SELECT event_date FROM events) GROUP BY moment::DATE
"""


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes and drops per region against the previous seven days."""
    return traffic.hourly_anomalies(load_history_events(spark, data_dir))


HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH {EVENTS},
hours AS (SELECT region, unnest((SELECT range(min(event_date), max(event_date) + 1, INTERVAL 1 HOUR)
                                 FROM events)) AS start
          FROM (SELECT DISTINCT region FROM events)),
counts AS (SELECT region, event_date, event_hour, count(user_id) AS n
           FROM (SELECT region, start::DATE AS event_date, hour(start)::INT AS event_hour
                 FROM hours)
           LEFT JOIN events USING (region, event_date, event_hour) GROUP BY ALL),
judged AS (SELECT *, count(*) OVER week AS days, sum(n) OVER week AS total,
                  sum(n * n) OVER week AS squares
           FROM counts WINDOW week AS (PARTITION BY region, event_hour ORDER BY event_date
                                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT region, event_date, event_hour, n AS event_count, total / 7 AS baseline,
       if(7 * n > total, 'spike', 'drop') AS direction
FROM judged
WHERE days = 7 AND abs(7 * n - total) >= 70
  AND (7 * n - total) * (7 * n - total) > 16 * (7 * squares - total * total)
"""
