"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

RAW_COLUMN_LIST = 'user_id, session_id, action, "timestamp", region, device, duration_sec, product_id, price'

PARTITION_BY_EVENT_KEY = 'PARTITION BY user_id, session_id, "timestamp"'

TIEBREAK_ORDER = """action NULLS FIRST, region NULLS FIRST, device NULLS FIRST,
    duration_sec NULLS FIRST, product_id NULLS FIRST, price NULLS FIRST"""

PARSED_TIME = r"""CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
    THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END"""

VALID_VALUES_PREDICATE = (
    "coalesce(user_id IS DISTINCT FROM '' AND duration_sec > 0 AND price >= 0, false)"
)


def cleaning_sql(source: str, order: str = TIEBREAK_ORDER, leading: str = "") -> str:
    """Build a subquery that cleans ``source``, keeping the first row per key by ``order``."""
    return f"""(
SELECT {leading} coalesce(user_id, 'unknown_user') AS user_id, session_id, action, "timestamp",
       coalesce(region, 'Неизвестно') AS region, coalesce(device, 'unknown') AS device,
       duration_sec, product_id, price, event_timestamp, event_timestamp::DATE AS event_date,
       hour(event_timestamp)::INT AS event_hour,
       (dayofweek(event_timestamp) + 1)::INT AS event_dayofweek,
       CASE WHEN duration_sec < 60 THEN 'short' WHEN duration_sec <= 300 THEN 'medium'
            ELSE 'long' END AS session_category,
       CASE WHEN price < 100 THEN 'low' WHEN price <= 500 THEN 'medium'
            ELSE 'high' END AS price_category
FROM (SELECT *, {PARSED_TIME} AS event_timestamp FROM {source}
      QUALIFY row_number() OVER ({PARTITION_BY_EVENT_KEY} ORDER BY {order}) = 1)
WHERE {VALID_VALUES_PREDICATE} AND event_timestamp IS NOT NULL)"""


EVENTS = f"""events AS {cleaning_sql("clickstream")},
user_events AS (SELECT * FROM events WHERE user_id <> 'unknown_user'),
session_events AS (SELECT * FROM events WHERE session_id <> '')"""

MERGED_EVENTS = "merged_events AS " + cleaning_sql(
    "(SELECT * FROM clickstream UNION ALL BY NAME SELECT * FROM clickstream_feed)",
    order=f"received_at DESC NULLS LAST, arrival_id DESC, {TIEBREAK_ORDER}",
)

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"][^,]*|)'] * 9)
_NUMBER_PATTERN = (
    "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Inf|Infinity)|NaN"
)

CSV_LINES = f"""split_lines AS (
    SELECT file_name, line, regexp_full_match(line, '{_CSV_LINE_PATTERN}') AS nine_cells,
           [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN
               [{", ".join(f"regexp_extract(line, '^{_CSV_LINE_PATTERN}$', {n})" for n in range(1, 10))}]
           ] AS cells
    FROM clickstream_lines WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')),
parsed_lines AS (
    SELECT file_name, line, nine_cells, cells[1] AS user_id, cells[2] AS session_id,
           cells[3] AS action, cells[4] AS "timestamp", cells[5] AS region, cells[6] AS device,
           if(regexp_full_match(cells[7], '[+-]?[0-9]+'), try_cast(cells[7] AS INT), NULL)
               AS duration_sec,
           cells[8] AS product_id,
           if(regexp_full_match(cells[9], '{_NUMBER_PATTERN}'), try_cast(cells[9] AS DOUBLE), NULL)
               AS price,
           nine_cells AND (cells[7] IS NULL) = (duration_sec IS NULL)
                      AND (cells[9] IS NULL) = (price IS NULL) AS sound
    FROM split_lines),
csv_rows AS (SELECT {RAW_COLUMN_LIST} FROM parsed_lines WHERE sound),
csv_events AS {cleaning_sql("csv_rows")}"""


def daily_activity_sql(events_table: str) -> str:
    """Build SQL that aggregates the cleaned events in ``events_table`` by day."""
    return f"""
SELECT event_date, count(*) AS daily_events, count(DISTINCT user_id) AS daily_users,
       sum(price) AS daily_revenue
FROM {events_table} GROUP BY event_date"""


def hourly_activity_sql(events_table: str) -> str:
    """Build SQL that aggregates the cleaned events in ``events_table`` by region and hour."""
    return f"""
SELECT region, event_date, event_hour, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users, avg(duration_sec) AS avg_duration,
       sum(price) AS total_revenue, avg(price) AS avg_price
FROM {events_table} GROUP BY region, event_date, event_hour"""


def user_totals_sql(events_table: str) -> str:
    """Build SQL that aggregates the cleaned events in ``events_table`` by user and region."""
    return f"""
SELECT user_id, region, count(*) AS total_sessions, sum(duration_sec)::BIGINT AS total_time,
       sum(price) AS total_spent
FROM {events_table} GROUP BY user_id, region"""


def top_users_sql(events_table: str) -> str:
    """Build SQL for the top 100 user-region pairs in ``events_table`` by cleaned event count."""
    return f"""
SELECT *, row_number() OVER (ORDER BY total_sessions DESC, user_id, region) AS "rank"
FROM ({user_totals_sql(events_table)}) QUALIFY "rank" <= 100"""


def visits_sql(events_table: str) -> str:
    """Build SQL that sessionizes identified users' cleaned events into visits."""
    return f"""
SELECT user_id, visit_no, min(event_timestamp) AS started_at,
       max(event_timestamp) AS last_event_at, count(*) AS event_count,
       sum(duration_sec)::BIGINT AS total_time
FROM (SELECT *, 1 + count(*) FILTER (pause > 1800)
                    OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_no
      FROM (SELECT *, epoch(event_timestamp) - lag(epoch(event_timestamp))
                          OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
            FROM {events_table} WHERE user_id <> 'unknown_user'))
GROUP BY user_id, visit_no"""


def periods_sql(events_table: str, key: str, value: str) -> str:
    """Build SQL that collapses runs of the same ``value`` per ``key`` into validity periods."""
    window = f"OVER (PARTITION BY {key} ORDER BY event_timestamp, {value})"
    return f"""
SELECT {key}, period_no, {value}, min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY {key} ORDER BY period_no) AS valid_to,
       count(*) AS event_count
FROM (SELECT *, count(*) FILTER (changed) {window} AS period_no
      FROM (SELECT *, {value} IS DISTINCT FROM lag({value}) {window} AS changed FROM {events_table}))
GROUP BY {key}, period_no, {value}"""
