"""Explicit schemas and constants for clickstream events. Input schemas are never inferred."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("action", StringType()),
        StructField("timestamp", StringType()),
        StructField("region", StringType()),
        StructField("device", StringType()),
        StructField("duration_sec", IntegerType()),
        StructField("product_id", StringType()),
        StructField("price", DoubleType()),
    ]
)

CLEANED_SCHEMA = StructType(
    [
        *RAW_SCHEMA,
        StructField("event_timestamp", TimestampNTZType()),
        StructField("event_date", DateType()),
        StructField("event_hour", IntegerType()),
        StructField("event_dayofweek", IntegerType()),
        StructField("session_category", StringType()),
        StructField("price_category", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *RAW_SCHEMA,
    ]
)

CLEANED_FEED_SCHEMA = StructType([FEED_SCHEMA["arrival_id"], *CLEANED_SCHEMA])

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("user_id", StringType()),
    ]
)

# Output schemas of the four standard aggregates, shared by batch and streaming jobs.
AGGREGATE_SCHEMAS = {
    "activity_by_region_hour": (
        "region string, event_date date, event_hour int, total_events long, unique_users long, "
        "avg_duration double, total_revenue double, avg_price double"
    ),
    "device_statistics": (
        "device string, session_category string, session_count long, avg_duration double, "
        "unique_users long"
    ),
    "top_users": (
        "user_id string, region string, total_sessions long, total_time long, "
        "total_spent double, rank long"
    ),
    "daily_activity": "event_date date, daily_events long, daily_users long, daily_revenue double",
}

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
CLEANED_COLUMNS = tuple(CLEANED_SCHEMA.names)

# An event's deduplication key, its non-key columns, and the feed's arrival order.
EVENT_KEY = ("user_id", "session_id", "timestamp")
PAYLOAD_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in EVENT_KEY)
ARRIVAL_ORDER = ("received_at", "arrival_id")

# Defaults that cleaning fills in for a null user, region or device.
UNKNOWN_USER = "unknown_user"
UNKNOWN_REGION = "Неизвестно"
UNKNOWN_DEVICE = "unknown"

# Optional flag on cleaned events that distinguishes a filled null from a literal "unknown_user".
USER_FILLED = "user_filled"

# The documented actions and devices. Cleaning does not reject other values.
ACTIONS = ("click", "view", "purchase", "login", "logout", "search", "add_to_cart")
DEVICES = ("mobile", "desktop", "tablet")
