"""Clean raw events: deduplicate by event key, fill nulls and drop invalid rows.

Deduplication runs before validation, so an invalid duplicate can be kept over a valid one.
:func:`footfall.operators.audits.duplicate_keys` shows where that happens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofweek,
    hour,
    isnotnull,
    isnull,
    struct,
    when,
)

from footfall.functions import rules
from footfall.functions.times import MINUTE, epoch_second, period_index
from footfall.operators.spreading import join_lookup
from footfall.schema import (
    ARRIVAL_ORDER,
    CLEANED_COLUMNS,
    PAYLOAD_COLUMNS,
    RAW_COLUMNS,
    UNKNOWN_DEVICE,
    UNKNOWN_REGION,
    UNKNOWN_USER,
    USER_FILLED,
)
from footfall.sinks.scratch import release, stage_with_metrics

# The event key with a parsed timestamp; parsing is one-to-one for valid timestamps. Spark sorts by
# the key to find the minimum row, which is fastest with the timestamp first: it is nearly unique,
# compares as a single number, and logs are almost sorted by it already.
TIMED_KEY = ("event_timestamp", "user_id", "session_id")
TEXT_KEY = ("timestamp", "user_id", "session_id")

# A minute with more rows than this may contain a hot key with too many duplicates for one task.
CROWDED_MINUTE = 100_000


def clean_events(
    raw: DataFrame, mark_filled: bool = False, by_time: bool = False
) -> DataFrame:
    """Deduplicate, validate and enrich ``raw``. The result does not depend on input row order.

    Requires one shuffle, with duplicates combined map-side first.

    With ``by_time``, that shuffle range-partitions by time, so events can be written by date
    without another shuffle. This costs two extra scans of ``raw``, one of which runs eagerly.
    """
    deduped = _dedupe_by_key(parse_times(raw), min_payload(), by_time)
    return (
        _validate_and_enrich_sorted(deduped, mark_filled)
        if by_time
        else validate_and_enrich(deduped, (), mark_filled)
    )


def clean_with_feed(
    history: DataFrame,
    feed: DataFrame,
    mark_filled: bool = False,
    by_time: bool = False,
) -> DataFrame:
    """Like :func:`clean_events`, but a key's latest record in ``feed`` overrides ``history``."""
    rows = parse_times(history.unionByName(feed, allowMissingColumns=True))
    is_feed_row = isnotnull("arrival_id")
    arrival_cols = (when(is_feed_row, col(name)).alias(name) for name in ARRIVAL_ORDER)
    row = struct(*arrival_cols, *PAYLOAD_COLUMNS)
    deduped = _dedupe_by_key(
        rows, coalesce(F.max(when(is_feed_row, row)), F.min(row)), by_time
    )
    return (
        _validate_and_enrich_sorted(deduped, mark_filled)
        if by_time
        else validate_and_enrich(deduped, (), mark_filled)
    )


def dedupe(raw: DataFrame) -> DataFrame:
    """Return the raw row that cleaning selects for each event key, whether or not it is valid."""
    deduped = raw.groupBy(*TEXT_KEY).agg(min_payload().alias("payload"))
    return deduped.select(*TEXT_KEY, "payload.*").select(*RAW_COLUMNS)


def min_payload() -> Column:
    """Aggregate to a key's minimum payload, comparing column by column with nulls first."""
    return F.min(struct(*PAYLOAD_COLUMNS))


def last_delivered_payload() -> Column:
    """Aggregate to a key's latest feed payload by arrival order, or null if it has none."""
    feed_record = struct(*ARRIVAL_ORDER, struct(*PAYLOAD_COLUMNS).alias("payload"))
    return F.max(when(isnotnull("arrival_id"), feed_record))["payload"]


def parse_times(raw: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and drop rows without a valid timestamp.

    The timestamp is part of the key, so this filters whole keys and is safe before deduplication.
    """
    parsed = col("timestamp").try_cast("timestamp_ntz")
    return raw.filter(rules.is_valid_timestamp()).withColumn("event_timestamp", parsed)


def fill_defaults(rows: DataFrame) -> DataFrame:
    """Fill null users, regions and devices with defaults, leaving empty strings unchanged."""
    defaults = {
        "user_id": UNKNOWN_USER,
        "region": UNKNOWN_REGION,
        "device": UNKNOWN_DEVICE,
    }
    return rows.fillna(defaults)


def enrich(rows: DataFrame) -> DataFrame:
    """Add the calendar columns of ``event_timestamp`` and the duration and price categories."""
    timestamp = col("event_timestamp")
    return rows.withColumns(
        {
            "event_date": timestamp.cast("date"),
            "event_hour": hour(timestamp),
            "event_dayofweek": dayofweek(timestamp.cast("date")),
            "session_category": rules.duration_category(col("duration_sec")),
            "price_category": rules.price_category(col("price")),
        }
    )


def validate_and_enrich(
    deduped: DataFrame, leading: Sequence[str] = (), mark_filled: bool = False
) -> DataFrame:
    """Validate, fill and enrich rows that are already deduplicated by :data:`TIMED_KEY`.

    The timestamp string is rebuilt from the parsed value, which keeps it out of the shuffle.
    ``leading`` lists extra columns to select first; ``mark_filled`` adds :data:`USER_FILLED`.
    """
    derived_cols = {
        "timestamp": col("event_timestamp").cast("string"),
        USER_FILLED: isnull("user_id"),
    }
    return (
        deduped.filter(rules.has_valid_values())
        .withColumns(derived_cols)
        .transform(fill_defaults)
        .transform(enrich)
        .select(*leading, *CLEANED_COLUMNS, *([USER_FILLED] if mark_filled else []))
    )


def _dedupe_by_key(rows: DataFrame, row_agg: Column, by_time: bool) -> DataFrame:
    """Return one row per key, expanded from the struct that the aggregate ``row_agg`` selects."""

    def reduce_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
        return (
            df.groupBy(*key_cols)
            .agg(row_agg.alias("taken"))
            .select(*key_cols, "taken.*")
        )

    deduped = reduce_by_key(rows, *TIMED_KEY)
    if not by_time:
        return deduped
    minute = period_index(epoch_second(col("event_timestamp")), MINUTE).alias("minute")
    rows = rows.select(*deduped.columns, minute)
    is_skewed = col("count") > CROWDED_MINUTE
    skewed_minutes, metrics = stage_with_metrics(
        rows.groupBy("minute").count(), keep=is_skewed, minutes=count_if(is_skewed)
    )
    # Range partitioning has no map-side combine, so deduplicate skewed minutes before the shuffle.
    if metrics["minutes"]:
        skewed_rows, other_rows = (
            join_lookup(rows, skewed_minutes, ["minute"], how)
            for how in ("semi", "anti")
        )
        rows = other_rows.drop("minute").unionByName(
            reduce_by_key(skewed_rows, *TIMED_KEY)
        )
    else:
        release(skewed_minutes)
    partitioned = rows.drop("minute").repartitionByRange(*TIMED_KEY)
    with_day = partitioned.withColumn("day", col("event_timestamp").cast("date"))
    # Grouping sorts the rows in this order, and a session's events compress best when adjacent.
    return reduce_by_key(with_day, "day", "user_id", "session_id", "event_timestamp")


def _validate_and_enrich_sorted(deduped: DataFrame, mark_filled: bool) -> DataFrame:
    """Like :func:`validate_and_enrich`, but use Spark's known sort key ``day`` as the date."""
    return (
        validate_and_enrich(deduped, ["day"], mark_filled)
        .withColumn("event_date", col("day"))
        .drop("day")
    )
