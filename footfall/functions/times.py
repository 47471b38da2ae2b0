"""Date and time arithmetic on timezone-naive timestamps.

Events have no time zone, so they are stored as ``timestamp_ntz``. Several Spark functions
(``to_timestamp``, ``unix_timestamp``, ``date_trunc``, ``timestampdiff``) convert through the
session time zone and shift times that fall in a daylight-saving gap. These helpers avoid that.
"""

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The only accepted format is yyyy-MM-dd HH:mm:ss. The calendar has no year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as a timestamp; return null if it is invalid or not in the accepted format."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def interval_seconds(seconds: Column | int) -> Column:
    """Convert ``seconds`` to an interval for timestamp arithmetic."""
    return expr("INTERVAL 1 SECOND") * seconds


def epoch_second(timestamp: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``time``."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_epoch_second(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_second`."""
    return expr(_EPOCH) + interval_seconds(epoch_seconds)


def event_second() -> Column:
    """Return a cleaned event's start time in epoch seconds, aliased as ``second``."""
    return epoch_second(col("event_timestamp")).alias("second")


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``epoch_seconds``."""
    return floor(epoch_seconds / period_seconds)


def week_start(day: Column) -> Column:
    """Return the Monday of the week that contains ``day``."""
    return date_sub(day, weekday(day))


def date_literal(day: date) -> Column:
    """Return ``day`` as a literal, cast from a string since ``lit`` fails before the year 1000."""
    return lit(day.isoformat()).cast("date")


def event_date_in(days: Iterable[date]) -> Column:
    """Check that ``event_date`` is one of ``days``."""
    return col("event_date").isin(*map(date_literal, days))


def raw_timestamp_in_dates(days: Iterable[date]) -> Column:
    """Match raw ``timestamp`` strings on ``days``, using ranges for Parquet predicate pushdown."""
    indexed_days = enumerate(sorted(set(days)))
    date_runs = [
        list(run) for _, run in groupby(indexed_days, lambda x: x[1].toordinal() - x[0])
    ]
    predicates = [
        col("timestamp").between(f"{run[0][1]} 00:00:00", f"{run[-1][1]} 23:59:59")
        for run in date_runs
    ]
    # Combine pairwise to keep the expression tree shallow, even with thousands of ranges.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else lit(False)


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret ``timestamp`` as UTC, truncated to seconds; watermarks accept only this type."""
    return timestamp_seconds(epoch_second(timestamp))


def from_utc_instant(instant: Column) -> Column:
    """Convert a UTC instant to ``timestamp_ntz``; the inverse of :func:`to_utc_instant`."""
    return from_epoch_second(unix_seconds(instant))
