"""Validation and categorisation rules for events.

The predicates are never null, so they can be negated safely.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from footfall.functions.times import parse_timestamp
from footfall.schema import UNKNOWN_USER

# Inclusive bounds of the middle category, and the labels below, within and above them.
DURATION_BOUNDS = (60, 300)
DURATION_LABELS = ("short", "medium", "long")
PRICE_BOUNDS = (100, 500)
PRICE_LABELS = ("low", "medium", "high")


def is_valid_user() -> Column:
    """Check that the user id is not empty. Null is valid, because cleaning fills it."""
    return ~col("user_id").eqNullSafe("")


def is_valid_duration() -> Column:
    """Check that the duration is non-null and positive."""
    return col("duration_sec").isNotNull() & (col("duration_sec") > 0)


def is_valid_price() -> Column:
    """Check that the price is non-null and non-negative; NaN passes."""
    return col("price").isNotNull() & (col("price") >= 0)


def is_valid_timestamp() -> Column:
    """Check that the timestamp string is a valid time in yyyy-MM-dd HH:mm:ss format."""
    return parse_timestamp(col("timestamp")).isNotNull()


def has_valid_values() -> Column:
    """Check that user, duration and price are valid, ignoring the timestamp."""
    return is_valid_user() & is_valid_duration() & is_valid_price()


def first_failed_rule() -> Column:
    """Return the name of the first rule that a raw row fails, or null if all rules pass."""
    return (
        when(~is_valid_user(), "empty_user")
        .when(~is_valid_duration(), "bad_duration")
        .when(~is_valid_price(), "bad_price")
        .when(~is_valid_timestamp(), "bad_timestamp")
    )


def is_known_user() -> Column:
    """Check that a cleaned event belongs to an identified user."""
    return col("user_id") != UNKNOWN_USER


def is_action(*actions: str) -> Column:
    """Check that the event's action is one of ``actions``."""
    return col("action").isNotNull() & col("action").isin(*actions)


def duration_category(duration: Column) -> Column:
    """Bucket a duration: ``short`` under a minute, ``medium`` up to five minutes, else ``long``."""
    return _categorise(duration, DURATION_BOUNDS, DURATION_LABELS)


def price_category(price: Column) -> Column:
    """Bucket a price: ``low`` under 100, ``medium`` up to 500, else ``high``."""
    return _categorise(price, PRICE_BOUNDS, PRICE_LABELS)


def _categorise(
    value: Column, bounds: tuple[int, int], labels: tuple[str, str, str]
) -> Column:
    (lower, upper), (below, within, above) = bounds, labels
    return when(value < lower, below).when(value <= upper, within).otherwise(above)
