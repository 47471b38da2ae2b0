"""Synthetic click events with typical logging faults, for testing jobs at any scale.

Every pseudorandom value is a hash of the row key and the seed, so the data is deterministic
regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from footfall.functions.times import DAY, interval_seconds
from footfall.schema import ACTIONS, DEVICES, EVENT_KEY, RAW_COLUMNS

# Cities used as the region of generated events.
REGIONS = (
    "Москва",
    "Санкт-Петербург",
    "Новосибирск",
    "Екатеринбург",
    "Казань",
    "Нижний Новгород",
    "Челябинск",
    "Самара",
)


@dataclass(frozen=True)
class _SeededRandom:
    """Generates deterministic pseudorandom values per row, independently for each ``salt``."""

    key: Sequence[str]
    seed: int

    def bits(self, salt: str) -> Column:
        return xxhash64(lit(self.seed), lit(salt), *self.key)

    def integer(self, salt: str, min_value: int, max_value: int) -> Column:
        return (pmod(self.bits(salt), lit(max_value - min_value + 1)) + min_value).cast(
            "int"
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return lit(list(options))[self.integer(salt, 0, len(options) - 1)]


def generate_events(
    spark: SparkSession, count: int, end_time: datetime, days: int = 31, seed: int = 42
) -> DataFrame:
    """Generate ``count`` valid raw events, plus another 10% that each have a fault.

    Events span the ``days`` before ``end_time``. Valid and faulty rows are interleaved; the
    ``fault`` column distinguishes them.
    """
    rng = _SeededRandom(["id"], seed)
    end_timestamp = lit(end_time.isoformat(" ", "seconds")).cast("timestamp_ntz")
    events_df = spark.range(count + count // 10).withColumns(
        {
            "user_id": substring(format_string("%016x", rng.bits("user")), 1, 8),
            "session_id": format_string(
                "sess_%d", rng.integer("session", 0, 99_999_999)
            ),
            "action": rng.choice("action", ACTIONS),
            "timestamp": (
                end_timestamp - interval_seconds(rng.integer("age", 0, days * DAY - 1))
            ).cast("string"),
            "region": rng.choice("region", REGIONS),
            "device": rng.choice("device", DEVICES),
            "duration_sec": rng.integer("duration", 1, 600),
            "product_id": format_string("prod_%d", rng.integer("product", 1000, 9999)),
            "price": rng.integer("cents", 10_00, 1000_00) / 100,
        }
    )
    return _apply_faults(events_df, col("id") % 11 == 10, rng)


def inject_faults(
    events_df: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return all events as raw rows, with one labelled ``fault`` in about ``fraction`` of them.

    Unlike synthetic events, these keep their real sessions and skew, so they provide realistic
    test data with known expected results for consumers of raw events.
    """
    rng = _SeededRandom(EVENT_KEY, seed)
    return _apply_faults(
        events_df, rng.integer("chosen", 0, 10**9 - 1) < fraction * 10**9, rng
    )


def _apply_faults(
    events_df: DataFrame, condition: Column, rng: _SeededRandom
) -> DataFrame:
    # Maps each fault type to its target column and replacement value.
    faults = {
        "empty_user": ("user_id", lit("")),
        "missing_session": ("session_id", lit(None)),
        "impossible_timestamp": ("timestamp", lit("2024-13-45 25:61:61")),
        "negative_duration": ("duration_sec", -rng.integer("bad duration", 1, 100)),
        "unusual_device": ("device", lit("smart_watch")),
        "negative_price": ("price", -rng.integer("bad cents", 10_00, 100_00) / 100),
        "unknown_action": ("action", lit("unknown_action")),
        "empty_region": ("region", lit("")),
    }
    corrupted_columns = {
        column: when(col("fault") == fault, value).otherwise(col(column))
        for fault, (column, value) in faults.items()
    }
    labelled_df = events_df.withColumn(
        "fault", when(condition, rng.choice("fault", list(faults)))
    )
    return labelled_df.withColumns(corrupted_columns).select(*RAW_COLUMNS, "fault")
