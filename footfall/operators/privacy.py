"""Events in a form that can be handed to outside analysts."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)

from footfall.functions.rules import is_known_user
from footfall.functions.values import is_nonempty
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import stage

# A region and device are shown on a date only if at least this many users share them.
MIN_ANONYMITY_SET_SIZE = 5

# The block size of SHA-256, and HMAC's inner and outer pads (RFC 2104).
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


def pseudonym(text: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 of ``text`` in hexadecimal, which nobody can compute without the secret.

    The padded secret is part of the query plan, so the job's event logs must be kept as safe.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    inner, outer = (
        lit(bytes(b ^ pad for b in key.ljust(_BLOCK_BYTES, b"\0"))) for pad in _PADS
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, text.cast("binary")), 256))), 256
    )


def pseudonymise(
    events: DataFrame, secret: bytes, min_crowd: int = MIN_ANONYMITY_SET_SIZE
) -> DataFrame:
    """Each event with pseudonyms for its ids, its time cut to the hour, and no tracking suffix.

    Region and device are both null where fewer than ``min_crowd`` identified users have them on
    that date. Missing ids get no pseudonym. ``events`` is read twice.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def keyed(name: str, present: Column) -> Column:
        return when(present, pseudonym(concat(lit(f"{name}:"), name), secret))

    crowd = ["event_date", "region", "device"]
    sizes = (
        events.filter(is_known_user())
        .groupBy(*crowd)
        .agg(count_distinct("user_id").alias("n"))
    )
    return join_lookup(events, stage(sizes), crowd, "left").select(
        keyed("user_id", is_known_user()).alias("user_key"),
        keyed("session_id", is_nonempty("session_id")).alias("session_key"),
        "action",
        "event_date",
        "event_hour",
        *(when(col("n") >= min_crowd, col(name)).alias(name) for name in crowd[1:]),
        "duration_sec",
        substring_index("product_id", "?", 1).alias("product_id"),
        "price",
    )
