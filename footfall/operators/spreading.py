"""Skew-resistant joins and row expansion that distribute a hot key or row across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

KEY_HASH = "_key_hash"
COPIES_PER_CHUNK = 250_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per join key.

    Spark broadcasts the lookup if it is under the session's broadcast threshold. Otherwise,
    adaptive query execution splits the hot key across tasks, but only if both sides come directly
    from a shuffle added for the join. A side just grouped by the key would skip that shuffle, so
    the join also matches on a hash of the key, by which neither side is partitioned yet.
    Equal values of different types hash differently, so the join key types must match.
    """
    for key in on:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (rows, lookup)
        )
        if left_type != right_type:
            raise TypeError(
                f"key {key} is {left_type} in the rows but {right_type} in the table"
            )
    hash_columns = {KEY_HASH: xxhash64(*on)}
    joined = rows.withColumns(hash_columns).join(
        lookup.withColumns(hash_columns), [*hash_columns, *on], how
    )
    return joined.drop(*hash_columns)


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prefix ``keys`` with their hash to speed up sort-based grouping without changing the groups.

    Spark first compares an eight-byte prefix of the leading sort key, and ids such as
    ``sess_123...`` barely differ in that prefix.
    """
    return [xxhash64(*keys).alias(KEY_HASH), *keys] if keys else []


def repeat_rows(
    rows: DataFrame, num_copies: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a 1-based ``copy_no``.

    Copies are split into chunks and repartitioned first, so large expansions span multiple tasks.
    """
    chunk_start = col("_start")
    chunks = rows.filter(num_copies > 0).withColumn(
        "_start",
        explode(sequence(lit(1).cast("long"), num_copies.cast("long"), lit(chunk))),
    )
    copy_numbers = sequence(chunk_start, least(chunk_start + (chunk - 1), num_copies))
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn("copy_no", explode(copy_numbers)).drop("_start")
