"""A DataFrame-backed Bloom filter for pruning non-matching rows before a join's shuffle.

Its size is bounded, so it can always be broadcast. It has no false negatives. The false positive
rate is under 1% at a million keys, about 20% at ten million and keeps rising beyond that, so an
exact join must follow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from footfall.sinks.scratch import stage

MAY_MATCH = "_may_match"
# Maximum number of rows in a Bloom filter, each holding one 64-bit word.
WORDS = 2**19


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build and stage a Bloom filter from the 64-bit ``key_hash`` of each row in ``keys``."""
    return stage(
        keys.groupBy(_word(key_hash)).agg(bit_or(_bits(key_hash)).alias("_bits"))
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key_hash: Column
) -> DataFrame:
    """Add :data:`MAY_MATCH`, which is false only if the row's ``key_hash`` is not in the filter."""
    bitmask = _bits(key_hash)
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = rows.select("*", _word(key_hash)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(MAY_MATCH, may_match).drop("_word", "_bits")


def _word(key_hash: Column) -> Column:
    return pmod(key_hash, lit(WORDS)).alias("_word")


def _bits(key_hash: Column) -> Column:
    """Build a bitmask from three positions, using hash bits that the word index does not use."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    mask_a, mask_b, mask_c = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    return mask_a.bitwiseOR(mask_b).bitwiseOR(mask_c)
