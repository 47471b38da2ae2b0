"""Change data capture (CDC) for cleaned events, derived from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from footfall.functions import rules
from footfall.operators import cleaning
from footfall.operators.cleaning import TIMED_KEY
from footfall.operators.ranking import with_running_aggregates
from footfall.operators.spreading import join_lookup
from footfall.operators.timelines import running_last
from footfall.schema import ARRIVAL_ORDER, RAW_COLUMNS


def build_change_log(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes caused by the feed, with before and after images.

    A key's initial state is the raw ``history`` row that deduplication keeps. Every feed record
    overwrites it, valid or not. ``before`` and ``after`` hold the nine cleaned columns, or are
    null if no event exists. Records that change nothing are omitted.

    Versions are range-partitioned evenly, so a key can have any number of records without skew.
    """
    key = struct(*TIMED_KEY).alias("key")
    feed_records = cleaning.parse_times(feed).select(key, *ARRIVAL_ORDER, *RAW_COLUMNS)
    initial_versions = (
        join_lookup(
            cleaning.parse_times(history).select(key, *RAW_COLUMNS),
            feed_records.select("key").distinct(),
            ["key"],
            "semi",
        )
        .groupBy("key")
        .agg(F.min(struct(*RAW_COLUMNS)).alias("least"))
        .select("key", "least.*")
    )
    versions = (
        feed_records.unionByName(initial_versions, allowMissingColumns=True)
        .withColumn("valid", rules.has_valid_values())
        .transform(cleaning.fill_defaults)
        .withColumn("after", when(col("valid"), struct(*RAW_COLUMNS)))
        .select("key", *ARRIVAL_ORDER, "after")
    )
    # History rows have a null arrival time, so they sort first.
    with_previous = with_running_aggregates(
        versions, ["key", *ARRIVAL_ORDER], previous=running_last(struct("key", "after"))
    )
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    is_same_key = col("previous.key") == col("key")
    return (
        with_previous.withColumn("before", when(is_same_key, col("previous.after")))
        .filter(isnotnull("arrival_id") & ~before.eqNullSafe(after))
        .select(
            *ARRIVAL_ORDER,
            change_type.alias("change_type"),
            "key.event_timestamp",
            before,
            after
        )
    )
