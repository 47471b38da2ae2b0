"""Data quality profiling of raw rows. The input is not cleaned or deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.times import DAY, HOUR, MINUTE, epoch_second, parse_timestamp
from footfall.functions.values import is_nonempty, sum_where
from footfall.schema import ACTIONS, DEVICES

EXPECTED_VALUES = {"action": ACTIONS, "device": DEVICES}


def profile_raw_events(raw: DataFrame) -> DataFrame:
    """Return one row with row, user and region counts, the raw timestamp range and error counts."""
    # Two distinct counts double the input rows, so pre-aggregate by user and region.
    user_region_counts = raw.groupBy("user_id", "region").agg(
        count("*").alias("rows"), count_if(col("duration_sec") < 0).alias("negative")
    )
    # String min/max would turn the hash aggregate into a sort aggregate, so use a separate scan.
    timestamp_range = raw.select(
        struct(F.min("timestamp").alias("least"), F.max("timestamp").alias("greatest"))
    ).scalar()
    totals = user_region_counts.agg(
        zeroifnull(F.sum("rows")).alias("total_rows"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("region").alias("unique_regions"),
        zeroifnull(sum_where(~is_nonempty("user_id"), "rows")).alias("empty_users"),
        zeroifnull(F.sum("negative")).alias("negative_durations"),
    )
    return totals.withColumn("texts", timestamp_range).select(
        "total_rows",
        "unique_users",
        "unique_regions",
        col("texts.least").alias("min_timestamp"),
        col("texts.greatest").alias("max_timestamp"),
        "empty_users",
        "negative_durations",
    )


def column_summary(rows: DataFrame) -> DataFrame:
    """Count the non-null and null values of each column in a single pass."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null_rows"),
            (count("*") - count(name)).alias("null_rows"),
        )
        for name in rows.columns
    ]
    return rows.agg(array(*summaries).alias("columns")).select(inline("columns"))


def unexpected_values(raw: DataFrame) -> DataFrame:
    """Return actions and devices outside the documented lists, with their share of all rows."""
    value_checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            coalesce(col(name).isin(*expected), lit(False)).alias("expected"),
        )
        for name, expected in EXPECTED_VALUES.items()
    ]
    value_counts = raw.groupBy(*EXPECTED_VALUES).agg(count("*").alias("rows"))
    total_rows = value_counts.agg(F.sum("rows")).scalar()
    return (
        value_counts.select("rows", inline(array(*value_checks)))
        .filter(~col("expected"))
        .groupBy("column_name", "raw_value")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("share", col("row_count") / total_rows)
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Count rows received per day by arrival lag: early, within a minute, hour or day, or later."""
    event_time = parse_timestamp(col("timestamp"))
    lags = feed.select(
        col("received_at").cast("date").alias("received_date"),
        (epoch_second(col("received_at")) - epoch_second(event_time)).alias("lag"),
    )
    lag = col("lag")
    lag_band = (
        when(lag.isNull(), "unparsed")
        .when(lag < 0, "early")
        .when(lag <= MINUTE, "minute")
        .when(lag <= HOUR, "hour")
        .when(lag <= DAY, "day")
        .otherwise("later")
    )
    band_counts = lags.groupBy("received_date", lag_band.alias("band")).agg(
        count("*").alias("row_count"), F.max(lag).alias("max_lag_sec")
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("received_date")
    )
    return band_counts.select(
        "received_date", "band", "row_count", share.alias("share"), "max_lag_sec"
    )
