"""Streaming helpers for the live feed, whose Parquet files arrive in order of receipt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import (
    DAY,
    to_utc_instant,
    parse_timestamp,
    interval_seconds,
)
from footfall.operators import cleaning
from footfall.schema import ARRIVAL_ORDER, PAYLOAD_COLUMNS
from footfall.streaming.job import BatchHandler, create_update_writer

# Maximum difference between event time and arrival time that jobs with bounded state accept.
MAX_LAG = DAY

# In the worst case, one accepted event is a day early and the next is a day late.
WATERMARK_DELAY = 2 * MAX_LAG

# Event time, converted to the timestamp type that watermarks require.
WATERMARK_COLUMN = "instant"


def exceeds_max_lag() -> Column:
    """Check whether a record's timestamp is valid and over :data:`MAX_LAG` from ``received_at``."""
    lag = F.abs(col("received_at") - parse_timestamp(col("timestamp")))
    return coalesce(lag > interval_seconds(MAX_LAG), lit(False))


def with_watermark(on_time_df: DataFrame) -> DataFrame:
    """Add :data:`WATERMARK_COLUMN` with a watermark that drops no event within :data:`MAX_LAG`."""
    timestamped_df = on_time_df.withColumn(
        WATERMARK_COLUMN, to_utc_instant(col("event_timestamp"))
    )
    return timestamped_df.withWatermark(
        WATERMARK_COLUMN, f"{WATERMARK_DELAY + 1} seconds"
    )


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which stays the same when the batch is retried."""
    return df.withColumn("_batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate expression that is true if a group first appears in this micro-batch.

    Requires :func:`with_batch_time`. Update mode only emits groups with rows in the current batch,
    so if all of an emitted group's rows come from a single batch, it must be the current one.
    """
    return F.min("_batch_time") == F.max("_batch_time")


def create_deduplicating_writer(
    df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    batch_handler: BatchHandler,
) -> DataStreamWriter:
    """Create a writer that emits one row per key, in the micro-batch where the key first appears.

    The state holds only the keys and is used to identify new ones. The rows bypass it and are
    deduplicated within the batch, keeping the row that sorts first by ``value_columns``.
    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task,
    whereas an aggregation combines them before the shuffle.
    """
    key_status_df = (
        with_batch_time(df).groupBy(*key_columns).agg(is_new_group().alias("is_new"))
    )
    candidates_df = df.select(*key_columns, struct(*value_columns).alias("row"))

    def write_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy(*key_columns).agg(
            F.min("row").alias("row"), F.max("is_new").alias("is_new")
        )
        batch_handler(
            deduplicated_df.filter("is_new").select(*key_columns, "row.*"), batch_id
        )

    combined_df = candidates_df.unionByName(
        key_status_df.filter("is_new"), allowMissingColumns=True
    )
    return create_update_writer(combined_df, write_deduplicated_batch)


def create_cleaned_events_writer(
    feed_df: DataFrame, batch_handler: BatchHandler, timely_only: bool = False
) -> DataStreamWriter:
    """Create a writer that cleans and emits the first record to arrive for each key.

    Events keep their ``arrival_id``, and filled values are flagged. Later duplicates are always
    dropped, even if the first record is invalid. This requires keeping every key in state, unless
    ``timely_only`` drops records beyond :data:`MAX_LAG` so that a watermark can expire keys.
    """
    parsed_df = cleaning.parse_times(feed_df)
    key_columns = list(cleaning.TIMED_KEY)
    if timely_only:
        parsed_df = with_watermark(parsed_df.filter(~exceeds_max_lag()))
        key_columns.append(WATERMARK_COLUMN)

    def write_cleaned_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            cleaning.validate_and_enrich(
                deduplicated_df, leading=["arrival_id"], mark_filled=True
            ),
            batch_id,
        )

    return create_deduplicating_writer(
        parsed_df, key_columns, [*ARRIVAL_ORDER, *PAYLOAD_COLUMNS], write_cleaned_batch
    )
