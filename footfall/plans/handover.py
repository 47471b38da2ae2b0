"""Export jobs: a change log for downstream consumers and pseudonymised data for external analysts."""

from pyspark.sql import DataFrame

from footfall.functions.times import raw_timestamp_in_dates
from footfall.operators.changes import build_change_log
from footfall.operators.privacy import pseudonymise
from footfall.plans.maintenance import get_affected_dates
from footfall.sinks.event_table import by_date_if_scattered
from footfall.sinks.files import Location

_EXPORT_ORDER = ("event_date", "user_key", "session_key")


def write_change_log(
    history: DataFrame, feed: DataFrame, folder: Location
) -> DataFrame:
    """Write a log of the changes ``feed`` makes to the events in ``history``, and read it back.

    The log is fully overwritten, so reruns do not duplicate changes. History is read only for
    the dates affected by the feed.
    """
    change_log = build_change_log(
        history.filter(raw_timestamp_in_dates(get_affected_dates(feed))), feed
    )
    change_log.write.mode("overwrite").parquet(folder.path)
    return folder.spark.read.schema(change_log.schema).parquet(folder.path)


def write_pseudonymised(
    events: DataFrame, folder: Location, secret: bytes
) -> DataFrame:
    """Overwrite the export with pseudonymised events partitioned by date, and read it back.

    ``events`` is scanned three times, so it should be a materialised table.
    """
    export = pseudonymise(events, secret)
    # Sorting by pseudonym compresses well and avoids leaking the order of the original IDs.
    sorted_export = by_date_if_scattered(export).sortWithinPartitions(*_EXPORT_ORDER)
    sorted_export.write.mode("overwrite").partitionBy("event_date").parquet(folder.path)
    return (
        folder.spark.read.schema(export.schema)
        .parquet(folder.path)
        .select(export.columns)
    )
