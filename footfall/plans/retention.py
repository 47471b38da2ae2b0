"""Data retention: roll up expired date partitions into a per-region summary without IDs.

The summary is a folder of Parquet files, and each expiry run atomically adds one file. Summarised
dates are final: distinct user counts are not additive, so late-arriving events for those dates
expire without being counted.

This module does not delete events. That is the table owner's responsibility.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.operators.activity import daily_regions
from footfall.sinks.event_table import EventTable
from footfall.sinks.files import Location
from footfall.sinks.scratch import ManagedFolder

_SUMMARY_SCHEMA = (
    "event_date date, region string, total_events long, unique_users long, total_time long, "
    "total_revenue double"
)


def summarise_expired_dates(
    table: EventTable, summary: Location, cutoff_date: date
) -> list[date]:
    """Summarise dates before ``cutoff_date`` and return those whose partitions can be deleted.

    Each date is summarised only once, so this is safe to rerun after any interruption, even one
    that left a partition partially deleted.
    """
    table.recover()
    expired_dates = [day for day in table.dates() if day < cutoff_date]
    if pending_dates := set(expired_dates) - _get_summarised_dates(summary):
        staging_dir = ManagedFolder(summary, "_adding")
        metrics = daily_regions(table.read(pending_dates)).repartition(1)
        metrics.write.option("maxRecordsPerFile", 0).parquet(staging_dir.path)
        (filename,) = staging_dir.names("part-")
        (staging_dir / filename).move_to(summary / filename)
        staging_dir.remove()
    return expired_dates


def get_daily_metrics(table: EventTable, summary: Location) -> DataFrame:
    """Return metrics by date and region, from the summary if ``expired``, else from the table."""
    live_metrics = daily_regions(
        table.read(set(table.dates()) - _get_summarised_dates(summary))
    )
    metrics = live_metrics.withColumn("expired", lit(False))
    metrics = metrics.unionByName(
        _read_summary(summary).withColumn("expired", lit(True))
    )
    return metrics.select("event_date", "region", "expired", *live_metrics.columns[2:])


def _read_summary(summary: Location) -> DataFrame:
    return summary.spark.read.schema(_SUMMARY_SCHEMA).parquet(summary.create().path)


def _get_summarised_dates(summary: Location) -> set[date]:
    return {
        row.event_date
        for row in _read_summary(summary).select("event_date").distinct().collect()
    }
