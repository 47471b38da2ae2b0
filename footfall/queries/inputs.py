"""Shared helpers for loading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.cleaning import clean_events
from footfall.plans.run_folder import RunFolder
from footfall.sinks.event_table import EventTable, as_given
from footfall.sinks.files import Location
from footfall.sinks.scratch import create_scratch_folder
from footfall.sources.replay import restore_exports
from footfall.sources.tables import read_history, read_lines


def load_history_events(
    spark: SparkSession, data_dir: str, mark_filled: bool = False, by_time: bool = False
) -> DataFrame:
    """Read a run folder's cleaned events if present, otherwise clean the ``clickstream`` table.

    With ``by_time``, each partition covers only a few dates. This always holds for stored events.
    """
    cleaned_table = RunFolder(Location(spark, data_dir)).cleaned
    if cleaned_table.folder.exists():
        return cleaned_table.read_marked() if mark_filled else cleaned_table.read()
    return clean_events(read_history(spark, data_dir), mark_filled, by_time)


def store_history(table: EventTable, data_dir: str, mark_filled: bool = True) -> None:
    """Overwrite ``table`` with the result of :func:`load_history_events`."""
    table.write(
        load_history_events(table.spark, data_dir, mark_filled, by_time=True), as_given
    )


def restore_exports_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Restore ``clickstream_lines`` as CSV files in a scratch folder and return its path."""
    folder = create_scratch_folder(spark) / "exports"
    restore_exports(read_lines(spark, data_dir), folder)
    return folder.path
