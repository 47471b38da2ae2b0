"""Streaming ingestion jobs for incoming CSV exports and cleaned feed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, zeroifnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from footfall.schema import CLEANED_FEED_SCHEMA, RAW_SCHEMA
from footfall.sinks.event_table import EventTable
from footfall.sinks.files import Location
from footfall.sources.csv_exports import RAW_LINE, extract_lines, select_file_lines
from footfall.sources.replay import with_export_name
from footfall.streaming.feed import create_cleaned_events_writer
from footfall.streaming.job import StreamJob, create_update_writer
from footfall.streaming.stores import AppendLog

_FILE_NAME_FIELD = StructField("file_name", StringType())
_RAW_LINE_FIELD = StructField(RAW_LINE, StringType())


class CsvIngest(StreamJob):
    """Ingests each export once, appending typed rows to a raw table and quarantining the rest."""

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        self.rows = AppendLog(
            folder / "raw_events", StructType([_FILE_NAME_FIELD, *RAW_SCHEMA])
        )
        self.quarantine = AppendLog(
            folder / "corrupt_records", StructType([_FILE_NAME_FIELD, _RAW_LINE_FIELD])
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        lines_df = select_file_lines(
            with_export_name(self.arrivals().load(format="text"))
        )
        return {"ingest": create_update_writer(lines_df, self._store)}

    def result(self) -> DataFrame:
        """Return each file's stored and quarantined row counts and total stored duration."""
        lines_df = self.rows.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            count_if(isnull(RAW_LINE)).alias("stored_rows"),
            count(RAW_LINE).alias("quarantined_rows"),
            zeroifnull(F.sum("duration_sec")).alias("total_duration"),
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        extract = extract_lines(lines_df)
        self.rows.append(extract.rows, batch_id)
        self.quarantine.append(extract.malformed, batch_id)
        extract.release()


class CleanEvents(StreamJob):
    """Appends cleaned, deduplicated feed events to an event table, however late they arrive.

    Batch jobs can read the table at any time, and can compact it while this job is stopped.
    """

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        self.events = EventTable(folder / "clickstream_cleaned")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "clean": create_cleaned_events_writer(
                self.deliveries(), self.events.append_once
            )
        }

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(CLEANED_FEED_SCHEMA)
        return reader.parquet(self.events.folder.create().path).select(
            CLEANED_FEED_SCHEMA.names
        )
