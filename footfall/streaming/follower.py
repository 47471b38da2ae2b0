"""Base class for streaming jobs that aggregate the cleaned feed."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.schema import CLEANED_FEED_SCHEMA
from footfall.sinks.files import Location
from footfall.streaming import feed
from footfall.streaming.job import StreamJob
from footfall.streaming.stores import AppendLog

CLEANING, FOLLOWING = "clean", "follow"


class TwoStageStreamJob(StreamJob):
    """Runs two queries: one writes the cleaned feed to an event log, and the other consumes it.

    An update-mode query supports only one aggregation, and cleaning already uses it. Both queries
    keep their state in Spark's state store, so a micro-batch writes only what it changes.
    """

    # Columns of the cleaned feed that the job needs in its event log.
    logged: tuple[str, ...]

    # Whether to drop records over a day early or late, which lets a watermark expire old state.
    timely_only = False

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        schema = StructType([CLEANED_FEED_SCHEMA[name] for name in self.logged])
        self.log = AppendLog(folder / "events", schema)

    def wanted(self) -> Column:
        """Return the filter that selects which cleaned events are written to the event log."""
        return lit(True)

    @abstractmethod
    def follow(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the downstream query that computes the job's results from the event log."""

    def writers(self) -> dict[str, DataStreamWriter]:
        def append_to_log(events_df: DataFrame, batch_id: int) -> None:
            self.log.append(events_df.filter(self.wanted()), batch_id)

        return {
            CLEANING: feed.create_cleaned_events_writer(
                self.deliveries(), append_to_log, self.timely_only
            ),
            FOLLOWING: self.follow(self.log.follow()),
        }
