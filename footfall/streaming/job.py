"""Streaming job lifecycle: starting, running and resuming from checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from footfall.schema import FEED_SCHEMA
from footfall.sinks.files import Location
from footfall.streaming.stores import create_file_stream_reader

BatchHandler = Callable[[DataFrame, int], None]

# Applied unless already set on the session. State is kept in RocksDB because it can outgrow the
# heap; tracking its row count would cost a read for every write. No job needs no-data micro-batches
# to emit results. Session windows are merged before the shuffle to reduce skew from heavy users.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_query_start_lock = Lock()


class StreamJob(ABC):
    """Reads files as they arrive in ``inbox`` and stores results and state in ``folder``.

    A job restarted with the same two folders resumes from its checkpoints without losing or
    duplicating rows, regardless of how the previous run ended.
    """

    # Splits a backlog into micro-batches. Spark picks up files by modification time, so set this
    # for a feed only if its files were written in order of receipt.
    bytes_per_batch: int | None = None

    def __init__(self, inbox: Location, folder: Location):
        self.inbox = inbox
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, with upstream queries first."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results the job has written so far."""

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        for name, writer in self.writers().items():
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Process new files in the background until the returned queries are stopped."""
        writers = self.writers().items()
        return [
            self._start(name, writer.trigger(processingTime=interval))
            for name, writer in writers
        ]

    def arrivals(self) -> DataStreamReader:
        """Return a stream reader for the inbox, rate-limited by :attr:`bytes_per_batch`."""
        rate_limit_options = (
            {"maxBytesPerTrigger": self.bytes_per_batch} if self.bytes_per_batch else {}
        )
        return create_file_stream_reader(self.inbox).options(**rate_limit_options)

    def deliveries(self) -> DataFrame:
        """Read the feed's Parquet files from the inbox as a streaming DataFrame."""
        return self.arrivals().load(format="parquet", schema=FEED_SCHEMA)

    def checkpoint(self, query_name: str) -> Location:
        """Return the checkpoint location that holds a query's progress and state."""
        return self.folder / "_checkpoints" / query_name

    def last_batch(self, query_name: str) -> int:
        """Return the ID of a query's last committed micro-batch, or -1 if there is none."""
        commits = (self.checkpoint(query_name) / "commits").names()
        return max((int(commit) for commit in commits if commit.isdigit()), default=-1)

    def read_state(self, query_name: str, batch_id: int) -> DataFrame:
        """Read a query's state store as of a recent micro-batch."""
        # Spark initializes its state store coordinator lazily, on first access to the streams.
        _ = self.spark.streams.active
        reader = self.spark.read.format("statestore").option("batchId", batch_id)
        return reader.load(self.checkpoint(query_name).path).select("value.*")

    def _start(self, query_name: str, writer: DataStreamWriter) -> StreamingQuery:
        with _query_start_lock, _temporary_config_defaults(self.spark, STREAM_DEFAULTS):
            return writer.option(
                "checkpointLocation", self.checkpoint(query_name).path
            ).start()


def create_update_writer(
    df: DataFrame, batch_handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's updated rows and ID to ``batch_handler``."""
    return df.writeStream.outputMode("update").foreachBatch(batch_handler)


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys so that a query copies them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
