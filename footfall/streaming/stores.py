"""Idempotent table sinks for micro-batches.

Spark replays the last batch after a failure. Both stores reach the same state whether a batch is
written once, written twice or retried after a partial write.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from footfall.sinks.files import Location
from footfall.sinks.scratch import ManagedFolder

_VERSION_MARKER = "_BATCH-"


def create_file_stream_reader(folder: Location) -> DataStreamReader:
    """Create a recursive stream reader for all files under ``folder``, regardless of age.

    Copied files keep their modification times, and by default Spark silently skips any file that
    is more than a week older than the newest.
    """
    options = {
        "path": folder.create().path,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return folder.spark.readStream.options(**options)


class AppendLog:
    """An append-only Parquet table with one ``batch_id=<n>`` partition per batch.

    Each batch is staged and then moved into place, unless an earlier attempt already committed
    it. Committed files are immutable, so the log can also serve as a streaming source.
    """

    def __init__(self, folder: Location, schema: StructType):
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        staging_dir = ManagedFolder(self.folder, "_incoming")
        target_dir = self.folder / f"batch_id={batch_id}"
        df.select(*self.schema.names).write.parquet(staging_dir.path)
        if not target_dir.exists():
            staging_dir.move_to(target_dir)
        staging_dir.remove()

    def read(self, up_to_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including ``up_to_batch``."""
        read_schema = StructType([*self.schema, StructField("batch_id", LongType())])
        df = self.folder.spark.read.schema(read_schema).parquet(
            self.folder.create().path
        )
        if up_to_batch is not None:
            df = df.filter(df.batch_id <= up_to_batch)
        return df.select(*self.schema.names)

    def follow(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        return create_file_stream_reader(self.folder).load(
            format="parquet", schema=self.schema
        )


class Snapshots:
    """A Parquet table that each batch replaces with a snapshot derived from the previous one.

    Snapshots alternate between the ``even`` and ``odd`` directories, so retrying a batch never
    overwrites the snapshot it reads. An empty ``_BATCH-<id>`` marker file commits a snapshot, and
    the one with the higher id is current.
    """

    def __init__(self, folder: Location, schema: StructType):
        self.folder = folder
        self.schema = schema
        self._versions = (folder / "even", folder / "odd")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit ``df`` as the snapshot for this batch."""
        version_dir = self._versions[batch_id % 2]
        df.select(*self.schema.names).write.mode("overwrite").parquet(version_dir.path)
        (version_dir / f"{_VERSION_MARKER}{batch_id}").write_text("")

    def as_of(self, batch_id: int) -> DataFrame:
        """Read a batch's snapshot. Valid only for the last two batches; empty before batch 0."""
        paths = [self._versions[batch_id % 2].path] if batch_id >= 0 else []
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid until overwritten two batches later."""
        return self.as_of(self.latest())

    def latest(self) -> int:
        """Return the batch id of the current snapshot, or -1 if there is none."""
        markers = [
            name
            for version_dir in self._versions
            for name in version_dir.names(_VERSION_MARKER)
        ]
        return max(
            (int(name.removeprefix(_VERSION_MARKER)) for name in markers), default=-1
        )
