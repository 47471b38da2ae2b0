"""The cleaned event table, stored as Parquet partitioned by ``event_date``."""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from footfall.functions.times import event_date_in
from footfall.schema import CLEANED_SCHEMA, UNKNOWN_USER, USER_FILLED
from footfall.session import set_default_split_size
from footfall.sinks.files import SUCCESS_MARKER, Location
from footfall.sinks.scratch import ManagedFolder, write_measured

log = logging.getLogger(__name__)

Layout = Callable[[DataFrame], DataFrame]

_DATE_PREFIX = "event_date="
_JOURNAL_PREFIX = "_rewrite"
_NAMESAKES, _RECEIPTS = "_namesakes", "_receipts"


def by_date(events: DataFrame) -> DataFrame:
    """Rebalance by date to avoid small files; adaptive execution splits large partitions."""
    return events.hint("rebalance", "event_date")


def as_given(events: DataFrame) -> DataFrame:
    """Keep the existing partitioning, for input known to have few dates per task."""
    return events


def by_date_if_scattered(events: DataFrame) -> DataFrame:
    """Apply :func:`by_date` only if the existing partitioning would produce too many files.

    The check scans ``event_date``, so ``events`` should come from a stored table.
    """
    task_dates = events.select(
        spark_partition_id().alias("task"), "event_date"
    ).distinct()
    num_files, num_tasks, num_dates = task_dates.agg(
        count("*"), *map(count_distinct, task_dates.columns)
    ).first()
    return events if num_files <= 2 * (num_tasks + num_dates) else by_date(events)


def date_partition_name(day: date) -> str:
    """Return the partition folder name for ``day``."""
    return f"{_DATE_PREFIX}{day.isoformat()}"


class EventTable:
    """A date-partitioned table of cleaned events. Supports one writer at a time.

    Partition overwrites are not atomic in plain Parquet. :meth:`replace_dates` therefore
    stages the new rows in a hidden journal folder first, and :meth:`recover` replays the journal
    if the job was interrupted.

    An event with the literal user ID ``unknown_user`` looks like one whose null ID was filled in,
    but has a different key. The optional ``user_filled`` column is not stored; instead these rare
    events are also written to a hidden side table, which :meth:`read_marked` uses to restore it.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark
        self._namesakes = folder / _NAMESAKES / "rows"
        set_default_split_size(self.spark)

    def is_complete(self) -> bool:
        """Return whether the table is committed and has no pending rewrite."""
        return self.folder.is_committed() and not self._open_journals()

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return _list_partition_dates(self.folder)

    def folders_before(self, cutoff: date) -> list[str]:
        """Return the main and side table partition paths for dates before ``cutoff``."""
        roots = (self.folder, self._namesakes)
        return [
            _get_partition_path(root, day)
            for root in roots
            for day in _list_partition_dates(root)
            if day < cutoff
        ]

    def latest_date(self) -> date | None:
        """Return the date of the latest non-empty partition without reading earlier ones."""
        reader = self.spark.read.schema("user_id string")
        for day in reversed(self.dates()):
            if not reader.parquet(_get_partition_path(self.folder, day)).isEmpty():
                return day
        return None

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all events, or only those of ``dates`` without listing other partitions' files."""
        if not self.is_complete():
            raise FileNotFoundError(
                f"{self.folder} is missing, unfinished or awaits recovery"
            )
        stored_dates = self.dates()
        if not stored_dates:
            return self.spark.read.schema(CLEANED_SCHEMA).parquet(self.folder.path)
        if dates is None:
            paths = [self.folder.path]
        else:
            paths = [
                _get_partition_path(self.folder, day)
                for day in sorted(set(stored_dates) & set(dates))
            ]
        if not paths:
            return self.read(stored_dates[-1:]).limit(0)
        events = self.spark.read.option("basePath", self.folder.path).parquet(*paths)
        events = events.withColumn("event_date", col("event_date").cast("date"))
        schema_columns = [
            name for name in CLEANED_SCHEMA.names if name in events.columns
        ]
        return events.select(*schema_columns, *events.drop(*schema_columns).columns)

    def read_marked(self, dates: Collection[date] | None = None) -> DataFrame:
        """Like :meth:`read`, with ``user_filled`` true where the original user ID was null."""
        events = self.read(dates)
        if not self._namesakes.exists():
            return _ensure_user_filled_column(events)
        literal_unknowns = self.spark.read.schema(events.schema).parquet(
            self._namesakes.path
        )
        literal_unknowns = literal_unknowns.select(events.columns)
        if dates is not None:
            literal_unknowns = literal_unknowns.filter(event_date_in(dates))
        is_unknown = col("user_id") == UNKNOWN_USER
        unfilled_events = (
            events.filter(~is_unknown)
            .union(literal_unknowns)
            .withColumn(USER_FILLED, lit(False))
        )
        return unfilled_events.union(
            _ensure_user_filled_column(
                events.filter(is_unknown).exceptAll(literal_unknowns)
            )
        )

    def leftovers(self) -> dict[str, list[str]]:
        """Map each hidden folder orphaned by an interrupted job to its data files."""
        hidden_names = {*self.folder.names("_"), *self.folder.names(".")} - {
            _NAMESAKES,
            _RECEIPTS,
        }
        folders = (self.folder / name for name in sorted(hidden_names))
        files_by_folder = {
            f.path: [path for path in f.files() if path.endswith(".parquet")]
            for f in folders
        }
        return {folder: files for folder, files in files_by_folder.items() if files}

    def file_sizes(self) -> DataFrame:
        """Return the data file count and total bytes per ``event_date`` from the file listing."""
        if not self.dates():
            return self.spark.createDataFrame(
                [], "event_date date, files long, bytes long"
            )
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        return (
            reader.load(self.folder.path)
            .groupBy(col("event_date").cast("date").alias("event_date"))
            .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def write(self, events: DataFrame, layout: Layout = by_date) -> int:
        """Overwrite the whole table and return the number of rows written.

        ``layout`` controls how rows are partitioned into output files.
        """
        return self._save(events, "overwrite", layout)

    def append(self, events: DataFrame, layout: Layout = by_date) -> int:
        """Append ``events``, partitioned by ``layout``, and return the number of rows written."""
        self.recover()
        return self._save(events, "append", layout)

    def append_once(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once, even after earlier partial or complete attempts.

        Files are written to a hidden staging folder and then moved in one by one. A retry that
        finds committed staging output moves the remaining files, so the table may be compacted
        between attempts. ``events`` is always evaluated, as stateful streaming requires.
        """
        self.recover()
        new_staging = ManagedFolder(self.folder, f"_load{batch_id}")
        commit_marker = self.folder / _RECEIPTS / str(batch_id)
        attempts = (
            self.folder / name for name in self.folder.names(f"_load{batch_id}-")
        )
        staging = next(filter(Location.is_committed, attempts), new_staging)
        if commit_marker.exists() or staging is not new_staging:
            events.write.format("noop").mode("overwrite").save()
        else:
            # Range partitioning by timestamp splits large dates and keeps small ones together,
            # even in streaming, where adaptive execution is unavailable.
            df = _ensure_user_filled_column(events).repartitionByRange(
                "event_timestamp"
            )
            max_side = _is_literal_unknown_user().cast("int")
            df = df.withColumn("side", explode(sequence(lit(0), max_side)))
            df.drop(USER_FILLED).write.partitionBy("side", "event_date").parquet(
                new_staging.path
            )
        for side, target in enumerate((self.folder, self._namesakes)):
            source = staging / f"side={side}"
            for partition in source.names(_DATE_PREFIX):
                for name in (source / partition).names("part-"):
                    (source / partition / name).move_to(target / partition / name)
        (self.folder / SUCCESS_MARKER).write_text("")
        commit_marker.write_text("")
        new_staging.remove()

    def replace_dates(
        self, events: DataFrame, dates: Collection[date], layout: Layout = by_date
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``events``, leaving the others untouched.

        ``events`` may be derived from this table, provided that :meth:`recover` was called before
        reading it. It must include ``user_filled`` unless it holds the stored events unchanged.
        ``layout`` controls how rows are partitioned into output files.
        """
        if self._open_journals():
            raise RuntimeError(
                f"{self.folder} has an unfinished rewrite; recover it first"
            )
        if not dates:
            return
        journal = ManagedFolder(self.folder, _JOURNAL_PREFIX)
        (journal / "dates").write_text("\n".join(day.isoformat() for day in dates))
        events.filter(event_date_in(dates)).write.parquet((journal / "rows").path)
        self._apply(journal, layout)
        # Delete "dates" first so a partially deleted journal is not mistaken for a pending one.
        journal.remove_part("dates")
        journal.remove()

    def recover(self) -> None:
        """Complete any interrupted rewrites by replaying their journals."""
        for journal in self._open_journals():
            self._apply(journal, by_date)
            (journal / "applied").write_text("")
            log.warning(
                "Finished an interrupted rewrite; %s is no longer needed", journal
            )

    def _open_journals(self) -> list[Location]:
        journals = (self.folder / name for name in self.folder.names(_JOURNAL_PREFIX))
        return [
            journal
            for journal in journals
            if (journal / "dates").exists()
            and (journal / "rows").is_committed()
            and not (journal / "applied").exists()
        ]

    def _apply(self, journal: Location, layout: Layout) -> None:
        dates = set(map(date.fromisoformat, (journal / "dates").read_text().split()))
        events = self.spark.read.parquet((journal / "rows").path)
        has_literal_unknowns = _overwrite_partitions(
            self.folder, layout(_ensure_user_filled_column(events)), dates
        )
        # Without user_filled, only the file layout has changed, so the side table is still valid.
        if USER_FILLED in events.columns and (
            has_literal_unknowns or self._namesakes.exists()
        ):
            _overwrite_partitions(
                self._namesakes,
                by_date(events.filter(_is_literal_unknown_user())),
                dates,
            )

    def _save(self, events: DataFrame, mode: str, layout: Layout) -> int:
        def write(df: DataFrame) -> None:
            # Defer the success marker until the side table has also been written.
            writer = _create_partitioned_writer(df, mode, "static")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            writer.parquet(self.folder.path)

        events = _ensure_user_filled_column(events)
        metrics = write_measured(
            layout(events),
            write,
            rows=count("*"),
            namesakes=count_if(_is_literal_unknown_user()),
        )
        if metrics["namesakes"]:
            literal_unknowns = by_date(events.filter(_is_literal_unknown_user()))
            _create_partitioned_writer(literal_unknowns, "append", "static").parquet(
                self._namesakes.path
            )
        (self.folder / SUCCESS_MARKER).write_text("")
        log.info("Stored %d cleaned events in %s", metrics["rows"], self.folder)
        return metrics["rows"]


def _overwrite_partitions(
    folder: Location, events: DataFrame, dates: set[date]
) -> bool:
    """Overwrite ``dates``; return whether ``user_filled`` shows any literal ``unknown_user``."""
    metrics = write_measured(
        events,
        lambda df: _create_partitioned_writer(df, "overwrite", "dynamic").parquet(
            folder.path
        ),
        dates=collect_set(col("event_date").cast("string")),
        namesakes=count_if(_is_literal_unknown_user()),
    )
    # Dynamic overwrite skips partitions with no new rows, so overwrite those with an empty file.
    empty_dates = dates.difference(map(date.fromisoformat, metrics["dates"]))
    empty_df = events.drop("event_date", USER_FILLED).limit(0)
    for day in empty_dates.intersection(_list_partition_dates(folder)):
        empty_df.write.mode("overwrite").parquet(_get_partition_path(folder, day))
    return metrics["namesakes"] > 0


def _ensure_user_filled_column(events: DataFrame) -> DataFrame:
    """Add ``user_filled`` if missing, assuming every ``unknown_user`` was originally null."""
    if USER_FILLED in events.columns:
        return events
    return events.withColumn(USER_FILLED, col("user_id") == UNKNOWN_USER)


def _is_literal_unknown_user() -> Column:
    return (col("user_id") == UNKNOWN_USER) & ~col(USER_FILLED)


def _list_partition_dates(folder: Location) -> list[date]:
    names = folder.names(_DATE_PREFIX)
    return [date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in names]


def _get_partition_path(folder: Location, day: date) -> str:
    return f"{folder}/{date_partition_name(day)}"


def _create_partitioned_writer(
    events: DataFrame, mode: str, overwrite_mode: str
) -> DataFrameWriter:
    writer = (
        events.drop(USER_FILLED)
        .write.mode(mode)
        .option("partitionOverwriteMode", overwrite_mode)
    )
    return writer.partitionBy("event_date")
