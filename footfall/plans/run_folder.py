"""Output folder layout of a batch run::

    run_<yyyyMMdd_HHmmss>/
        corrupt_records/                     malformed lines, unchanged
        cleaned_data/clickstream_cleaned/    Parquet, partitioned by event_date
        aggregated/<name>/                   Parquet
        reports/<name>_report/               one sorted, semicolon-separated CSV file
        execution_report.txt

Each dataset gets a ``_SUCCESS`` marker once it is fully written, as does the completed run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from footfall.operators import activity
from footfall.schema import AGGREGATE_SCHEMAS
from footfall.sinks import reports
from footfall.sinks.event_table import EventTable
from footfall.sinks.files import Location
from footfall.sources.csv_exports import RAW_LINE

QUARANTINE_DIR = "corrupt_records"
CLEANED_TABLE = "cleaned_data/clickstream_cleaned"
TEXT_REPORT = "execution_report.txt"


@dataclass(frozen=True)
class AggregateSpec:
    """Definition of an aggregate: its compute function, event count column and sort order."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    events_column: str
    order: tuple[str, ...]
    descending: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"aggregated/{self.name}"

    @property
    def report(self) -> str:
        return f"reports/{self.name}_report"


HOURLY = AggregateSpec(
    "activity_by_region_hour",
    activity.activity_by_region_hour,
    events_column="total_events",
    order=("region", "event_date", "event_hour"),
)
DEVICES = AggregateSpec(
    "device_statistics",
    activity.device_statistics,
    events_column="session_count",
    order=("device", "session_count", "session_category"),
    descending=("session_count",),
)
TOP_USERS = AggregateSpec(
    "top_users", activity.top_users, events_column="total_sessions", order=("rank",)
)
DAILY = AggregateSpec(
    "daily_activity",
    activity.daily_activity,
    events_column="daily_events",
    order=("event_date",),
)
AGGREGATES = (HOURLY, DEVICES, TOP_USERS, DAILY)


class RunFolder:
    """Reads and writes the datasets of one run. Writes overwrite existing data."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark
        self.cleaned = EventTable(folder / CLEANED_TABLE)

    @classmethod
    def around(cls, table: EventTable) -> "RunFolder | None":
        """Return the run that owns this cleaned table if it has published aggregates, else None."""
        parent, separator, suffix = table.folder.absolute().rpartition(
            f"/{CLEANED_TABLE}"
        )
        run = cls(Location(table.spark, parent))
        published = (
            separator
            and not suffix
            and any((run.folder / a.table).exists() for a in AGGREGATES)
        )
        return run if published else None

    def has(self, dataset: str) -> bool:
        """Return whether the dataset at this path, relative to the run folder, is committed."""
        return (self.folder / dataset).is_committed()

    def datasets(self) -> list[Location]:
        """Return the folders of all committed datasets."""
        tables = [a.table for a in AGGREGATES]
        csv_reports = [a.report for a in AGGREGATES]
        expected = [QUARANTINE_DIR, CLEANED_TABLE, *tables, *csv_reports]
        return [self.folder / dataset for dataset in expected if self.has(dataset)]

    def write_quarantine(self, malformed: DataFrame) -> None:
        """Write malformed lines as plain text; a CSV writer would quote and escape them."""
        malformed.write.mode("overwrite").text((self.folder / QUARANTINE_DIR).path)

    def read_quarantine(self) -> DataFrame:
        """Read the malformed lines into a ``raw_line`` column."""
        return self.spark.read.text((self.folder / QUARANTINE_DIR).path).toDF(RAW_LINE)

    def write_aggregate(self, aggregate: AggregateSpec, df: DataFrame) -> DataFrame:
        """Write ``df`` and its CSV report, and return the data read back from storage."""
        df.write.mode("overwrite").parquet((self.folder / aggregate.table).path)
        stored_df = self.read_aggregate(aggregate)
        self.write_report(aggregate, stored_df)
        return stored_df

    def read_aggregate(self, aggregate: AggregateSpec) -> DataFrame:
        """Read a stored aggregate."""
        reader = self.spark.read.schema(AGGREGATE_SCHEMAS[aggregate.name])
        return reader.parquet((self.folder / aggregate.table).path)

    def write_report(self, aggregate: AggregateSpec, stored_df: DataFrame) -> None:
        """Write an aggregate's CSV report from its stored rows."""
        order = [
            desc(c) if c in aggregate.descending else asc(c) for c in aggregate.order
        ]
        reports.write_report(stored_df, order, self.folder / aggregate.report)
