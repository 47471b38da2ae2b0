"""Read-only verification that a run's outputs exist and are readable."""

import logging
from collections.abc import Callable

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from footfall.plans.run_folder import AGGREGATES, CLEANED_TABLE, TEXT_REPORT
from footfall.session import run_concurrently
from footfall.sinks.event_table import EventTable
from footfall.sinks.files import Location
from footfall.sinks.reports import read_report
from footfall.sinks.scratch import write_measured

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = "artefact string, found boolean, row_count long, column_count int"


def verify_run(spark: SparkSession, run_path: str) -> DataFrame:
    """Return one row per expected ``artefact`` with a ``found`` flag and row and column counts.

    Missing, incomplete or unreadable outputs are reported as not found, with null counts, and do
    not stop the remaining checks. Also prints three sample rows from the cleaned table.
    """
    readers: dict[str, Callable[[Location], DataFrame | None]] = {
        CLEANED_TABLE: _read_cleaned,
        **{aggregate.table: _read_table for aggregate in AGGREGATES},
        **{aggregate.report: _read_csv for aggregate in AGGREGATES},
        TEXT_REPORT: _read_text,
    }

    def check_artefact(artefact: str) -> dict:
        finding = {
            "artefact": artefact,
            "found": True,
            "row_count": None,
            "column_count": None,
        }
        try:
            df = readers[artefact](Location(spark, run_path) / artefact)
            if df is not None:
                finding.update(
                    row_count=_count_with_full_scan(df), column_count=len(df.columns)
                )
        except (OSError, UnicodeError, PySparkException, Py4JJavaError) as error:
            log.warning("Cannot read %s: %s", artefact, str(error).partition("\n")[0])
            finding.update(found=False)
        return finding

    findings = pa.Table.from_pylist(run_concurrently(spark, check_artefact, readers))
    return spark.createDataFrame(findings, FINDINGS_SCHEMA)


def _count_with_full_scan(df: DataFrame) -> int:
    """Count rows by decoding every value; ``count`` would rely on Parquet footer metadata."""

    def write_noop(observed_df: DataFrame) -> None:
        observed_df.write.format("noop").mode("overwrite").save()

    return write_measured(df, write_noop, rows=count("*"))["rows"]


def _read_cleaned(folder: Location) -> DataFrame:
    events = EventTable(folder).read()
    events.select("user_id", "action", "event_date").show(3, truncate=False)
    return events


def _read_table(folder: Location) -> DataFrame:
    _require_complete(folder.is_committed())
    return folder.spark.read.parquet(folder.path)


def _read_csv(folder: Location) -> DataFrame:
    _require_complete(folder.is_committed())
    return read_report(folder)


def _read_text(file: Location) -> None:
    _require_complete(file.exists() and bool(file.read_text()))


def _require_complete(is_complete: bool) -> None:
    if not is_complete:
        raise FileNotFoundError("it is missing or unfinished")
