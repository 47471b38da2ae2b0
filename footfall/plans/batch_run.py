"""Batch job that processes CSV exports into a complete run folder.

The input is parsed and cleaned once. Everything else is derived from the stored cleaned table,
so all outputs of a run are consistent. New and resumed runs share the same code path, which
writes any datasets that are not yet committed.
"""

import logging
import time
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from footfall.operators.cleaning import clean_events
from footfall.plans.execution_report import write_with_report
from footfall.plans.run_folder import (
    AGGREGATES,
    CLEANED_TABLE,
    QUARANTINE_DIR,
    TEXT_REPORT,
    AggregateSpec,
    RunFolder,
)
from footfall.sinks.event_table import as_given
from footfall.sinks.files import SUCCESS_MARKER, Location
from footfall.sources.csv_exports import extract_csv

log = logging.getLogger(__name__)

# Stores the input path so a run can be resumed from its folder alone.
INPUT_MARKER = "_INPUT"


def run_batch(spark: SparkSession, input_path: str, output_root: str) -> RunFolder:
    """Process the CSV exports at ``input_path`` into a new run folder under ``output_root``.

    Logs the elapsed time on success. Failures are logged and re-raised.
    """
    return resume_run(spark, begin_run(spark, input_path, output_root).folder.path)


def begin_run(spark: SparkSession, input_path: str, output_root: str) -> RunFolder:
    """Create a run folder named after the current UTC time, or the next unused second."""
    root = Location(spark, output_root)
    run_time = datetime.now(timezone.utc)
    while (folder := root / f"run_{run_time:%Y%m%d_%H%M%S}").exists():
        run_time += timedelta(seconds=1)
    (folder / INPUT_MARKER).write_text(
        Location(spark, input_path).absolute(), overwrite=False
    )
    return RunFolder(folder)


def resume_run(spark: SparkSession, run_path: str) -> RunFolder:
    """Resume the run at ``run_path``, keeping committed datasets and overwriting partial ones.

    A run that is already complete is left unchanged.
    """
    run = RunFolder(Location(spark, run_path))
    start_time = time.monotonic()
    try:
        ingest(run)
        publish(run)
    except Exception:
        log.error("Run %s failed; it can be resumed", run.folder)
        raise
    log.info("Run %s succeeded in %.1f s", run.folder, time.monotonic() - start_time)
    return run


def ingest(run: RunFolder) -> None:
    """Write the quarantine and the cleaned table from the run's exports, unless already committed."""
    if run.has(QUARANTINE_DIR) and run.has(CLEANED_TABLE):
        return
    parsed = extract_csv(run.spark, (run.folder / INPUT_MARKER).read_text())
    if not run.has(QUARANTINE_DIR):
        run.write_quarantine(parsed.malformed)
    if not run.has(CLEANED_TABLE):
        run.cleaned.write(
            clean_events(parsed.rows, mark_filled=True, by_time=True), as_given
        )
    parsed.release()


def publish(run: RunFolder) -> None:
    """Build missing aggregates and reports from the cleaned table and mark the run complete."""
    run.cleaned.recover()
    missing = [a for a in AGGREGATES if not (run.has(a.table) and run.has(a.report))]
    if (
        not missing
        and run.folder.is_committed()
        and (run.folder / TEXT_REPORT).exists()
    ):
        return
    events = run.cleaned.read()

    def write_missing_outputs(aggregate: AggregateSpec) -> None:
        if run.has(aggregate.table):
            run.write_report(aggregate, run.read_aggregate(aggregate))
        else:
            run.write_aggregate(aggregate, aggregate.compute(events))

    write_with_report(run, missing, write_missing_outputs)
    (run.folder / SUCCESS_MARKER).write_text("")


def run_summary(run: RunFolder) -> DataFrame:
    """Read back each dataset of a completed run and return its row count and event count."""
    summaries = [
        _summarise_dataset(QUARANTINE_DIR, run.read_quarantine(), lit(0)),
        _summarise_dataset("clickstream_cleaned", run.cleaned.read(), lit(1)),
        *(
            _summarise_dataset(a.name, run.read_aggregate(a), col(a.events_column))
            for a in AGGREGATES
        ),
    ]
    return reduce(DataFrame.union, summaries)


def _summarise_dataset(name: str, df: DataFrame, events_per_row: Column) -> DataFrame:
    return df.agg(
        lit(name).alias("dataset"),
        count("*").alias("row_count"),
        zeroifnull(F.sum(events_per_row)).alias("event_count"),
    )
