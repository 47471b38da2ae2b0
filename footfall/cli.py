"""The command line: ``python -m footfall <command>``, or the same through ``spark-submit``.

The exit status is 0 on success and 1 on failure.
"""

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import activity, audits, profiling
from footfall.plans import batch_run, erasure, maintenance, retention, verification
from footfall.plans.run_folder import DAILY, HOURLY, TEXT_REPORT, RunFolder
from footfall.queries.catalog import get_all_queries, describe_queries
from footfall.session import get_session
from footfall.sinks.event_table import EventTable
from footfall.sinks.files import Location
from footfall.sources import csv_exports, generator, tables
from footfall.streaming import activity as live_activity
from footfall.streaming import ingest, journeys, monitors

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "csv-ingest": ingest.CsvIngest,
    "clean-events": ingest.CleanEvents,
    "daily-activity": live_activity.DailyActivity,
    "hourly-activity": live_activity.HourlyActivity,
    "top-users": live_activity.TopUsers,
    "quality": monitors.QualityMonitor,
    "new-users": monitors.NewUsers,
    "visits": journeys.Visits,
    "cart-outcomes": journeys.CartOutcomes,
}


class CommandFailed(Exception):
    """A failure whose message says it all, without a traceback."""


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write made-up CSV exports with a tenth more faulty rows, and profile them."""
    until = args.until or datetime.now(timezone.utc).replace(tzinfo=None)
    raw = generator.generate_events(spark, args.rows, until, seed=args.seed).drop(
        "fault"
    )
    csv_exports.write_export(raw, args.output)
    _show("Profile", profiling.profile_raw_events(raw))
    _show("Columns", profiling.column_summary(raw))
    _show("Sample", raw.limit(3))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process CSV exports into a new run folder."""
    _show_run(batch_run.run_batch(spark, args.input, args.output_root))


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish a run that stopped midway."""
    _show_run(batch_run.resume_run(spark, args.run))


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that every output of a run is there and readable."""
    findings = verification.verify_run(spark, args.run)
    _show("Outputs", findings)
    if missing := [row.artefact for row in findings.collect() if not row.found]:
        raise CommandFailed(f"not found: {', '.join(missing)}")
    print((Location(spark, args.run) / TEXT_REPORT).read_text())


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed into a run's cleaned table and refresh its aggregates and reports."""
    folder = RunFolder(Location(spark, args.run))
    dates = maintenance.merge_feed(folder.cleaned, tables.read_feed(spark, args.data))
    _show("After the merge", maintenance.refresh_run(folder, dates))


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove users from a run's cleaned table and refresh its aggregates and reports."""
    with _open_table_for_deletion(RunFolder(Location(spark, args.run))) as table:
        maintenance.remove_users(table, spark.read.text(args.users).toDF("user_id"))


def forget(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve visitors' requests for erasure on a run, and store a receipt for each request."""
    if Location(spark, args.receipts).exists():
        raise CommandFailed(f"{args.receipts} exists already")
    with _open_table_for_deletion(RunFolder(Location(spark, args.run))) as table:
        receipts = erasure.process_erasure_requests(
            table, tables.read_erasure_requests(spark, args.data)
        )
    receipts.write.parquet(args.receipts)
    _show("Requests", receipts.groupBy("outcome").count().orderBy("outcome"))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of dates of a cleaned table from history and feed, and refresh its run."""
    table = EventTable(Location(spark, args.table))
    history = tables.read_history(spark, args.data)
    feed = tables.read_feed(spark, args.data)
    dates = maintenance.backfill(table, history, feed, args.first, args.last)
    if folder := RunFolder.around(table):
        maintenance.refresh_run(folder, dates)
    _show("Rebuilt", activity.daily_volume(table.read(dates)).orderBy("event_date"))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files of a cleaned table into few."""
    files = maintenance.compact(EventTable(Location(spark, args.table)))
    _show("Files", files.orderBy("event_date"))


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a cleaned table's old dates to its summary, and name the folders that can then go."""
    table = EventTable(Location(spark, args.table))
    retention.summarise_expired_dates(table, Location(spark, args.summary), args.first)
    if folders := table.folders_before(args.first):
        raise CommandFailed(f"to finish the expiry, delete {', '.join(folders)}")


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the differences between the cleaned tables of two runs."""
    old, new = (
        RunFolder(Location(spark, path)).cleaned.read() for path in (args.old, args.new)
    )
    _show("Differences", audits.compare_tables(old, new).orderBy("event_date"))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    inputs = [Location(spark, args.inbox), Location(spark, args.folder)]
    if STREAM_JOBS[args.job] is monitors.NewUsers:
        if not args.data:
            raise CommandFailed("new-users needs --data, the folder with the history")
        inputs.append(tables.read_history(spark, args.data))
    job = STREAM_JOBS[args.job](*inputs)
    job.bytes_per_batch = args.bytes_per_batch
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        _show("Stored so far", job.result())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries and show or store its result."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args.name, result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Click event jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--app-name", default="footfall")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, **positional: str) -> argparse.ArgumentParser:
        summary = handler.__doc__
        sub = commands.add_parser(handler.__name__, help=summary, description=summary)
        sub.set_defaults(handler=handler)
        for name, meaning in positional.items():
            sub.add_argument(name, help=meaning)
        return sub

    data = "folder with the input tables"
    run_folder = "run folder"
    sub = command(generate, output="new folder for the exports")
    sub.add_argument("--rows", type=int, default=50_000, help="number of sound rows")
    sub.add_argument("--seed", type=int, default=42)
    sub.add_argument(
        "--until", type=datetime.fromisoformat, help="latest time; by default now"
    )
    command(
        run,
        input="CSV file, pattern or folder",
        output_root="folder that holds the runs",
    )
    command(resume, run=run_folder)
    command(verify, run=run_folder)
    command(merge, run=run_folder, data=data)
    command(erase, run=run_folder, users="text file with one user id per line")
    command(
        forget,
        run=run_folder,
        data=data,
        receipts="new folder for the receipts, as Parquet",
    )
    sub = command(backfill, table="cleaned table", data=data)
    sub.add_argument("first", type=date.fromisoformat, help="first date, as yyyy-mm-dd")
    sub.add_argument("last", type=date.fromisoformat, help="last date, as yyyy-mm-dd")
    command(compact, table="cleaned table")
    sub = command(
        expire, table="cleaned table", summary="folder for the expired dates' figures"
    )
    sub.add_argument(
        "first", type=date.fromisoformat, help="first date to keep, as yyyy-mm-dd"
    )
    command(compare, old=run_folder, new=run_folder)
    sub = command(stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("inbox", help="folder to watch")
    sub.add_argument("folder", help="folder for the job's results and checkpoints")
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument(
        "--bytes-per-batch", type=int, help="work off a backlog in parts of this size"
    )
    sub.add_argument("--data", help=data)
    sub = command(query)
    sub.epilog, sub.formatter_class = (
        describe_queries(),
        argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of the names below"
    )
    sub.add_argument(
        "data", help=f"{data}, or a run folder if cleaned events are all it needs"
    )
    sub.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    borrowed = SparkSession.getActiveSession()
    spark = borrowed or get_session(args.app_name, args.master)
    try:
        args.handler(spark, args)
    except Exception as error:
        log.error("%s", error, exc_info=not isinstance(error, CommandFailed))
        return 1
    finally:
        if not borrowed:
            spark.stop()
    return 0


@contextmanager
def _open_table_for_deletion(folder: RunFolder) -> Iterator[EventTable]:
    """A run's cleaned table. The run is refreshed afterwards, even if leftover files fail it."""
    remains = None
    try:
        yield folder.cleaned
    except maintenance.UsersRemain as error:
        remains = error
    # All dates are refreshed, because a second attempt no longer finds those of the first.
    _show("After the removal", maintenance.refresh_run(folder, folder.cleaned.dates()))
    if remains:
        raise CommandFailed(remains)


def _show_run(folder: RunFolder) -> None:
    _show("Cleaned events", activity.sample(folder.cleaned.read()))
    _show("Busiest regions", activity.top_regions(folder.read_aggregate(HOURLY)))
    _show("Latest days", activity.latest_days(folder.read_aggregate(DAILY)))
    print(folder.folder)


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(50, truncate=False)
