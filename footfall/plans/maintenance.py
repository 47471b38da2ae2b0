"""Incremental maintenance of stored tables.

Each job reads and rewrites only the date partitions it needs, is idempotent, and can be rerun
after an interruption.
"""

import math
from collections.abc import Callable, Collection, Iterable
from datetime import date, timedelta
from functools import partial
from itertools import accumulate, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from footfall.functions.times import date_literal, event_date_in, raw_timestamp_in_dates
from footfall.operators import cleaning
from footfall.operators.cleaning import TIMED_KEY
from footfall.operators.sieves import MAY_MATCH, build_bloom_filter, probe_bloom_filter
from footfall.operators.spreading import join_lookup
from footfall.plans.execution_report import write_with_report
from footfall.plans.run_folder import AGGREGATES, DAILY, AggregateSpec, RunFolder
from footfall.schema import USER_FILLED
from footfall.sinks.event_table import EventTable, by_date, by_date_if_scattered
from footfall.sinks.scratch import release, stage, stage_with_metrics

TARGET_FILE_BYTES = 256 * 2**20


class UsersRemain(RuntimeError):
    """Users were deleted from a table but may remain in orphaned files from interrupted jobs."""


def get_affected_dates(feed: DataFrame) -> list[date]:
    """Return the distinct event dates in ``feed``, including those of invalid records."""
    dates = (
        cleaning.parse_times(feed)
        .select(col("event_timestamp").cast("date"))
        .distinct()
    )
    return sorted(row[0] for row in dates.collect())


def merge_feed(table: EventTable, feed: DataFrame) -> list[date]:
    """Merge ``feed`` into ``table`` and return the dates it covers.

    The latest record for each key is upserted or, if invalid, deletes the stored event. Unchanged
    partitions are not rewritten, so an append-only feed can be merged frequently.
    """
    table.recover()
    latest, metrics = stage_with_metrics(
        cleaning.parse_times(feed)
        .groupBy(*TIMED_KEY)
        .agg(cleaning.last_delivered_payload().alias("payload"))
        .select(*TIMED_KEY, "payload.*"),
        days=collect_set(col("event_timestamp").cast("date").cast("string")),
    )
    dates = sorted(map(date.fromisoformat, metrics["days"]))
    existing = table.read_marked(dates)
    merge_keys = [*TIMED_KEY, USER_FILLED]
    incoming = cleaning.fill_defaults(latest.withColumn(USER_FILLED, isnull("user_id")))
    # Most feed records belong to new partitions, where there is nothing to replace.
    existing_dates = set(dates) & set(table.dates())
    incoming = cleaning.enrich(incoming).filter(event_date_in(existing_dates))
    # Shuffle only the stored events that may match the feed; the rest stay partitioned by date.
    key_hash = xxhash64(*merge_keys)
    bloom_filter = build_bloom_filter(incoming, key_hash)
    probed = probe_bloom_filter(existing, bloom_filter, key_hash)
    candidates, unaffected = (
        probed.filter(col(MAY_MATCH) == m).drop(MAY_MATCH) for m in (True, False)
    )
    join_condition = [
        candidates[name].eqNullSafe(incoming[name]) for name in merge_keys
    ]
    upserts = cleaning.validate_and_enrich(latest, mark_filled=True)
    changed_dates = set(dates) - existing_dates
    if existing_dates:
        matched = candidates.join(incoming, join_condition, "semi")
        changed_dates |= _find_changed_dates(
            matched, upserts.filter(event_date_in(existing_dates))
        )
    unmatched = candidates.join(incoming, join_condition, "anti")
    repartitioned = by_date(unmatched.unionByName(upserts, allowMissingColumns=True))
    merged = unaffected.unionByName(repartitioned, allowMissingColumns=True)
    table.replace_dates(merged, changed_dates, by_date_if_scattered)
    release(latest, bloom_filter)
    return dates


def backfill(
    table: EventTable,
    history: DataFrame,
    feed: DataFrame,
    start_date: date,
    end_date: date,
) -> list[date]:
    """Rebuild an inclusive date range from the raw history and feed, and return its dates."""
    if start_date > end_date:
        raise ValueError(f"the range ends ({end_date}) before it begins ({start_date})")
    table.recover()
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    table.replace_dates(build_events_for_dates(dates, history, feed), dates)
    return dates


def build_events_for_dates(
    dates: Collection[date], history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Build cleaned events for ``dates`` with the ``USER_FILLED`` flag, using predicate pushdown."""
    date_filter = raw_timestamp_in_dates(dates)
    return cleaning.clean_with_feed(
        history.filter(date_filter), feed.filter(date_filter), mark_filled=True
    )


def remove_users(
    table: EventTable, users: DataFrame, normalise_id: Callable[[str], Column] = col
) -> list[date]:
    """Delete all events for the ``user_id`` values in ``users`` and return the affected dates.

    Used for both erasure requests and bot removal. Anonymous events are kept, even if
    ``unknown_user`` is listed. If orphaned files from an interrupted job may contain any of the
    users, :class:`UsersRemain` is raised at the end, listing the folders to delete.

    ``normalise_id`` is applied to the ID column on both sides before matching.
    """
    table.recover()
    join_key = normalise_id("user_id").alias("matched_id")
    # Stage the user list because it may be derived from the table that is about to be rewritten.
    target_users = stage(
        users.select(join_key, lit(False).alias(USER_FILLED)).distinct()
    )

    def join_users(events: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            events.select("*", join_key), target_users, target_users.columns, how
        ).drop("matched_id")

    affected = join_users(table.read_marked(), "semi")
    dates = sorted(
        row.event_date for row in affected.select("event_date").distinct().collect()
    )
    table.replace_dates(
        join_users(table.read_marked(dates), "anti"), dates, by_date_if_scattered
    )
    orphaned = table.leftovers()
    to_delete = [
        folder
        for folder, files in orphaned.items()
        if _may_contain_users(files, join_key, target_users)
    ]
    release(target_users)
    if to_delete:
        raise UsersRemain(f"to finish the removal, delete {', '.join(to_delete)}")
    return dates


def refresh_aggregate(
    run: RunFolder,
    events: DataFrame,
    dates: Collection[date],
    aggregate: AggregateSpec = DAILY,
) -> DataFrame:
    """Refresh a stored aggregate and its report after ``events`` changed on ``dates``.

    Only those dates are recomputed, unless the aggregate isn't grouped by date or its last write
    was interrupted.
    """
    df = aggregate.compute(events)
    if "event_date" in df.columns and run.has(aggregate.table):
        is_affected = event_date_in(dates)
        # Stage the result because it reads from the table that is about to be overwritten.
        df = stage(
            run.read_aggregate(aggregate)
            .filter(~is_affected)
            .union(df.filter(is_affected))
        )
    return run.write_aggregate(aggregate, df)


def refresh_run(run: RunFolder, dates: Collection[date]) -> DataFrame:
    """Refresh all aggregates and reports of a run whose cleaned table changed on ``dates``.

    Returns the statistics from the new execution report.
    """
    events = run.cleaned.read()
    return write_with_report(
        run, AGGREGATES, partial(refresh_aggregate, run, events, dates)
    )


def compact(table: EventTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact date partitions that have more files than their size requires. Rows are unchanged.

    Returns ``files_before`` and ``files_after`` for each ``event_date``.
    """
    table.recover()
    sizes_before = table.file_sizes().toArrow()
    file_counts = {
        size["event_date"]: num_files
        for size in sizes_before.to_pylist()
        if (num_files := math.ceil(size["bytes"] / target_bytes)) < size["files"]
    }
    table.replace_dates(
        table.read(file_counts),
        file_counts,
        lambda df: _repartition_by_file_counts(df, file_counts),
    )
    files_after = table.file_sizes().select(
        "event_date", col("files").alias("files_after")
    )
    return (
        table.spark.createDataFrame(sizes_before)
        .select("event_date", col("files").alias("files_before"))
        .join(files_after, "event_date")
    )


def _find_changed_dates(old: DataFrame, new: DataFrame) -> set[date]:
    """Return the dates on which ``old`` and ``new`` differ, comparing the columns of ``new``."""
    signed = old.select(*new.columns, lit(-1).alias("sign")).union(
        new.select("*", lit(1))
    )
    diff = (
        signed.groupBy(*new.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    return {row.event_date for row in diff.select("event_date").distinct().collect()}


def _may_contain_users(files: list[str], join_key: Column, users: DataFrame) -> bool:
    stored_ids = (
        users.sparkSession.read.schema("user_id string")
        .parquet(*files)
        .select(join_key)
    )
    try:
        return not join_lookup(stored_ids, users, stored_ids.columns, "semi").isEmpty()
    except (PySparkException, Py4JJavaError):
        # A truncated file is unreadable but still contains the rows written so far.
        return True


def _repartition_by_file_counts(
    events: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Distribute each date's rows evenly over one partition per file in ``file_counts``."""

    def lookup_by_date(values: Iterable[int]) -> Column:
        entries = chain.from_iterable(
            zip(map(date_literal, file_counts), map(lit, values))
        )
        return create_map(*entries)[col("event_date")]

    partition_offset = lookup_by_date(accumulate(file_counts.values(), initial=0))
    partition_id = partition_offset + pmod(
        F.hash(*TIMED_KEY), lookup_by_date(file_counts.values())
    )
    return events.repartitionById(sum(file_counts.values()), partition_id)
