"""Streaming jobs under many batches, crashes and late events."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.times import DAY
from footfall.operators.activity import daily_volume
from footfall.plans.maintenance import compact
from footfall.queries import streams
from footfall.schema import FEED_SCHEMA
from footfall.sinks.event_table import EventTable
from footfall.sinks.files import Location
from footfall.sources.csv_exports import HEADER
from footfall.sources.replay import replay_feed
from footfall.sources.tables import read_feed, read_history
from footfall.streaming import activity, ingest, journeys, monitors
from footfall.streaming.job import STREAM_DEFAULTS
from footfall.streaming.stores import AppendLog, Snapshots
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_delivery,
    make_df,
    collect_sorted_rows,
    settings,
)

JOBS = {
    ingest.CleanEvents: streams.STREAM_CLEAN_EVENTS_SQL,
    activity.DailyActivity: streams.STREAM_DAILY_ACTIVITY_SQL,
    activity.HourlyActivity: streams.STREAM_ACTIVITY_BY_REGION_HOUR_SQL,
    activity.TopUsers: streams.STREAM_TOP_USERS_SQL,
    monitors.QualityMonitor: streams.STREAM_QUALITY_MONITOR_SQL,
    monitors.NewUsers: streams.STREAM_NEW_USERS_SQL,
    journeys.Visits: streams.STREAM_VISITS_SQL,
    journeys.CartOutcomes: streams.STREAM_CART_OUTCOMES_SQL,
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_to_inbox(job, *deliveries):
    make_df(job.spark, deliveries, FEED_SCHEMA).coalesce(1).write.parquet(
        job.inbox.path, "append"
    )


def after(job, *deliveries):
    """The job's result once it has processed these deliveries."""
    write_to_inbox(job, *deliveries)
    job.catch_up()
    return job.result()


def crash_after_writing(monkeypatch, fatal_batch):
    """Make every store fail once in this batch: after its write, before Spark records the batch."""
    crashed = set()

    def failing(write):
        def wrapper(store, rows, batch_id):
            write(store, rows, batch_id)
            if batch_id == fatal_batch and store.folder.path not in crashed:
                crashed.add(store.folder.path)
                raise OSError("lost the cluster")

        return wrapper

    monkeypatch.setattr(AppendLog, "append", failing(AppendLog.append))
    monkeypatch.setattr(EventTable, "append_once", failing(EventTable.append_once))
    monkeypatch.setattr(Snapshots, "write", failing(Snapshots.write))
    return crashed


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_results_survive_many_batches_and_crashes(
    spark, data_dirs, folder, monkeypatch, kind
):
    data = data_dirs["odd"]
    crashed = crash_after_writing(monkeypatch, fatal_batch=1)
    history = [read_history(spark, data)] if kind is monitors.NewUsers else []

    def restart():
        job = kind(folder / "inbox", folder / "job", *history)
        try:
            job.catch_up()
        except StreamingQueryException as error:
            assert "lost the cluster" in str(error)
            return restart()
        return job

    jobs = [restart() for _ in replay_feed(read_feed(spark, data), folder / "inbox", 5)]
    assert crashed
    assert_matches_sql(jobs[-1].result(), data, JOBS[kind])


def test_only_the_first_delivery_counts_even_if_it_is_invalid(folder):
    job = ingest.CleanEvents(folder / "inbox", folder / "job")
    first = [
        make_delivery(5, 1, 0, price=9.0),
        make_delivery(2, 2, 0),
        make_delivery(3, 2, 1, price=-1.0),
    ]
    assert collect_sorted_rows(after(job, *first), "arrival_id", "price") == [(5, 9.0)]
    late = [
        make_delivery(1, 90 * DAY, 0),
        make_delivery(6, 90 * DAY, 1),
        make_delivery(7, 90 * DAY, 2),
    ]
    assert collect_sorted_rows(after(job, *late), "arrival_id", "price") == [
        (5, 9.0),
        (7, 1.0),
    ]
    assert job.events.dates() == [date(2026, 3, 2)]


def test_the_state_holds_no_payload(spark, folder):
    job = ingest.CleanEvents(folder / "inbox", folder / "job")
    assert (
        after(job, make_delivery(1, 0, 0, product_id="a long product id")).count() == 1
    )
    (state,) = (
        spark.read.format("statestore").load(job.checkpoint("clean").path).collect()
    )
    assert "u1" in str(state) and "product id" not in str(state)


def test_a_feed_file_is_loaded_whatever_its_age(folder):
    job = ingest.CleanEvents(folder / "inbox", folder / "job")
    after(job, make_delivery(1, 0, 0))
    seen = set(Path(job.inbox.path).glob("*.parquet"))
    write_to_inbox(job, make_delivery(2, 1, 1))
    (late,) = set(Path(job.inbox.path).glob("*.parquet")) - seen
    os.utime(late, (0, late.stat().st_mtime - 30 * DAY))
    job.catch_up()
    assert collect_sorted_rows(job.result(), "arrival_id") == [(1,), (2,)]


def test_a_limit_splits_a_backlog_into_batches(folder):
    job = ingest.CleanEvents(folder / "inbox", folder / "job")
    job.bytes_per_batch = 1
    for number in range(3):
        write_to_inbox(job, make_delivery(number, number, number // 2))
    job.catch_up()
    assert (
        job.last_batch("clean"),
        collect_sorted_rows(job.result(), "arrival_id"),
    ) == (2, [(0,), (2,)])


def test_the_streamed_table_can_be_compacted_and_queried_even_after_a_crash(
    folder, monkeypatch
):
    job = ingest.CleanEvents(folder / "inbox", folder / "job")
    move_to = Location.move_to

    def three_days(batch):
        return [
            make_delivery(100 * batch + n, batch, n % 3 * DAY + 100 * batch + n)
            for n in range(90)
        ]

    def die_at_the_second_date(file, target):
        if "2026-03-03" in target.path:
            raise OSError("lost the cluster")
        move_to(file, target)

    after(job, *three_days(0))
    assert sum(row.files for row in job.events.file_sizes().collect()) <= 4
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", die_at_the_second_date)
        after(job, *three_days(1))
    assert collect_sorted_rows(compact(job.events), "files_after") == [(1,)] * 3
    job.catch_up()
    assert after(job, *three_days(2), *three_days(0)).distinct().count() == 270
    assert (
        collect_sorted_rows(daily_volume(job.events.read()), "event_count")
        == [(90,)] * 3
    )


def test_the_monitor_counts_rows_that_come_far_out_of_order(folder):
    job = monitors.QualityMonitor(folder / "inbox", folder / "job")
    for number, received in enumerate([0, 9 * DAY, 10 * DAY]):
        after(job, make_delivery(number, received, 0))
    windows = after(job, make_delivery(3, 1, 0, price=-1.0))
    assert (timestamp_at(0), 2, 0.5) in collect_sorted_rows(
        windows, "window_start", "row_count", "faulty_share"
    )


def test_the_watermark_never_drops_a_timely_event(folder):
    job = activity.HourlyActivity(folder / "inbox", folder / "job")
    now = DAY + 3599
    after(job, make_delivery(1, now, now + DAY))
    after(job, make_delivery(2, now, now - DAY))
    after(job, make_delivery(3, now, now - DAY - 1))
    hours = after(
        job,
        make_delivery(4, now, now - DAY),
        make_delivery(5, now, now - DAY, session_id="s2"),
    )
    assert collect_sorted_rows(
        hours, "event_date", "event_hour", "total_events", "unique_users"
    ) == [
        (date(2026, 3, 2), 0, 2, 1),
        (date(2026, 3, 4), 0, 1, 1),
    ]
    assert collect_sorted_rows(job.set_aside.read(), "arrival_id") == [(3,)]


def test_a_late_event_joins_two_visits_and_old_visits_are_closed(folder):
    job = journeys.Visits(folder / "inbox", folder / "job")
    assert after(job, make_delivery(1, 0, 0), make_delivery(2, 3600, 3600)).count() == 2
    after(job, make_delivery(3, DAY + 1800, 2 * DAY + 1800, user_id="early"))
    joined = ("u1", timestamp_at(0), timestamp_at(3600), 3, 30)
    assert joined in collect_sorted_rows(after(job, make_delivery(4, DAY + 1800, 1800)))
    after(job, make_delivery(5, 9 * DAY, 9 * DAY))
    assert joined in collect_sorted_rows(
        after(job, make_delivery(6, 9 * DAY, 9 * DAY + 1))
    )
    assert (job.result().count(), job.closed.read().count()) == (3, 2)


def test_open_visits_can_be_read_by_an_application_that_runs_no_stream(folder):
    job = journeys.Visits(folder / "inbox", folder / "job")
    after(job, make_delivery(1, 0, 0), make_delivery(2, 9, 9))
    reader = f"""
from pyspark.sql import SparkSession
from footfall.sinks.files import Location
from footfall.streaming.journeys import Visits

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
folder = Location(spark, {folder.path!r})
print([visit.event_count for visit in Visits(folder / "inbox", folder / "job").result().collect()])
"""
    command = [sys.executable, "-c", reader]
    assert b"[2]" in subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=300
    )


def test_a_cart_meets_its_purchase_whichever_arrives_first(folder):
    job = journeys.CartOutcomes(folder / "inbox", folder / "job")
    cart = {"action": "add_to_cart"}
    buy = {"action": "purchase", "user_id": "u2"}
    outcomes = after(
        job, make_delivery(1, 5000, 0, **cart), make_delivery(2, 5000, 1801, **buy)
    )
    assert collect_sorted_rows(outcomes, "arrival_id", "purchased_at") == [(1, None)]
    outcomes = after(
        job, make_delivery(3, 6000, 1800, **cart), make_delivery(4, 6000, 1800, **buy)
    )
    assert collect_sorted_rows(outcomes, "arrival_id", "purchased_at") == [
        (1, timestamp_at(1800)),
        (3, timestamp_at(1801)),
    ]
    outcomes = after(
        job, make_delivery(5, 7000, 1, **buy), make_delivery(6, 7000, 0, **buy)
    )
    assert collect_sorted_rows(outcomes, "arrival_id", "purchased_at") == [
        (1, timestamp_at(1)),
        (3, timestamp_at(1801)),
    ]


def test_each_export_is_loaded_once_whatever_its_age(folder, tmp_path):
    job = ingest.CsvIngest((folder / "inbox").create(), folder / "job")
    job.bytes_per_batch = 1
    for age_in_days, name in enumerate(["a.csv", "b +ü.csv"]):
        export = tmp_path / "inbox" / name
        # The last line is deliberately broken for the test.
        export.write_text(f"{HEADER}\nu,s,view,x,r,d,-4,p,1\n broken \n")
        os.utime(export, (0, export.stat().st_mtime - 30 * DAY * age_in_days))
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [
        ("a.csv", 1, 1, -4),
        ("b +ü.csv", 1, 1, -4),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("a.csv", " broken "),
        ("b +ü.csv", " broken "),
    ]


def test_an_export_is_whole_after_a_crash_between_its_two_outputs(folder, monkeypatch):
    job = ingest.CsvIngest(folder / "inbox", folder / "job")
    move_to = Location.move_to
    # The last line is deliberately broken for the test.
    (job.inbox / "a.csv").write_text(f"{HEADER}\nu,s,view,x,r,d,4,p,1\nbroken\n")

    def die_at_the_quarantine(files, target):
        if target.path.startswith(job.quarantine.folder.path):
            raise OSError("lost the cluster")
        move_to(files, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", die_at_the_quarantine)
        job.catch_up()
    assert collect_sorted_rows(job.result()) == [("a.csv", 1, 0, 4)]
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [("a.csv", 1, 1, 4)]


def test_a_running_job_follows_its_inbox_and_leaves_the_session_alone(spark, folder):
    job = activity.DailyActivity(folder / "inbox", folder / "job")
    queries = job.start("200 milliseconds")
    try:
        for count in (1, 2):
            write_to_inbox(job, make_delivery(count, count, count))
            for query in queries:
                query.processAllAvailable()
            assert collect_sorted_rows(job.result()) == [
                (date(2026, 3, 2), count, 1, float(count))
            ]
    finally:
        for query in queries:
            query.stop()
    assert not any(spark.conf.get(name, None) for name in STREAM_DEFAULTS)
