"""Tests for table merges, backfills, refreshes and compaction, including crash recovery."""

import re
import shutil
from datetime import date
from pathlib import Path

import pytest

from footfall.functions.times import DAY
from footfall.operators.cleaning import clean_with_feed
from footfall.plans import maintenance
from footfall.plans.batch_run import run_batch
from footfall.plans.run_folder import DAILY, RunFolder
from footfall.schema import FEED_SCHEMA
from footfall.sinks.event_table import EventTable
from footfall.sinks.reports import read_report
from footfall.sources.csv_exports import HEADER
from footfall.sources.tables import read_feed, read_history
from tests.support import (
    timestamp_at,
    cleaned,
    make_delivery,
    event,
    executed_plan,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    settings,
)

DATES = [date(2026, 3, day) for day in (2, 3, 4, 5)]
HISTORY = [
    event(0),
    event(DAY),
    event(DAY + 1, user_id=None, session_id=None),
    event(2 * DAY),
]

# Leaves the first date partition unchanged, updates the second, empties the third and adds a fourth.
FEED = [
    make_delivery(9, 5 * DAY, DAY + 1, user_id=None, session_id=None, price=2.0),
    make_delivery(1, 6 * DAY, DAY + 1, user_id=None, session_id=None, price=3.0),
    make_delivery(2, 6 * DAY, 2 * DAY, price=-1.0),
    make_delivery(3, 6 * DAY, 3 * DAY),
    make_delivery(4, 6 * DAY, 0, timestamp="soon"),
]
EXPECTED_MERGED_PRICES = [
    (DATES[0], 1.0),
    (DATES[1], 1.0),
    (DATES[1], 3.0),
    (DATES[3], 1.0),
]


@pytest.fixture
def table(spark, folder):
    event_table = EventTable(folder / "table")
    assert event_table.write(cleaned(spark, HISTORY)) == len(HISTORY)
    return event_table


@pytest.fixture
def feed(spark):
    return make_df(spark, FEED, FEED_SCHEMA)


def read_prices(table):
    return collect_sorted_rows(table.read(), "event_date", "price")


def get_partition_files(table, day):
    return get_file_mtimes(table.folder / f"event_date={day}")


def crash_during_partition_swap(monkeypatch, table, job):
    """Crash ``job`` after a partition's old files are deleted but before they are replaced."""

    def delete_partition_and_fail(*_):
        shutil.rmtree(Path(table.folder.path, f"event_date={DATES[1]}"))
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(EventTable, "_apply", delete_partition_and_fail)
        job()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_inserts_updates_and_deletes_idempotently(table, feed):
    mtimes_before = get_partition_files(table, DATES[0])
    for _ in range(2):
        assert maintenance.merge_feed(table, feed) == DATES[1:]
        assert read_prices(table) == EXPECTED_MERGED_PRICES
    assert get_partition_files(table, DATES[0]) == mtimes_before
    assert len(table.read().columns) == 15 and not table.folder.names("_rewrite")


def test_merge_does_not_rewrite_unchanged_partitions(spark, table, feed):
    # An exact duplicate of a stored event, and an invalid delivery of one that was never stored.
    noop_rows = [make_delivery(5, 6 * DAY, 0), make_delivery(6, 6 * DAY, 7, price=-1.0)]
    feed = feed.union(make_df(spark, noop_rows, FEED_SCHEMA))
    mtimes_before = get_partition_files(table, DATES[0])
    assert maintenance.merge_feed(table, feed) == DATES
    assert (read_prices(table), get_partition_files(table, DATES[0])) == (
        EXPECTED_MERGED_PRICES,
        mtimes_before,
    )
    mtimes_after_merge = get_file_mtimes(table.folder)
    assert maintenance.merge_feed(table, feed) == DATES
    assert get_file_mtimes(table.folder) == mtimes_after_merge


def test_merge_and_compaction_handle_extreme_dates(spark, table):
    # The second date does not exist in Java's legacy Julian/Gregorian calendar.
    days = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    rows = [
        make_delivery(n, 0, 0, timestamp=f"{day} 00:00:00")
        for n, day in enumerate(days)
    ]
    feed = make_df(spark, rows, FEED_SCHEMA)
    assert (
        maintenance.merge_feed(table, feed)
        == maintenance.get_affected_dates(feed)
        == days
    )
    table.append(cleaned(spark, rows))
    assert {(day, 2, 1) for day in days} <= set(
        collect_sorted_rows(maintenance.compact(table))
    )
    assert collect_sorted_rows(table.read(days), "event_date") == sorted(
        (day,) for day in days * 2
    )


def test_empty_feed_modifies_no_files(table, feed):
    mtimes_before = get_file_mtimes(table.folder)
    assert maintenance.merge_feed(table, feed.limit(0)) == []
    assert get_file_mtimes(table.folder) == mtimes_before


def test_merge_can_be_retried_after_crash(table, feed, monkeypatch):
    crash_during_partition_swap(
        monkeypatch, table, lambda: maintenance.merge_feed(table, feed)
    )
    maintenance.merge_feed(table, feed)
    assert read_prices(table) == EXPECTED_MERGED_PRICES


def test_backfill_overwrites_exactly_its_date_range(spark, table, feed):
    mtimes_before = get_partition_files(table, DATES[0])
    for _ in range(2):
        maintenance.backfill(table, make_df(spark, HISTORY), feed, DATES[1], DATES[2])
        assert read_prices(table) == EXPECTED_MERGED_PRICES[:3]
    assert get_partition_files(table, DATES[0]) == mtimes_before
    assert table.latest_date() == DATES[1]


def test_backfill_with_empty_input_clears_date_range(spark, table, feed):
    maintenance.backfill(table, make_df(spark, []), feed.limit(0), DATES[0], DATES[2])
    assert (read_prices(table), table.latest_date()) == ([], None)


def test_backfill_rejects_reversed_date_range(spark, table, feed):
    with pytest.raises(ValueError, match="before it begins"):
        maintenance.backfill(table, make_df(spark, HISTORY), feed, DATES[2], DATES[1])


def test_remove_users_rewrites_only_affected_partitions_after_crash(
    spark, table, monkeypatch
):
    table.append(cleaned(spark, [event(day * DAY, user_id="gone") for day in (1, 3)]))
    users = spark.createDataFrame(
        [("gone",), ("gone",), ("never seen",), (None,)], ["user_id"]
    )
    mtimes_before = get_partition_files(table, DATES[0])
    crash_during_partition_swap(
        monkeypatch, table, lambda: maintenance.remove_users(table, users)
    )
    assert maintenance.remove_users(table, users) == []
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        cleaned(spark, HISTORY)
    )
    assert get_partition_files(table, DATES[0]) == mtimes_before


def test_erasure_fails_while_crashed_merge_files_contain_user(
    spark, table, feed, monkeypatch
):
    crash_during_partition_swap(
        monkeypatch, table, lambda: maintenance.merge_feed(table, feed)
    )
    (journal,) = table.folder.names("_rewrite")
    users = spark.createDataFrame([("u1",)], ["user_id"])
    for _ in range(2):
        with pytest.raises(maintenance.UsersRemain, match=journal):
            maintenance.remove_users(table, users)
    shutil.rmtree(Path(table.folder.path, journal))
    assert maintenance.remove_users(table, users) == []
    files = map(str, Path(table.folder.path).rglob("*.parquet"))
    assert collect_sorted_rows(spark.read.parquet(*files), "user_id") == [
        ("unknown_user",)
    ]

    (table.folder / "_temporary/0/part-0.parquet").write_text(
        "deliberately cut short for the test"
    )
    with pytest.raises(maintenance.UsersRemain, match="_temporary"):
        maintenance.remove_users(table, users)


@pytest.mark.parametrize(
    "amended, other", [(None, "unknown_user"), ("unknown_user", None)]
)
def test_null_user_and_literal_unknown_user_remain_distinct_events(
    spark, folder, amended, other
):
    lines = [
        f"{user},s1,view,{timestamp_at(0)},north,mobile,10,p1,1.0"
        for user in ("", "unknown_user")
    ]
    (folder / "a.csv").write_text("\n".join([HEADER, *lines]))
    table = run_batch(spark, (folder / "a.csv").path, (folder / "runs").path).cleaned

    def merge_and_read_prices(user_id, price):
        feed = make_df(
            spark, [make_delivery(1, 0, 0, user_id=user_id, price=price)], FEED_SCHEMA
        )
        maintenance.merge_feed(table, feed)
        return [price for _, price in read_prices(table)]

    assert merge_and_read_prices(amended, 2.0) == [1.0, 2.0]
    assert merge_and_read_prices(amended, 3.0) == [1.0, 3.0]
    assert merge_and_read_prices(other, -1.0) == [3.0]
    assert merge_and_read_prices(other, 4.0) == [3.0, 4.0]
    assert len(spark.read.parquet(table.folder.path).columns) == 15
    maintenance.remove_users(
        table, spark.createDataFrame([("unknown_user",)], ["user_id"])
    )
    assert read_prices(table) == [(DATES[0], 4.0 if amended else 3.0)]


def test_refresh_pushes_date_filters_down_to_raw_scans(spark, data_dirs):
    raw_dfs = (read(spark, data_dirs["small"]) for read in (read_history, read_feed))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(
            maintenance.build_events_for_dates([DATES[0], DATES[1], DATES[3]], *raw_dfs)
        )
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    bounds = ["2026-03-02 00:00:00", "2026-03-03 23:59:59", "2026-03-05 00:00:00"]
    assert len(pushed_filters) == 2 and all(
        f"timestamp,{bound}" in s for s in pushed_filters for bound in bounds
    )


def test_refresh_recomputes_only_affected_dates(spark, folder, feed):
    run = RunFolder(folder)
    events = clean_with_feed(make_df(spark, HISTORY), feed)
    # The extra event shows whether the first date's row is preserved or recomputed.
    run.write_aggregate(DAILY, DAILY.compute(cleaned(spark, [*HISTORY, event(1)])))
    expected = [(DATES[0], 2, 1, 2.0), (DATES[1], 2, 2, 4.0), (DATES[3], 1, 1, 1.0)]
    for _ in range(2):
        refreshed = maintenance.refresh_aggregate(
            run, events, maintenance.get_affected_dates(feed)
        )
        assert collect_sorted_rows(refreshed) == expected
    assert (
        collect_sorted_rows(read_report(folder / DAILY.report, refreshed.schema))
        == expected
    )

    Path(folder.path, DAILY.table, "_SUCCESS").unlink()
    rebuilt = maintenance.refresh_aggregate(run, events, [])
    assert collect_sorted_rows(rebuilt) == [(DATES[0], 1, 1, 1.0), *expected[1:]]


def test_compaction_preserves_all_rows_after_crash(spark, table, monkeypatch):
    for _ in range(2):
        table.append(cleaned(spark, [event(DAY + 5)]))
    rows_before = collect_sorted_rows(table.read())
    mtimes_before = get_partition_files(table, DATES[0])
    crash_during_partition_swap(monkeypatch, table, lambda: maintenance.compact(table))
    assert collect_sorted_rows(maintenance.compact(table), "files_after") == [(1,)] * 3
    assert collect_sorted_rows(table.read()) == rows_before
    assert get_partition_files(table, DATES[0]) == mtimes_before


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    for batch in range(4):
        table.append(cleaned(spark, [event(100 * batch + n + 1) for n in range(50)]))
    rows_before = collect_sorted_rows(table.read())
    partition_bytes = dict(
        collect_sorted_rows(table.file_sizes(), "event_date", "bytes")
    )[DATES[0]]
    file_counts = maintenance.compact(table, target_bytes=partition_bytes // 2 + 1)
    assert collect_sorted_rows(file_counts) == [
        (DATES[0], 5, 2),
        (DATES[1], 1, 1),
        (DATES[2], 1, 1),
    ]
    assert collect_sorted_rows(table.read()) == rows_before


def test_read_by_date_prunes_other_partitions(table):
    events = table.read([DATES[1], DATES[3]])
    assert [Path(file).parent.name for file in events.inputFiles()] == [
        f"event_date={DATES[1]}"
    ]
    assert table.read([DATES[3]]).collect() == []
