"""Tests that expiry retains each date's metrics exactly once, even if interrupted at any step."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from footfall.cli import main
from footfall.functions.times import DAY
from footfall.plans import retention
from footfall.queries.maintenance import cleaned_table_retention
from footfall.sinks.event_table import EventTable, date_partition_name
from footfall.sinks.files import Location
from tests.support import (
    cleaned,
    event,
    get_file_mtimes,
    collect_sorted_rows,
    write_tables,
)

DATES = [date(2026, 3, day) for day in (2, 3, 4)]
EXPECTED_METRICS = [
    (DATES[0], "", 1, 1, 5, 1.0),
    (DATES[0], "west", 3, 2, 15, 4.5),
    (DATES[1], "west", 1, 1, 5, 1.0),
    (DATES[2], "west", 1, 1, 5, 1.0),
]


@pytest.fixture
def table(spark, folder):
    def make_event(offset_sec, **overrides):
        return event(offset_sec, **{"region": "west", "duration_sec": 5, **overrides})

    event_table = EventTable(folder / "table")
    event_table.write(
        cleaned(
            spark,
            [
                make_event(0),
                make_event(1, region=""),
                make_event(DAY),
                make_event(2 * DAY),
            ],
        )
    )
    event_table.append(
        cleaned(spark, [make_event(2, price=2.5), make_event(3, user_id=None)])
    )
    return event_table


@pytest.fixture
def summary(folder):
    return folder / "summary"


def assert_daily_metrics(table, summary, cutoff_date):
    expected = [
        (day, region, day < cutoff_date, *rest)
        for day, region, *rest in EXPECTED_METRICS
    ]
    assert collect_sorted_rows(retention.get_daily_metrics(table, summary)) == expected


def get_partition_path(table, day):
    return Path(table.folder.path, date_partition_name(day))


def test_daily_metrics_are_preserved_across_expiry_runs(spark, table, summary):
    for expired_date, cutoff_date in zip(DATES, DATES[1:]):
        mtimes_before = get_file_mtimes(table.folder)
        assert retention.summarise_expired_dates(table, summary, cutoff_date) == [
            expired_date
        ]
        assert get_file_mtimes(table.folder) == mtimes_before
        shutil.rmtree(get_partition_path(table, expired_date))
        assert_daily_metrics(table, summary, cutoff_date)
    mtimes_before = get_file_mtimes(summary)
    assert retention.summarise_expired_dates(table, summary, DATES[2]) == []
    assert get_file_mtimes(summary) == mtimes_before
    assert not {"user_id", "session_id"} & set(spark.read.parquet(summary.path).columns)


def test_interrupted_expiry_counts_each_date_once(table, summary, monkeypatch):
    def simulate_failure(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(Location, "move_to", simulate_failure)
        retention.summarise_expired_dates(table, summary, DATES[1])
    assert_daily_metrics(table, summary, DATES[0])

    retention.summarise_expired_dates(table, summary, DATES[1])
    next(get_partition_path(table, DATES[0]).glob("*.parquet")).unlink()
    assert retention.summarise_expired_dates(table, summary, DATES[1]) == DATES[:1]
    assert_daily_metrics(table, summary, DATES[1])


def test_expire_command_fails_until_expired_partitions_are_deleted(
    table, summary, caplog
):
    command = ["expire", table.folder.path, summary.path, str(DATES[1])]
    assert main(command) == 1
    assert str(get_partition_path(table, DATES[0])) in caplog.text
    shutil.rmtree(get_partition_path(table, DATES[0]))
    assert main(command) == 0


def test_retention_window_is_exactly_thirty_days(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path, [event(DAY - 1), event(DAY), event(30 * DAY)])
    result_df = cleaned_table_retention(spark, data_dir, (folder / "output").path)
    retained_dates = [DATES[1], date(2026, 4, 1)]
    expected = [
        (DATES[0], True),
        (retained_dates[0], False),
        (retained_dates[1], False),
    ]
    assert collect_sorted_rows(result_df, "event_date", "expired") == expected
    (table_name,) = (folder / "output").names("events")
    assert EventTable(folder / "output" / table_name).dates() == retained_dates
