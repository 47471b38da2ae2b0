"""Tests for applying erasure requests to a stored table. All requests are synthetic."""

import pytest

from footfall.functions.times import DAY
from footfall.plans import erasure, maintenance
from footfall.schema import REQUESTS_SCHEMA
from footfall.sinks.event_table import EventTable, date_partition_name
from tests.support import (
    timestamp_at,
    cleaned,
    make_erasure_request,
    event,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    settings,
)

RETAINED_EVENTS = [
    event(0),
    event(1, user_id=None),
    event(DAY, user_id=" "),
    event(DAY, user_id="ab120"),
]
ERASED_EVENTS = [
    event(DAY, user_id="ab12"),
    event(DAY, user_id="ab12 "),
    event(2 * DAY, user_id="AB12"),
]


@pytest.fixture
def table(spark, folder):
    event_table = EventTable(folder / "events")
    event_table.write(cleaned(spark, RETAINED_EVENTS + ERASED_EVENTS))
    return event_table


def run_erasure_requests(table, *requests):
    requests_df = make_df(
        table.spark,
        [make_erasure_request(*request) for request in requests],
        REQUESTS_SCHEMA,
    )
    return collect_sorted_rows(erasure.process_erasure_requests(table, requests_df))


def test_erases_all_user_id_variants_and_returns_receipt_per_request(spark, table):
    first_partition = table.folder / date_partition_name(timestamp_at(0).date())
    mtimes_before = get_file_mtimes(first_partition)
    valid_requests = [
        (1, 9, "ab12"),
        (2, 5, " Ab12"),
        (3, 5, "AB12 "),
        (4, 0, "never seen"),
    ]
    invalid_requests = [(5, 0, None), (6, 0, ""), (7, 0, " "), (8, 0, "Unknown_User")]
    assert run_erasure_requests(table, *valid_requests, *invalid_requests) == [
        (1, "repeated", 2, 3, 0),
        (2, "erased", 2, 3, 0),
        (3, "repeated", 2, 3, 0),
        (4, "not_found", 4, 0, 0),
        *((request_id, "invalid", None, 0, 0) for request_id, _, _ in invalid_requests),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        cleaned(spark, RETAINED_EVENTS)
    )
    assert get_file_mtimes(first_partition) == mtimes_before


def test_repeated_request_modifies_no_files_with_auto_broadcast_disabled(spark, table):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_erasure_requests(table, (1, 0, "AB12")) == [(1, "erased", 1, 3, 0)]
        mtimes_after_erasure = get_file_mtimes(table.folder)
        assert run_erasure_requests(table, (1, 0, "AB12")) == [
            (1, "not_found", 1, 0, 0)
        ]
    assert get_file_mtimes(table.folder) == mtimes_after_erasure


def test_erasure_fails_while_orphaned_files_contain_user_id_variant(spark, table):
    cleaned(spark, ERASED_EVENTS[-1:]).write.parquet(
        (table.folder / "_load7-stopped").path
    )
    for _ in range(2):
        with pytest.raises(maintenance.UsersRemain, match="_load7-stopped"):
            run_erasure_requests(table, (1, 0, "ab12"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        cleaned(spark, RETAINED_EVENTS)
    )
