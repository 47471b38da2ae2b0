"""Tests for the change log, pseudonymised export and warehouse, using hand-computed cases."""

import hmac
import math
from datetime import date

import pytest

from footfall.functions.times import DAY, HOUR
from footfall.plans import handover
from footfall.plans.warehouse import Warehouse
from footfall.queries.handover import pseudonymised_export
from footfall.queries.sql import EVENTS
from footfall.schema import FEED_SCHEMA
from footfall.sinks.files import Location
from footfall.sinks.scratch import stage
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    cleaned,
    make_delivery,
    event,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    settings,
)


def test_change_log_compares_each_delivery_with_previous_version(spark, folder):
    history = make_df(
        spark, [event(0, price=2.0), event(0, device=None), event(1, price=-1.0)]
    )
    feed = [
        make_delivery(9, 10, 0, device="unknown"),
        make_delivery(1, 20, 0, price=math.nan),
        make_delivery(2, 20, 0, price=math.nan),
        make_delivery(3, 30, 0, duration_sec=0),
        make_delivery(4, 40, 0, price=None),
        make_delivery(5, 50, 0, price=5.0),
        make_delivery(6, 5, 1),
        make_delivery(7, 5, 0, timestamp="soon"),
    ]
    deliveries = make_df(spark, feed, FEED_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(2):
            change_log = handover.write_change_log(history, deliveries, folder / "log")
    expected = [
        (1, timestamp_at(20), "update", 1.0, math.nan),
        (3, timestamp_at(30), "delete", math.nan, None),
        (5, timestamp_at(50), "insert", None, 5.0),
        (6, timestamp_at(5), "insert", None, 1.0),
    ]
    columns = (
        "arrival_id",
        "received_at",
        "change_type",
        "before.price",
        "after.price",
    )
    assert_same_rows(collect_sorted_rows(change_log, *columns), expected)


# Both secrets are dummy test values.
@pytest.mark.parametrize("secret", [b"short", b"longer than a block " * 5])
def test_export_uses_hmac_pseudonyms_and_masks_small_groups(spark, folder, secret):
    rows = [event(HOUR + n, user_id=f"u{n}", product_id="p1?ref=me") for n in range(5)]
    rows += [
        event(DAY, user_id=user, session_id="")
        for user in ("u0", "u1", "u2", "u3", None)
    ]
    exported = handover.write_pseudonymised(
        cleaned(spark, rows), folder / "export", secret
    )

    def pseudonymise(text):
        return hmac.digest(secret, text.encode(), "sha256").hex()

    user_keys = [pseudonymise(f"user_id:u{n}") for n in range(5)]
    common_values = (10, "p1", 1.0)
    unmasked = (
        pseudonymise("session_id:s1"),
        "view",
        date(2026, 3, 2),
        1,
        "north",
        "mobile",
        *common_values,
    )
    masked = (None, "view", date(2026, 3, 3), 0, None, None, *common_values)
    expected = [(key, *unmasked) for key in user_keys] + [
        (key, *masked) for key in [*user_keys[:4], None]
    ]
    assert_same_rows(exported.collect(), expected)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_export_preserves_all_events(spark, data_dirs, data):
    sql = f"""WITH {EVENTS},
        sized AS (SELECT *, count(DISTINCT nullif(user_id, 'unknown_user'))
                                OVER (PARTITION BY event_date, region, device) AS n FROM events)
        SELECT action, event_date, event_hour, if(n >= 5, region, NULL) AS region,
               if(n >= 5, device, NULL) AS device, duration_sec,
               regexp_extract(product_id, '^[^?]*') AS product_id, price FROM sized"""
    exported = pseudonymised_export(spark, data_dirs[data])
    assert_matches_sql(exported.drop("user_key", "session_key"), data_dirs[data], sql)


def test_load_preserves_surrogate_keys_and_other_partitions_after_crash(
    spark, folder, monkeypatch
):
    first_batch = [event(0, product_id=None), event(1, product_id="p5")]
    second_batch = [
        event(DAY, product_id=""),
        event(DAY + 1, product_id="p5", user_id=None),
    ]
    warehouse = Warehouse(folder)
    second_batch_df = stage(cleaned(spark, second_batch))
    warehouse.load(stage(cleaned(spark, first_batch)), 1)
    mtimes_before = get_file_mtimes(folder / "facts/event_date=2026-03-02")
    original_write_text = Location.write_text

    def fail_on_product_dimension(file, text):
        if "product_id" in file.path:
            raise OSError("lost the cluster")
        original_write_text(file, text)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(Location, "write_text", fail_on_product_dimension)
        warehouse.load(second_batch_df, 2)
    for _ in range(2):
        warehouse.load(second_batch_df, 2)
    assert collect_sorted_rows(warehouse.dimensions["product_id"].read()) == [
        (None, 1, 1, timestamp_at(0), timestamp_at(0)),
        ("", 3, 2, timestamp_at(DAY), timestamp_at(DAY)),
        ("p5", 2, 1, timestamp_at(1), timestamp_at(DAY + 1)),
    ]
    assert collect_sorted_rows(warehouse.events()) == collect_sorted_rows(
        cleaned(spark, first_batch + second_batch)
    )
    assert get_file_mtimes(folder / "facts/event_date=2026-03-02") == mtimes_before
