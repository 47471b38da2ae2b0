"""Tests that jobs writing events minimise shuffles while keeping output file counts low."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from footfall import session
from footfall.functions.times import DAY
from footfall.operators import audits, cleaning, sieves
from footfall.plans import warehouse
from footfall.plans.maintenance import compact
from footfall.queries import handover, maintenance, quality
from footfall.schema import FEED_SCHEMA
from footfall.sinks.event_table import EventTable, as_given, by_date_if_scattered
from footfall.sinks.scratch import stage
from tests import odd_data
from tests.support import (
    assert_same_rows,
    cleaned,
    make_delivery,
    make_erasure_request,
    event,
    make_df,
    settings,
    shuffled_rows,
    write_tables,
)

DAYS = 12
HISTORY = [
    event(day * DAY + 600 * n, user_id=f"u{n % 10}", session_id=f"s{day}-{n % 20}")
    for day in range(DAYS)
    for n in range(100)
]
BOT_EVENTS = [event(DAY + second, user_id="robot") for second in range(30)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    feed = [make_delivery(day, DAYS * DAY, day * DAY + 1) for day in range(DAYS + 1)]
    tables = {
        "history": HISTORY + BOT_EVENTS,
        "feed": feed,
        "requests": [make_erasure_request(1, 0, "u1")],
    }
    return write_tables(tmp_path_factory.mktemp("layout"), **tables)


@pytest.fixture
def gathered(spark, monkeypatch):
    """Record the row count of each DataFrame that is shuffled only to rebalance it by date."""
    row_counts, df_class = [], type(spark.range(0))
    original_hint = df_class.hint

    def hint_spy(df, name, *columns):
        if name == "rebalance":
            row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(df_class, "hint", hint_spy)
    return row_counts


def count_files_per_partition(folder):
    return Counter(
        file.parent for file in Path(folder.path).rglob("event_date=*/*.parquet")
    )


@pytest.mark.parametrize("crowded", [2, cleaning.CROWDED_MINUTE])
def test_cleaning_by_time_returns_same_events(spark, monkeypatch, crowded):
    monkeypatch.setattr(cleaning, "CROWDED_MINUTE", crowded)
    raw_dfs = make_df(spark, odd_data.history()), make_df(
        spark, odd_data.generate_feed(), FEED_SCHEMA
    )
    for clean, inputs in (
        (cleaning.clean_events, raw_dfs[:1]),
        (cleaning.clean_with_feed, raw_dfs),
    ):
        by_time_df, baseline_df = (
            clean(*inputs, mark_filled=True, by_time=flag) for flag in (True, False)
        )
        assert by_time_df.dtypes == baseline_df.dtypes
        assert_same_rows(by_time_df.collect(), baseline_df.collect())


def test_cleaning_by_time_deduplicates_hot_key_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "CROWDED_MINUTE", 100)
    raw_df = stage(
        make_df(spark, HISTORY + [event(1, price=float(n)) for n in range(5000)])
    )
    assert shuffled_rows(cleaning.clean_events(raw_df, by_time=True)) < 1.5 * len(
        HISTORY
    )


def test_rebalances_only_when_dates_are_spread_across_partitions(spark, gathered):
    events = stage(cleaned(spark, HISTORY))
    by_date_if_scattered(events.repartition(8, "event_date"))
    assert gathered == []
    by_date_if_scattered(events.repartition(8))
    assert gathered == [len(HISTORY)]


def test_export_is_sorted_by_pseudonym_without_rebalancing(
    spark, data_dir, folder, gathered
):
    handover.pseudonymised_export(spark, data_dir, folder.path)
    assert (
        gathered == []
        and list(count_files_per_partition(folder).values()) == [1] * DAYS
    )
    for file in Path(folder.path).rglob("*.parquet"):
        user_keys = pq.ParquetFile(file).read()["user_key"].to_pylist()
        assert user_keys == sorted(user_keys)


def test_run_comparison_writes_without_second_shuffle(
    spark, data_dir, folder, gathered
):
    maintenance.run_comparison(spark, data_dir, folder.path)
    assert gathered == [] and list(count_files_per_partition(folder).values()) == [
        1
    ] * (2 * DAYS + 1)


def test_compare_tables_distinguishes_rows_with_similar_string_forms(spark):
    different_pairs = [
        ({"region": "a,b", "device": "c"}, {"region": "a", "device": "b,c"}),
        ({"region": ","}, {"region": "%2C"}),
        ({"action": None}, {"action": "%00"}),
        ({"session_id": None}, {"session_id": ""}),
        ({"action": None, "product_id": "x"}, {"action": "x", "product_id": None}),
        ({"price": 0.3}, {"price": 0.1 + 0.2}),
    ]
    equal_pairs = [
        ({"price": 0.0}, {"price": -0.0}),
        ({"price": math.nan}, {"price": math.nan}),
    ]
    sides = zip(*different_pairs, *equal_pairs)
    tables = (
        cleaned(spark, [event(n, **row) for n, row in enumerate(side)])
        for side in sides
    )
    assert audits.compare_tables(*tables).first()[1:] == (8, 8, 6, 6)


def test_facts_are_shuffled_without_derived_columns(
    spark, data_dir, monkeypatch, gathered
):
    shuffled_columns = set()
    original_by_date = warehouse.by_date

    def by_date_spy(facts):
        shuffled_columns.update(facts.columns)
        return original_by_date(facts)

    monkeypatch.setattr(warehouse, "by_date", by_date_spy)
    handover.star_schema_load(spark, data_dir)
    assert sum(gathered) == len(HISTORY + BOT_EVENTS)
    assert shuffled_columns.isdisjoint(
        {"timestamp", "event_hour", "session_category", "price_category"}
    )


@pytest.mark.parametrize("words, most", [(4, 10_000), (sieves.WORDS, 1010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieves, "WORDS", words)
    bloom_filter = sieves.build_bloom_filter(spark.range(1000), xxhash64("id"))
    probe_results = sieves.probe_bloom_filter(
        spark.range(10_000), bloom_filter, xxhash64("id")
    ).collect()
    candidate_keys = {key for key, may_match in probe_results if may_match}
    assert len(probe_results) == 10_000 and bloom_filter.count() <= words
    assert candidate_keys >= set(range(1000)) and len(candidate_keys) <= most


def test_upsert_shuffles_few_rows_beyond_feed(spark, data_dir, gathered):
    merged = maintenance.feed_upsert(spark, data_dir)
    assert merged.count() == len(HISTORY + BOT_EVENTS) + DAYS + 1
    assert sum(gathered) < 2 * DAYS


def test_duplicate_audit_shuffles_only_hashes_of_unique_rows(spark, frames_of):
    raw_df = stage(make_df(spark, HISTORY + HISTORY[:5]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dfs = frames_of(audits.duplicate_keys, raw_df)
        assert sum(map(shuffled_rows, dfs)) < 1.2 * len(HISTORY)
    assert [row.copies for row in dfs[-1].collect()] == [2] * 5


@pytest.mark.parametrize("own, expected", [(None, str(32 << 20)), ("1g", "1g")])
def test_raw_reads_use_small_splits_unless_size_is_configured(
    spark, data_dir, own, expected
):
    new_session = spark.newSession()
    if own:
        new_session.conf.set(session.SPLIT_SIZE_CONFIG_KEY, own)
    assert quality.deduplicated_rows(new_session, data_dir).count() == len(
        HISTORY + BOT_EVENTS
    )
    assert new_session.conf.get(session.SPLIT_SIZE_CONFIG_KEY) == expected


def test_bot_removal_does_not_shuffle_retained_events(spark, data_dir, gathered):
    remaining = maintenance.robot_removal(spark, data_dir).collect()
    assert sum(row.event_count for row in remaining) == len(HISTORY) and gathered == []


def test_events_cleaned_by_time_are_appended_without_shuffle(spark, folder, gathered):
    table = EventTable(folder / "table")
    events = stage(cleaning.clean_events(make_df(spark, HISTORY), by_time=True))
    for predicate in ("event_hour < 8", "event_hour >= 8"):
        table.append(events.filter(predicate), as_given)
    assert gathered == []
    assert [row[1:] for row in compact(table).collect()] == [(2, 1)] * DAYS
    assert_same_rows(table.read().collect(), events.collect())


def test_erasure_does_not_shuffle_retained_events(spark, data_dir, folder, gathered):
    receipts = maintenance.requested_erasure(spark, data_dir, folder.path)
    assert [tuple(row) for row in receipts.collect()] == [
        (1, "erased", 1, 10 * DAYS, 0)
    ]
    assert (
        gathered == []
        and list(count_files_per_partition(folder).values()) == [1] * DAYS
    )
