"""Tests for reading and writing CSV exports, replaying archives and generating events."""

import math
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import isnull

from footfall.operators.cleaning import clean_events
from footfall.queries import quality, runs
from footfall.queries.sql import RAW_COLUMN_LIST
from footfall.schema import (
    ACTIONS,
    DEVICES,
    FEED_SCHEMA,
    LINES_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from footfall.sources import csv_exports, generator, replay
from footfall.sources.csv_exports import HEADER
from footfall.streaming.ingest import CsvIngest
from tests import odd_data
from tests.support import (
    assert_same_rows,
    event,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

VALID_LINE = "u1,s1,view,2026-03-02 00:00:00,north,mobile,10,p1,1.0"
UNTIL = datetime(2026, 3, 31)


def test_detects_malformed_lines_regardless_of_column_pruning(spark, tmp_path):
    # Synthetic malformed input: over a million fields, unquoted and quoted, and a very long line.
    bad_lines = [line for line in odd_data.MALFORMED_LINES if line.strip(" ")]
    bad_lines += ["," * 1_100_000, '"",' * 1_100_000, "x" * 10**6]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, VALID_LINE, "", "  ", *bad_lines]), "utf-8"
    )
    result = csv_exports.extract_csv(spark, str(tmp_path))
    assert (result.loaded_count, result.malformed_count) == (
        len(bad_lines) + 1,
        len(bad_lines),
    )
    assert collect_sorted_rows(result.malformed) == sorted(
        (line,) for line in bad_lines
    )
    assert collect_sorted_rows(result.rows, "user_id") == [("u1",)]
    assert result.rows.count() == 1


@pytest.mark.parametrize("streamed", [False, True])
def test_every_line_after_the_first_is_loaded_or_quarantined(spark, folder, streamed):
    # Synthetic files with deliberately malformed lines, each with a different kind of first line.
    bad_lines = ["\0" * 9, "\x1a", VALID_LINE[:-3] + "12f", "," * 1_100_000, HEADER]
    first_lines = ["", "  ", "\0", VALID_LINE, HEADER, "\ufeff" + HEADER]
    for index, first_line in enumerate(first_lines):
        text = "\n".join([first_line, VALID_LINE, "", *bad_lines, " ", VALID_LINE])
        (folder / "inbox" / f"{index}.csv").write_text(text)
    if streamed:
        job = CsvIngest(folder / "inbox", folder / "job")
        job.catch_up()
        valid_df = job.rows.read()
        malformed_df = job.quarantine.read()
    else:
        result = csv_exports.extract_csv(spark, (folder / "inbox").path)
        valid_df = result.rows
        malformed_df = result.malformed
        assert (result.loaded_count, result.malformed_count) == (
            7 * len(first_lines),
            5 * len(first_lines),
        )
    assert collect_sorted_rows(valid_df, "price") == [(1.0,)] * 2 * len(first_lines)
    assert collect_sorted_rows(malformed_df, "raw_line") == sorted(
        (line,) for line in bad_lines * len(first_lines)
    )


def test_parses_scientific_notation_and_non_finite_prices(spark, tmp_path):
    prices = ["1e2", "-.5E-1", "+7.", "NaN", "-Inf", "Infinity"]
    lines = [VALID_LINE[:-3] + price for price in [*prices, "1e", ".", "nan?", "1_0"]]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
    actual = collect_sorted_rows(
        csv_exports.extract_csv(spark, str(tmp_path)).rows, "price"
    )
    assert_same_rows(actual, [(float(price),) for price in prices])


def test_fields_are_unquoted_but_not_trimmed(spark, tmp_path):
    text = f'{HEADER}\r\n,"",   ,x,"a, ""b""", c\\,"-5",,1e2\r\n'
    (tmp_path / "windows.csv").write_bytes(text.encode())
    assert collect_sorted_rows(csv_exports.extract_csv(spark, str(tmp_path)).rows) == [
        (None, None, "   ", "x", 'a, "b"', " c\\", -5, None, 100.0)
    ]


def test_multi_split_read_skips_only_first_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join([HEADER, VALID_LINE] * 200))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = csv_exports.extract_csv(spark, str(tmp_path))
    assert (result.rows.count(), result.malformed_count) == (200, 199)


def test_export_round_trip_preserves_values(spark, folder):
    texts = [
        " a ",
        'say "hi", twice',
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\t",
    ]
    rows = [event(user_id=text, product_id=text) for text in texts]
    rows += [
        event(price=price) for price in (0.1 + 0.2, 5e-324, 1e300, math.nan, -math.inf)
    ]
    rows += [dict.fromkeys(RAW_COLUMNS)] * 2
    csv_exports.write_export(make_df(spark, rows), (folder / "out").path)
    reloaded_df = csv_exports.read_trusted_export(spark, (folder / "out").path)
    assert sorted(map(repr, collect_sorted_rows(reloaded_df))) == sorted(
        repr(tuple(r.values())) for r in rows
    )


def test_single_partition_export_respects_rows_per_file(spark, tmp_path):
    raw_df = make_df(spark, map(event, range(25))).coalesce(1)
    output_dir = tmp_path / "out"
    csv_exports.write_export(raw_df, str(output_dir), rows_per_file=10)
    files = [file.read_text().splitlines() for file in sorted(output_dir.glob("*.csv"))]
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        (HEADER, n) for n in (10, 10, 5)
    ]
    assert collect_sorted_rows(
        csv_exports.read_trusted_export(spark, str(output_dir))
    ) == collect_sorted_rows(raw_df)


def test_restore_exports_preserves_lines_across_part_files(spark, folder, tmp_path):
    # Synthetic lines that begin and end with every character a CSV writer might treat specially.
    characters = [
        chr(code)
        for code in (*range(128), 0x85, 0x2028, 0xFEFF)
        if code not in (10, 13)
    ]
    texts = [HEADER, *(f"{c}a{c}{c},b{c}" for c in characters), *characters, HEADER]
    lines = [
        {"file_name": "a.csv", "line_no": n, "line": text}
        for n, text in enumerate(texts, 1)
    ]
    replay.restore_exports(
        make_df(spark, lines, LINES_SCHEMA).repartition(3), folder / "out"
    )
    files = (tmp_path / "out" / "export=a.csv").glob("*.csv")
    parts = [file.read_text("utf-8").removesuffix("\n").split("\n") for file in files]
    assert [part[0] for part in parts] == [HEADER] * 3
    assert sorted(line for part in parts for line in part[1:]) == sorted(texts[1:])


def test_replay_delivers_entire_feed_in_order(spark, folder):
    feed_df = make_df(spark, odd_data.generate_feed(), FEED_SCHEMA)
    batches = [
        collect_sorted_rows(
            spark.read.parquet(batch_dir.path), "received_at", "arrival_id"
        )
        for batch_dir in replay.replay_feed(feed_df, folder, 4)
    ]
    assert sum(batches, []) == collect_sorted_rows(feed_df, "received_at", "arrival_id")
    assert folder.names() == [f"instalment-{n}" for n in range(4)]


def test_generated_events_are_valid_unless_labelled_with_fault(spark, folder):
    generated_df = generator.generate_events(spark, 5000, UNTIL)
    assert generated_df.drop("fault").schema.simpleString() == RAW_SCHEMA.simpleString()
    rows = generated_df.collect()
    faults = Counter(row.fault for row in rows)
    assert (faults.pop(None), faults.total(), len(faults)) == (5000, 500, 8)
    for row in (row for row in rows if not row.fault):
        assert re.fullmatch(r"[0-9a-f]{8} sess_\d+", f"{row.user_id} {row.session_id}")
        assert (
            row.action in ACTIONS
            and row.device in DEVICES
            and row.region in generator.REGIONS
        )
        assert 1 <= row.duration_sec <= 600 and 10 <= row.price <= 1000
        assert "2026-02-28" <= row.timestamp <= str(UNTIL)
    rejected_count = (
        faults["impossible_timestamp"]
        + faults["negative_duration"]
        + faults["negative_price"]
    )
    assert (
        clean_events(generated_df).count()
        == len(rows) - rejected_count - faults["empty_user"]
    )
    # An empty user ID is read back from CSV as null, which cleaning fills instead of rejecting.
    csv_exports.write_export(generated_df, (folder / "out").path)
    exported_df = csv_exports.extract_csv(spark, (folder / "out").path).rows
    assert clean_events(exported_df).count() == len(rows) - rejected_count


def test_generated_events_depend_on_seed_not_partitioning(spark):
    def generate(seed, num_partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return collect_sorted_rows(
                generator.generate_events(spark, 100, UNTIL, seed=seed)
            )

    assert generate(1, "1") == generate(1, "7") != generate(2, "7")


def test_fault_injection_corrupts_only_ten_percent_of_rows(spark, data_dirs):
    injected_df = quality.fault_injection(spark, data_dirs["small"])
    _, events = run_sql(
        data_dirs["small"], f"SELECT {RAW_COLUMN_LIST} FROM ({runs.CLEAN_EVENTS_SQL})"
    )
    unchanged_rows = Counter(
        collect_sorted_rows(injected_df.filter(isnull("fault")), *RAW_COLUMNS)
    )
    assert injected_df.count() == len(events)
    assert unchanged_rows <= Counter(events)
    assert 0.87 < unchanged_rows.total() / len(events) < 0.93
