"""Tests that repairs restore corrupted values exactly and leave unrecoverable ones unchanged.

All lines and values here are synthetic and deliberately corrupted for the tests.
"""

import unicodedata

from pyspark.sql.functions import size

from footfall.operators import repairs
from footfall.operators.cleaning import clean_events
from footfall.queries import repairs as queries
from footfall.queries.runs import CSV_QUARANTINE_SQL
from footfall.schema import RAW_COLUMNS
from footfall.sources.csv_exports import HEADER
from footfall.sources.tables import read_history
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    event,
    make_df,
    collect_sorted_rows,
)

LINE_PREFIX = ',s1,view,2026-03-02 00:00:00,"north, far",mobile'
EXPECTED_FIELDS = (
    None,
    "s1",
    "view",
    "2026-03-02 00:00:00",
    "north, far",
    "mobile",
    7,
    "p1",
    12.5,
)
REPAIRABLE_LINES = {
    ";s1;view;2026-03-02 00:00:00;north, far;mobile;7;p1;12.5": "semicolons",
    f"{LINE_PREFIX},7,p1,12,50": "bare_decimal_comma",
    f'{LINE_PREFIX},7,p1,"12,5"': "decimal_comma",
    f"{LINE_PREFIX},7,p1,12.5 руб": "currency",
    f"{LINE_PREFIX},7,p1,12.5,retry": "trailing_note",
    f"{LINE_PREFIX},7,p1,12.5,": "trailing_note",
}
UNREPAIRABLE_LINES = (
    HEADER,
    LINE_PREFIX,
    f"{LINE_PREFIX},n/a,p1,12,50",
    f"{LINE_PREFIX},7.5,p1,12.5",
    f'{LINE_PREFIX},7,p1,"1,250"',
    f"{LINE_PREFIX},7,p1,12.5{LINE_PREFIX},7,p1,12.5",
    ",s1,login,2026-03-02 00:00:00,north, far,,10,,",
    "upload interrupted",
)


def test_repairs_only_recoverable_lines(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in (*REPAIRABLE_LINES, *UNREPAIRABLE_LINES)], ["raw_line"]
    )
    is_certain = {
        repair: repair != "bare_decimal_comma" for repair in REPAIRABLE_LINES.values()
    }
    expected = [
        (line, repair, is_certain[repair], *EXPECTED_FIELDS)
        for line, repair in REPAIRABLE_LINES.items()
    ]
    expected += [(line, *[None] * 11) for line in UNREPAIRABLE_LINES]
    assert_same_rows(repairs.repair_lines(lines_df).collect(), expected)


def test_repair_output_includes_every_quarantined_line(spark, data_dirs):
    for data_dir in (data_dirs["medium"], data_dirs["odd"]):
        result_df = queries.quarantine_repair(spark, data_dir)
        assert_matches_sql(result_df.select("raw_line"), data_dir, CSV_QUARANTINE_SQL)
        assert {row.repair for row in result_df.collect()} == {
            None,
            *REPAIRABLE_LINES.values(),
        }


def test_standardise_restores_corrupted_values(spark):
    valid_row = event(region="Новый Ярмелёв")
    corruptions = [
        ("user_id", "U1 "),
        ("action", "VIEW"),
        ("device", " Mobile"),
        ("product_id", "p1?ref=" + "x?" * 2000),
        ("timestamp", "2026-03-02T00:00:00Z"),
        ("timestamp", "02.03.2026 00:00:00"),
        ("timestamp", "2026-03-02 00:00"),
        ("region", " новый ярмелев "),
        ("region", "\ufeffНовый Ярмелёв"),
        ("region", unicodedata.normalize("NFD", valid_row["region"])),
    ]
    rows = [
        valid_row,
        valid_row,
        *({**valid_row, column: value} for column, value in corruptions),
    ]
    repaired_columns = [[], [], *([column] for column, _ in corruptions)]
    expected = [(*valid_row.values(), columns) for columns in repaired_columns]
    assert_same_rows(repairs.standardise(make_df(spark, rows)).collect(), expected)


def test_standardise_leaves_unrecoverable_values_unchanged(spark):
    timestamps = ("2026-03-02", "31.02.2026 10:00:00", "2026-03-02T10:00:00+03:00", "")
    rows = [event(timestamp=text) for text in timestamps]
    rows += [event(user_id=" ", region="", action="swipe"), dict.fromkeys(RAW_COLUMNS)]
    expected = [(*row.values(), []) for row in rows]
    assert_same_rows(repairs.standardise(make_df(spark, rows)).collect(), expected)


def test_standardise_preserves_rows_recovers_events_and_is_idempotent(spark, data_dirs):
    raw_df = read_history(spark, data_dirs["small"])
    standardised_df = queries.standardised_rows(spark, data_dirs["small"])
    unchanged_columns = ("session_id", "duration_sec", "price")
    assert collect_sorted_rows(
        standardised_df, *unchanged_columns
    ) == collect_sorted_rows(raw_df, *unchanged_columns)
    assert clean_events(standardised_df).count() > clean_events(raw_df).count()
    assert repairs.standardise(standardised_df).filter(size("repaired") > 0).isEmpty()
