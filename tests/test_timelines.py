"""Test the operators that split skewed keys against the plain window functions they replace."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, last, zeroifnull

from footfall.operators.ranking import with_preceding_sums
from footfall.operators.spreading import repeat_rows
from footfall.operators.timelines import (
    running_last,
    with_preceding_aggregates,
    build_validity_periods,
    running_sum,
    with_previous,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaabc"),
            second,
            rng.choice([None, None, None, rng.randint(-9, 9)]),
        )
        for second in rng.sample(range(-300, 300), 250)
    ]
    return spark.createDataFrame(rows, "key string, second long, value long")


@pytest.fixture(scope="module")
def timelines():
    """Return sorted steps per key, with timestamp ties, duplicates, gaps and single-step hours."""
    rng = random.Random(2)
    epoch_seconds = [
        hour * 3600 + second for hour in (-1, 0, 1, 5, 6) for second in (0, 1, 3599)
    ]
    return {
        f"k{size}": sorted(
            (rng.choice(epoch_seconds), rng.choice("xxxy")) for _ in range(size)
        )
        for size in (1, 2, 3, 5, 8, 13, 100)
    }


def make_steps_df(spark, timelines):
    rows = [(key, *step) for key, steps in timelines.items() for step in steps]
    return spark.createDataFrame(rows[::-1], "key string, second long, label string")


def test_with_previous_adds_preceding_step(spark, timelines):
    expected = [
        (key, *step, previous)
        for key, steps in timelines.items()
        for step, previous in zip(steps, [None, *steps])
    ]
    actual = with_previous(make_steps_df(spark, timelines), "key", "label").collect()
    assert_same_rows([step for *step, count in actual for _ in range(count)], expected)


def test_validity_periods_span_hour_boundaries(spark, timelines):
    expected = []
    for key, steps in timelines.items():
        runs = [list(run) for _, run in groupby(steps, lambda step: step[1])]
        starts = [
            datetime(1970, 1, 1) + timedelta(seconds=run[0][0]) for run in runs
        ] + [None]
        for period_number, run in enumerate(runs, 1):
            expected.append(
                (
                    key,
                    period_number,
                    run[0][1],
                    starts[period_number - 1],
                    starts[period_number],
                    len(run),
                )
            )
    assert_same_rows(
        build_validity_periods(
            make_steps_df(spark, timelines), "key", "label"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_sliced_preceding_aggregates_match_per_key_window(readings, slice_length):
    value_col = col("value")
    slice_col = floor(col("second") / slice_length)
    actual_df = with_preceding_aggregates(
        readings,
        ["key"],
        slice_col,
        ["second"],
        a=running_last(value_col),
        b=running_sum(value_col),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = readings.withColumns(
        {
            "a": last(value_col, True).over(preceding_window),
            "b": zeroifnull(F.sum(value_col).over(preceding_window)),
        }
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_range_partitioned_sums_match_global_window(spark, readings):
    order_by = ["key", desc("second")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_rows(
            with_preceding_sums(readings, order_by, total=col("value"))
        )
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = readings.withColumn(
        "total", zeroifnull(F.sum("value").over(preceding_window))
    )
    assert actual == collect_sorted_rows(expected_df)


def test_rows_are_repeated_across_chunk_boundaries(spark):
    repeated_df = repeat_rows(spark.range(-1, 8), col("id"), chunk=3)
    assert collect_sorted_rows(repeated_df) == [
        (count, n + 1) for count in range(8) for n in range(count)
    ]
