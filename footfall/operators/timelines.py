"""Skew-resistant window operations that avoid sending all rows of a key to one task.

A window partitioned by user or session processes each key in a single task, and one default id
can account for a third of the data. These functions compute the same results in two stages: they
process each key's rows within time slices, then combine the slices using a summary table with
only one or two rows per slice.

Rows with the same key, second and value are pre-aggregated. One hour of the hottest key therefore
has at most 3,600 rows per distinct value, regardless of traffic volume.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    stack,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.times import HOUR, from_epoch_second, period_index
from footfall.operators.spreading import prepend_key_hash, join_lookup
from footfall.sinks.scratch import stage

_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An input ``value`` with functions to ``aggregate`` it and ``combine`` two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null ``value`` in the preceding rows, or null if none."""
    return RunningAggregate(
        value,
        aggregate=lambda column: last(column, ignorenulls=True),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


def running_sum(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of ``value`` over the preceding rows, or 0 if none."""
    return RunningAggregate(
        value,
        aggregate=F.sum,
        combine=lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def hourly_slice() -> Column:
    """Return the hourly slice index for rows ordered by the ``second`` column."""
    return period_index(col("second"), HOUR)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    slice_index: Column,
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed per key over strictly preceding rows.

    ``slice_index`` must be non-decreasing in ``order``. Keys must not be null.
    Ties in ``order`` are broken arbitrarily.
    """
    # ``partials`` has two consumers. Spark reuses the exchange only if their plans match up to the
    # shuffle. Hence the explicit repartition, a non-nullable slice index that needs no null check,
    # and a lead() over the whole row, so that column pruning keeps the same columns for both.
    sliced = rows.withColumn(_SLICE, zeroifnull(slice_index)).repartition(_SLICE, *keys)
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order)
    partials = sliced.select(
        "*",
        lead(struct(*rows.columns)).over(slice_window).isNull().alias("_ends_slice"),
        *(
            agg.aggregate(agg.value)
            .over(_preceding_rows_frame(slice_window))
            .alias(name)
            for name, agg in aggregates.items()
        ),
    )
    slice_totals = partials.filter("_ends_slice").select(
        _SLICE,
        *keys,
        *(
            agg.combine(col(name), agg.value).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    preceding_slices = _preceding_rows_frame(Window.partitionBy(*keys).orderBy(_SLICE))
    prefix_totals = slice_totals.select(
        _SLICE,
        *keys,
        struct(
            *(
                agg.aggregate(col(name)).over(preceding_slices).alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried"),
    )
    return partials.join(prefix_totals.hint("merge"), [_SLICE, *keys]).select(
        *rows.columns,
        *(
            agg.combine(col("_carried")[name], col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def join_as_of(rows: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``latest``: the key's last ``history`` record from a strictly earlier ``second``, or null.

    ``latest`` is a struct of the record's non-key columns; ties within a second resolve to the
    smallest struct. ``rows`` is read twice, and keys must not be null.
    """
    record = struct(*history.drop(*keys).columns).alias("mark")
    timeline = (
        rows.select(*keys, "second", lit(True).alias("asked"))
        .unionByName(history.select(*keys, "second", record), allowMissingColumns=True)
        .groupBy("second", *keys)
        .agg(F.min("mark").alias("mark"), F.max("asked").alias("asked"))
    )
    matches = with_preceding_aggregates(
        timeline, keys, hourly_slice(), ["second"], latest=running_last(col("mark"))
    )
    return join_lookup(
        rows, matches.filter("asked").drop("mark", "asked"), [*keys, "second"]
    )


def with_previous(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Return each key's (``second``, ``label``) pairs with the ``previous`` pair, null for the first.

    Rows are ordered by second, then label, and ``times`` is the number of input rows that each
    output row represents. Most predecessors are resolved within the hour; only the first and last
    row of each hour go through a window over the whole key.
    """
    order = ["second", label]
    current = struct(*order)
    is_first_in_hour = isnull("previous")
    hour_window = Window.partitionBy(_SLICE, key).orderBy(*order)
    sliced = count_occurrences(rows, key, label).withColumn(_SLICE, hourly_slice())
    lagged = sliced.select(
        key,
        *order,
        "times",
        lag(current).over(hour_window).alias("previous"),
        lead("times").over(hour_window).isNull().alias("closes_hour"),
    )
    key_window = Window.partitionBy(*prepend_key_hash(key)).orderBy(*order)
    hour_starts = (
        lagged.filter(is_first_in_hour | col("closes_hour"))
        .withColumn("carried", lag(current).over(key_window))
        .filter(is_first_in_hour)
        .select(key, *order, "times", col("carried").alias("previous"))
    )
    # Among duplicates, the first is preceded by the previous pair and the rest by the same pair.
    stacked = stack(lit(2), "previous", lit(1).cast("long"), current, col("times") - 1)
    transitions = (
        lagged.filter(~is_first_in_hour).drop("closes_hour").unionByName(hour_starts)
    )
    return transitions.select(key, *order, stacked.alias("previous", "times")).filter(
        col("times") > 0
    )


def count_occurrences(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Count the rows for each distinct ``second``, key and value as ``times``."""
    return rows.groupBy("second", key, value).agg(count("*").alias("times"))


def build_validity_periods(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value`` into SCD Type 2 periods.

    Rows are ordered by ``second``, then value. A period has a 1-based ``period_no`` and an
    ``event_count``. ``valid_from`` is the time of its first row and ``valid_to`` is the start of
    the next period, if there is one. Values must not be null.
    """
    runs = stage(_runs_within_hours(rows, key, value))
    hourly_summary = runs.groupBy(_SLICE, key).agg(
        min_by(value, "piece_no").alias("first"),
        max_by(value, "piece_no").alias("last"),
        count("*").alias("pieces"),
    )
    # An hour's first run extends the previous period if the value is unchanged.
    key_window = Window.partitionBy(key).orderBy(_SLICE)
    continues_period = col("first").eqNullSafe(lag("last").over(key_window))
    periods_started = F.sum(col("pieces") - col("continues").cast("int")).over(
        key_window
    )
    offsets = hourly_summary.withColumn("continues", continues_period).select(
        _SLICE, key, (periods_started - col("pieces")).alias("offset")
    )
    # Emit each run twice: for its own period, and as a candidate end time for the previous one.
    is_own_period = col("back") == 0
    return (
        join_lookup(runs, offsets, [_SLICE, key])
        .withColumn("back", explode(lit([0, 1])))
        .withColumn("period_no", col("offset") + col("piece_no") - col("back"))
        .filter(col("period_no") > 0)
        .groupBy(key, "period_no")
        .agg(
            F.min(when(is_own_period, col(value))).alias(value),
            from_epoch_second(F.min(when(is_own_period, col("second")))).alias(
                "valid_from"
            ),
            from_epoch_second(F.min(when(~is_own_period, col("second")))).alias(
                "valid_to"
            ),
            F.sum(when(is_own_period, col("events"))).alias("event_count"),
        )
    )


def _runs_within_hours(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return the first row of each run per key and hour, with its ``piece_no`` and ``events`` count."""
    hour_window = Window.partitionBy(_SLICE, key).orderBy("second", value)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = [_SLICE, key, "second", value]
    sliced = count_occurrences(rows, key, value).withColumn(_SLICE, hourly_slice())
    with_offsets = sliced.select(
        *columns,
        lag(value).over(hour_window).alias("before"),
        (F.sum("times").over(hour_window) - col("times")).alias("place"),
        F.sum("times").over(full_hour_window).alias("rows"),
    )
    next_offset = coalesce(lead("place").over(hour_window), col("rows"))
    return with_offsets.filter(~col(value).eqNullSafe(col("before"))).select(
        *columns,
        row_number().over(hour_window).alias("piece_no"),
        (next_offset - col("place")).alias("events"),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
