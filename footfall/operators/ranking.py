"""Top-N ranking and global running aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from footfall.operators.spreading import prepend_key_hash
from footfall.operators.timelines import (
    RunningAggregate,
    with_preceding_aggregates,
    running_sum,
)
from footfall.sinks.scratch import stage

SortOrder = Sequence[Column | str]


def top_ranked(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, with a 1-based ``rank``.

    Each task keeps only its local top rows, so the ranking window sees at most ``limit`` rows.
    """
    rank = row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(limit).withColumn("rank", rank)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark pushes the filter below the shuffle as a per-group limit, so each task shuffles at most
    ``limit`` rows even for the largest group.
    """
    rank = row_number().over(
        Window.partitionBy(*prepend_key_hash(*keys)).orderBy(*order)
    )
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def with_preceding_sums(
    rows: DataFrame, order: SortOrder, **values: Column
) -> DataFrame:
    """Add running sums of ``values`` in ``order``, excluding the current row."""
    return with_running_aggregates(
        rows, order, **{name: running_sum(value) for name, value in values.items()}
    )


def with_running_aggregates(
    rows: DataFrame, order: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over all preceding rows in ``order``.

    Rows are split into equal-sized range partitions and processed in parallel. Range boundaries
    are sampled, so the result is staged to give every downstream consumer the same partitions.
    """
    partitioned = stage(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    return with_preceding_aggregates(
        partitioned, [], col("_range"), order, **aggregates
    ).drop("_range")
