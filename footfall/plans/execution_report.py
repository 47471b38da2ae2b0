"""Human-readable text report summarising a run."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from footfall.operators import activity
from footfall.plans.run_folder import (
    DAILY,
    TEXT_REPORT,
    TOP_USERS,
    AggregateSpec,
    RunFolder,
)
from footfall.session import run_concurrently
from footfall.sinks.scratch import release, stage

_TEMPLATE = """\
Execution report
================

Run time:     {now:%Y-%m-%d %H:%M:%S} UTC
Application:  {application}
Engine:       Apache Spark {version}

Cleaned table
-------------
Rows:         {clean_rows}
Columns:      {column_count}
First date:   {min_date}
Last date:    {max_date}
Users:        {unique_users}
Regions:      {unique_regions}

Outputs
-------
{outputs}

Sample of cleaned events
------------------------
{events}

Earliest days of daily_activity
-------------------------------
{days}
"""


def write_execution_report(
    run: RunFolder, user_totals: DataFrame | None = None
) -> DataFrame:
    """Write a report on the stored cleaned table and daily activity, and return its statistics.

    ``user_totals`` is computed from the cleaned table if not provided.
    """
    spark = run.spark
    events = run.cleaned.read()
    daily = run.read_aggregate(DAILY)
    totals = user_totals or activity.user_totals(events)
    stats = activity.table_statistics(totals, daily, len(events.columns))
    days = activity.earliest_days(daily)
    arrow_stats, event_sample, day_sample = run_concurrently(
        spark,
        lambda fetch: fetch(),
        [
            stats.toArrow,
            lambda: _format_sample(events.limit(5)),
            lambda: _format_sample(days),
        ],
    )
    text = _TEMPLATE.format(
        now=datetime.now(timezone.utc),
        application=spark.sparkContext.appName,
        version=spark.version,
        outputs="\n".join(map(str, [*run.datasets(), run.folder / TEXT_REPORT])),
        events=event_sample,
        days=day_sample,
        **arrow_stats.to_pylist()[0],
    )
    (run.folder / TEXT_REPORT).write_text(text)
    return spark.createDataFrame(arrow_stats, stats.schema)


def write_with_report(
    run: RunFolder,
    aggregates: Sequence[AggregateSpec],
    write: Callable[[AggregateSpec], object],
) -> DataFrame:
    """Call ``write`` concurrently for all ``aggregates``, then :func:`write_execution_report`.

    Totals per user and region are computed once and reused by the user ranking and the report.
    """
    staged_totals = []

    def compute_top_users(events: DataFrame) -> DataFrame:
        staged_totals.append(stage(activity.user_totals(events)))
        return activity.rank_users(staged_totals[-1])

    specs = [
        replace(a, compute=compute_top_users) if a == TOP_USERS else a
        for a in aggregates
    ]
    run_concurrently(run.spark, write, specs)
    stats = write_execution_report(run, *staged_totals)
    release(*staged_totals)
    return stats


def _format_sample(sample: DataFrame) -> str:
    cells = [coalesce(col(name).cast("string"), lit("null")) for name in sample.columns]
    return "\n".join(
        " | ".join(row) for row in [sample.columns, *sample.select(*cells).collect()]
    )
