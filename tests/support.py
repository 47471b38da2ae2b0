"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.operators.cleaning import clean_events
from footfall.schema import FEED_SCHEMA, LINES_SCHEMA, RAW_SCHEMA, REQUESTS_SCHEMA

START = datetime(2026, 3, 2)
TABLES = {
    "clickstream": RAW_SCHEMA,
    "clickstream_feed": FEED_SCHEMA,
    "clickstream_lines": LINES_SCHEMA,
    "erasure_requests": REQUESTS_SCHEMA,
}


def timestamp_at(second):
    """Return the timestamp ``second`` seconds after midnight on Monday, 2 March 2026."""
    return START + timedelta(seconds=second)


def event(second=0, **values):
    """Build a valid synthetic raw event, overriding its defaults with ``values``."""
    return {
        "user_id": "u1",
        "session_id": "s1",
        "action": "view",
        "timestamp": str(timestamp_at(second)),
        "region": "north",
        "device": "mobile",
        "duration_sec": 10,
        "product_id": "p1",
        "price": 1.0,
        **values,
    }


def make_delivery(arrival_id, received_second, second, **values):
    """Build a synthetic feed row for an event at ``second``, received at ``received_second``."""
    return {
        "arrival_id": arrival_id,
        "received_at": timestamp_at(received_second),
        **event(second, **values),
    }


def make_erasure_request(request_id, second, user_id):
    """Build a synthetic erasure request submitted at ``second``."""
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(second),
        "user_id": user_id,
    }


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=RAW_SCHEMA):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def cleaned(spark, rows):
    return clean_events(make_df(spark, rows))


def write_tables(folder, history=(), feed=(), lines=(), requests=()):
    for (name, schema), rows in zip(TABLES.items(), (history, feed, lines, requests)):
        pq.write_table(to_arrow_table(rows, schema), Path(folder) / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir``; return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, result.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time, for change detection."""
    root = Path(str(folder))
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def executed_plan(result):
    """Execute ``result`` and return its final physical plan as text."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def measure_shuffle_sizes(frame):
    """Execute ``frame`` and yield the partition sizes in bytes for each shuffle."""
    for stage in _iter_materialized_stages(frame, "ShuffleQueryStage"):
        if stage.mapStats().isDefined():
            yield list(stage.mapStats().get().bytesByPartitionId())


def shuffled_rows(frame):
    """Execute ``frame`` and return the total row count across its shuffles."""
    return sum(map(_row_count, _iter_materialized_stages(frame, "ShuffleQueryStage")))


def broadcast_rows(frame):
    """Execute ``frame`` and return the row count of its largest broadcast."""
    return max(
        map(_row_count, _iter_materialized_stages(frame, "BroadcastQueryStage")),
        default=0,
    )


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_count(stage):
    return int(str(stage.getRuntimeStatistics().rowCount().get()))


def _iter_materialized_stages(frame, node_name):
    plan = frame._jdf.queryExecution().executedPlan()
    if plan.nodeName() != "AdaptiveSparkPlan":
        return
    plan.execute().count()
    stages = plan.context().stageCache().valuesIterator()
    while stages.hasNext():
        if (stage := stages.next()).nodeName() == node_name and stage.isMaterialized():
            yield stage


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_key, row))
