"""The batch ETL pipeline and its individual steps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import activity
from footfall.plans import batch_run, run_folder, verification
from footfall.plans.execution_report import write_execution_report
from footfall.plans.run_folder import AggregateSpec, RunFolder
from footfall.queries import sql
from footfall.queries.inputs import (
    load_history_events,
    restore_exports_to_scratch,
    store_history,
)
from footfall.queries.sql import CSV_LINES, EVENTS
from footfall.sinks.reports import read_report
from footfall.sinks.scratch import ManagedFolder, resolve_output_location
from footfall.sources import csv_exports
from footfall.sources.tables import read_history


def etl_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch job on the archived exports and summarise the written datasets."""
    exports_path = restore_exports_to_scratch(spark, data_dir)
    root = resolve_output_location(spark, output_dir)
    return batch_run.run_summary(batch_run.run_batch(spark, exports_path, root.path))


ETL_FULL_RUN_SQL = f"""
WITH {CSV_LINES}
SELECT 'corrupt_records' AS dataset, count(*) AS row_count, 0::BIGINT AS event_count
FROM parsed_lines WHERE NOT sound
UNION ALL SELECT 'clickstream_cleaned', count(*), count(*) FROM csv_events
UNION ALL SELECT 'activity_by_region_hour', count(*), coalesce(sum(total_events), 0)::BIGINT
FROM ({sql.hourly_activity_sql("csv_events")})
UNION ALL SELECT 'device_statistics', count(DISTINCT (device, session_category)), count(*)
FROM csv_events
UNION ALL SELECT 'top_users', count(*), coalesce(sum(total_sessions), 0)::BIGINT
FROM ({sql.top_users_sql("csv_events")})
UNION ALL SELECT 'daily_activity', count(DISTINCT event_date), count(*) FROM csv_events
"""


def verify_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a run from the history, then verify that every output exists using only its files."""
    run = _create_run_from_history(
        spark,
        data_dir,
        ManagedFolder(resolve_output_location(spark, output_dir), "run").path,
    )
    batch_run.publish(run)
    return verification.verify_run(spark, run.folder.path)


VERIFY_RUN_SQL = f"""
WITH {EVENTS},
sizes(name, row_count, column_count) AS (
    SELECT 'activity_by_region_hour', count(DISTINCT (region, event_date, event_hour)), 8
    FROM events
    UNION ALL SELECT 'device_statistics', count(DISTINCT (device, session_category)), 5 FROM events
    UNION ALL SELECT 'top_users', least(count(DISTINCT (user_id, region)), 100), 6 FROM events
    UNION ALL SELECT 'daily_activity', count(DISTINCT event_date), 4 FROM events)
SELECT 'aggregated/' || name AS artefact, true AS found, row_count, column_count FROM sizes
UNION ALL SELECT 'reports/' || name || '_report', true, row_count, column_count FROM sizes
UNION ALL SELECT 'cleaned_data/clickstream_cleaned', true, count(*), 15 FROM events
UNION ALL SELECT 'execution_report.txt', true, NULL, NULL
"""


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the CSV exports into typed raw rows."""
    return csv_exports.extract_csv(
        spark, restore_exports_to_scratch(spark, data_dir)
    ).rows


CSV_EXTRACT_SQL = f"WITH {CSV_LINES} SELECT * FROM csv_rows"


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of the CSV exports and read them back."""
    run = RunFolder(resolve_output_location(spark, output_dir))
    parsed_lines = csv_exports.extract_csv(
        spark, restore_exports_to_scratch(spark, data_dir)
    )
    run.write_quarantine(parsed_lines.malformed)
    parsed_lines.release()
    return run.read_quarantine()


CSV_QUARANTINE_SQL = (
    f"WITH {CSV_LINES} SELECT line AS raw_line FROM parsed_lines WHERE NOT sound"
)


def raw_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw history in the batch job's input format and read it back."""
    folder = resolve_output_location(spark, output_dir) / "exports"
    csv_exports.write_export(read_history(spark, data_dir), folder.path)
    return csv_exports.read_trusted_export(spark, folder.path)


RAW_CSV_EXPORT_SQL = """
SELECT nullif(user_id, '') AS user_id, nullif(session_id, '') AS session_id,
       nullif(action, '') AS action, nullif("timestamp", '') AS "timestamp",
       nullif(region, '') AS region, nullif(device, '') AS device, duration_sec,
       nullif(product_id, '') AS product_id, price
FROM clickstream
"""


def clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history partitioned by date and read it back."""
    return _create_run_from_history(spark, data_dir, output_dir).cleaned.read()


CLEAN_EVENTS_SQL = f"WITH {EVENTS} SELECT * FROM events"


def stored_week_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, then count actions by scanning only the last week's partitions."""
    table = _create_run_from_history(spark, data_dir, output_dir).cleaned
    latest_date = table.latest_date()
    last_week = [
        day
        for day in table.dates()
        if latest_date and latest_date - day < timedelta(days=7)
    ]
    return activity.daily_actions(table.read(last_week))


STORED_WEEK_SCAN_SQL = f"""
WITH {EVENTS}
SELECT event_date, action, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM events WHERE event_date > (SELECT max(event_date) - 7 FROM events)
GROUP BY event_date, action
"""


def activity_by_region_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write event, user, duration and revenue metrics per region and hour, with a CSV report."""
    return _compute_and_write_aggregate(run_folder.HOURLY, spark, data_dir, output_dir)


ACTIVITY_BY_REGION_HOUR_SQL = f"WITH {EVENTS} {sql.hourly_activity_sql('events')}"


def device_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write event, duration and user metrics per device and duration category, with a CSV report."""
    return _compute_and_write_aggregate(run_folder.DEVICES, spark, data_dir, output_dir)


DEVICE_STATISTICS_SQL = f"""
WITH {EVENTS}
SELECT device, session_category, count(*) AS session_count, avg(duration_sec) AS avg_duration,
       count(DISTINCT user_id) AS unique_users
FROM events GROUP BY device, session_category
"""


def top_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 100 most active (user, region) pairs, with a CSV report."""
    return _compute_and_write_aggregate(
        run_folder.TOP_USERS, spark, data_dir, output_dir
    )


TOP_USERS_SQL = f"WITH {EVENTS} {sql.top_users_sql('events')}"


def daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write event, user and revenue metrics per day, with a CSV report."""
    return _compute_and_write_aggregate(run_folder.DAILY, spark, data_dir, output_dir)


DAILY_ACTIVITY_SQL = f"WITH {EVENTS} {sql.daily_activity_sql('events')}"


def csv_report_readback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the semicolon-delimited hourly activity report and read it back with its schema.

    Region names contain semicolons, quotes and padding, so this shows the round trip is lossless.
    """
    folder = resolve_output_location(spark, output_dir)
    hourly_df = activity_by_region_hour(spark, data_dir, folder.path)
    return read_report(folder / run_folder.HOURLY.report, hourly_df.schema)


CSV_REPORT_READBACK_SQL = ACTIVITY_BY_REGION_HOUR_SQL


def execution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, its daily activity and a text report summarising both."""
    run = _create_run_from_history(spark, data_dir, output_dir)
    run.write_aggregate(run_folder.DAILY, activity.daily_activity(run.cleaned.read()))
    return write_execution_report(run)


EXECUTION_REPORT_SQL = f"""
WITH {EVENTS}
SELECT count(*) AS clean_rows, 15 AS column_count, min(event_date) AS min_date,
       max(event_date) AS max_date, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT region) AS unique_regions
FROM events
"""


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total events, duration and spend per user and region."""
    return activity.user_totals(load_history_events(spark, data_dir))


USER_TOTALS_SQL = f"WITH {EVENTS} {sql.user_totals_sql('events')}"


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions by event count, rolled up from the hourly activity."""
    hourly_df = activity.activity_by_region_hour(load_history_events(spark, data_dir))
    return activity.top_regions(hourly_df)


REGION_ROLLUP_SQL = f"""
WITH {EVENTS}
SELECT region, count(*) AS total_events FROM events
GROUP BY region ORDER BY total_events DESC, region LIMIT 5
"""


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity for the five most recent dates with events."""
    return activity.latest_days(
        activity.daily_activity(load_history_events(spark, data_dir))
    )


LATEST_DAYS_SQL = f"{DAILY_ACTIVITY_SQL} ORDER BY event_date DESC LIMIT 5"


def earliest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity for the first three dates with events, as shown in the text report."""
    return activity.earliest_days(
        activity.daily_activity(load_history_events(spark, data_dir))
    )


EARLIEST_DAYS_SQL = f"{DAILY_ACTIVITY_SQL} ORDER BY event_date LIMIT 3"


def clean_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary cleaned events as a preview."""
    return activity.sample(load_history_events(spark, data_dir))


def _create_run_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RunFolder:
    run = RunFolder(resolve_output_location(spark, output_dir))
    store_history(run.cleaned, data_dir)
    return run


def _compute_and_write_aggregate(
    aggregate: AggregateSpec, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    run = RunFolder(resolve_output_location(spark, output_dir))
    return run.write_aggregate(
        aggregate, aggregate.compute(load_history_events(spark, data_dir))
    )
