"""Data quality profiling and cleaning audits."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audits, cleaning, profiling
from footfall.queries.inputs import load_history_events
from footfall.queries.sql import (
    PARTITION_BY_EVENT_KEY,
    CSV_LINES,
    EVENTS,
    TIEBREAK_ORDER,
    RAW_COLUMN_LIST,
    PARSED_TIME,
    VALID_VALUES_PREDICATE,
    cleaning_sql,
)
from footfall.schema import ACTIONS, DEVICES, RAW_COLUMNS
from footfall.sinks.scratch import resolve_output_location
from footfall.sources.csv_exports import HEADER, parse_lines
from footfall.sources.generator import inject_faults
from footfall.sources.tables import read_feed, read_history, read_lines

_NUMBERED_COPIES = f"""numbered AS (
    SELECT *, row_number() OVER ({PARTITION_BY_EVENT_KEY} ORDER BY {TIEBREAK_ORDER}) AS copy_no,
           {VALID_VALUES_PREDICATE} AND ({PARSED_TIME}) IS NOT NULL AS valid
    FROM clickstream)"""


def raw_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three arbitrary raw rows as a preview."""
    return read_history(spark, data_dir).limit(3)


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw history: row, user and region counts, timestamp range and common errors."""
    return profiling.profile_raw_events(read_history(spark, data_dir))


RAW_DATA_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT region) AS unique_regions, min("timestamp") AS min_timestamp,
       max("timestamp") AS max_timestamp,
       count(*) FILTER (coalesce(user_id, '') = '') AS empty_users,
       count(*) FILTER (duration_sec < 0) AS negative_durations
FROM clickstream
"""


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-null values in each raw column."""
    return profiling.column_summary(read_history(spark, data_dir))


COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count("{name}") AS non_null_rows,
               count(*) - count("{name}") AS null_rows FROM clickstream"""
    for name in RAW_COLUMNS
)


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undocumented action and device values, which cleaning does not filter out."""
    return profiling.unexpected_values(read_history(spark, data_dir))


UNEXPECTED_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM clickstream) AS share
FROM (SELECT 'action' AS column_name, action AS raw_value FROM clickstream
      WHERE action IS NULL OR action NOT IN {ACTIONS}
      UNION ALL
      SELECT 'device', device FROM clickstream WHERE device IS NULL OR device NOT IN {DEVICES})
GROUP BY column_name, raw_value
"""


def deduplicated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by event key, the cleaning step before null filling and validation."""
    return cleaning.dedupe(read_history(spark, data_dir))


DEDUPLICATED_ROWS_SQL = f"""
WITH {_NUMBERED_COPIES} SELECT {RAW_COLUMN_LIST} FROM numbered WHERE copy_no = 1
"""


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows dropped by cleaning, with rejection reasons, and read them back."""
    location = resolve_output_location(spark, output_dir) / "rejected_rows"
    rejected_df = audits.rejected_rows(read_history(spark, data_dir))
    rejected_df.write.mode("overwrite").parquet(location.path)
    return spark.read.schema(rejected_df.schema).parquet(location.path)


REJECTED_ROWS_SQL = f"""
WITH {_NUMBERED_COPIES}
SELECT {RAW_COLUMN_LIST},
       CASE WHEN copy_no > 1 THEN 'duplicate'
            WHEN user_id = '' THEN 'empty_user'
            WHEN duration_sec IS NULL OR duration_sec <= 0 THEN 'bad_duration'
            WHEN price IS NULL OR price < 0 THEN 'bad_price'
            ELSE 'bad_timestamp' END AS reason
FROM numbered WHERE copy_no > 1 OR NOT valid
"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate event keys for conflicting values and valid events lost to deduplication."""
    return audits.duplicate_keys(read_history(spark, data_dir))


DUPLICATE_KEY_AUDIT_SQL = f"""
WITH {_NUMBERED_COPIES}
SELECT user_id, session_id, "timestamp", count(*) AS copies,
       count(DISTINCT (action, region, device, duration_sec, product_id, price)) AS variants,
       count(*) FILTER (valid) AS valid_copies,
       bool_or(valid) AND NOT bool_or(valid AND copy_no = 1) AS shadowed
FROM numbered GROUP BY user_id, session_id, "timestamp" HAVING count(*) > 1
"""


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from archived CSV lines to cleaned events."""
    return audits.row_funnel(parse_lines(read_lines(spark, data_dir)))


ROW_FUNNEL_SQL = f"""
WITH {CSV_LINES},
taken AS (SELECT * FROM csv_rows QUALIFY row_number() OVER ({PARTITION_BY_EVENT_KEY} ORDER BY {TIEBREAK_ORDER}) = 1)
SELECT (SELECT count(*) FROM parsed_lines) AS loaded_rows,
       (SELECT count(*) FROM parsed_lines WHERE NOT sound) AS malformed_rows,
       (SELECT count(*) FROM taken) AS deduped_rows,
       (SELECT count(*) FROM taken WHERE {VALID_VALUES_PREDICATE}) AS valid_rows,
       (SELECT count(*) FROM csv_events) AS clean_rows
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and count the malformed lines of each archived CSV file."""
    return audits.audit_files(read_lines(spark, data_dir))


CSV_FILE_AUDIT_SQL = f"""
WITH {CSV_LINES},
files AS (SELECT file_name, bool_or(line_no = 1 AND line = '{HEADER}') AS header_ok
          FROM clickstream_lines GROUP BY file_name)
SELECT file_name, header_ok, count(line) AS data_lines,
       count(*) FILTER (NOT nine_cells) AS wrong_cell_count,
       count(*) FILTER (nine_cells AND NOT sound) AS bad_numbers,
       count(*) FILTER (NOT sound) / nullif(count(line), 0) AS malformed_share
FROM files LEFT JOIN parsed_lines USING (file_name) GROUP BY file_name, header_ok
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's arrival lag to show how long late data keeps changing daily metrics."""
    return profiling.feed_lateness(read_feed(spark, data_dir))


FEED_LATENESS_SQL = f"""
WITH lags AS (
    SELECT received_at::DATE AS received_date,
           date_diff('second', {PARSED_TIME}, date_trunc('second', received_at)) AS lag,
           CASE WHEN lag IS NULL THEN 'unparsed' WHEN lag < 0 THEN 'early'
                WHEN lag <= 60 THEN 'minute' WHEN lag <= 3600 THEN 'hour'
                WHEN lag <= 86400 THEN 'day' ELSE 'later' END AS band
    FROM clickstream_feed)
SELECT received_date, band, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY received_date) AS share, max(lag) AS max_lag_sec
FROM lags GROUP BY received_date, band
"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from history to feed in actions, devices, regions, hours and categories."""
    feed_events_df = cleaning.clean_events(read_feed(spark, data_dir))
    return audits.measure_drift(load_history_events(spark, data_dir), feed_events_df)


FEED_DRIFT_SQL = f"""
WITH {EVENTS},
sides AS (SELECT *, true AS is_old FROM events
          UNION ALL SELECT *, false FROM {cleaning_sql("clickstream_feed")}),
cells AS (SELECT is_old, unnest({list(audits.DRIFT_COLUMNS)}) AS column_name,
                 unnest([{"::VARCHAR, ".join(audits.DRIFT_COLUMNS)}]) AS top_value FROM sides),
counts AS (SELECT column_name, top_value, count(*) FILTER (is_old) AS before,
                  count(*) FILTER (NOT is_old) AS after FROM cells GROUP BY ALL),
shares AS (SELECT column_name, top_value, before / sum(before) OVER whole AS old_share,
                  after / sum(after) OVER whole AS new_share
           FROM counts WINDOW whole AS (PARTITION BY column_name))
SELECT column_name, sum(abs(new_share - old_share)) OVER (PARTITION BY column_name) / 2
           AS moved_share, top_value, old_share, new_share
FROM shares QUALIFY row_number() OVER (
    PARTITION BY column_name ORDER BY abs(new_share - old_share) DESC, top_value DESC) = 1
"""


def fault_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled faults into 10% of the cleaned history to test consumers of raw data."""
    return inject_faults(load_history_events(spark, data_dir))
