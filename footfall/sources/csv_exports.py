"""CSV exports of raw events: UTF-8, with a header and nine comma-separated fields per line.

The first line of each file is always skipped, as are lines that are empty or all spaces. Any other
line is malformed unless it has nine fields, an empty or 32-bit integer duration and an empty or
numeric price. Fields are never trimmed, and empty fields are read as null.

The same rules apply to files, streams and the line archive. Files are read as text to enforce them,
because Spark's CSV reader drops lines of control characters, treats the first non-blank line as
the header, parses ``12f`` as a number and fails on lines with a very large number of fields.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    trim,
    when,
)

from footfall.schema import RAW_COLUMNS, RAW_SCHEMA
from footfall.sinks.scratch import release, stage_with_metrics

log = logging.getLogger(__name__)

HEADER = ",".join(RAW_COLUMNS)

# Multiline CSV files are not splittable, so a single task has to read each file in full.
ROWS_PER_FILE = 250_000

# Corrupt record column: the full text of a malformed line, or null for a well-formed line.
RAW_LINE = "raw_line"

# Accepted formats for the numeric fields.
NUMERIC_PATTERNS = {
    "duration_sec": r"\A[+-]?\d++\z",
    "price": r"\A(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Inf|Infinity)|NaN)\z",
}

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ExtractResult:
    """Parsed CSV exports, split into typed ``rows`` and ``malformed`` lines."""

    rows: DataFrame
    malformed: DataFrame
    loaded_count: int
    malformed_count: int
    staged: tuple[DataFrame, ...]

    def release(self) -> None:
        """Delete the staged tables. Call once ``rows`` and ``malformed`` are no longer needed."""
        release(*self.staged)


def extract_csv(spark: SparkSession, path: str) -> ExtractResult:
    """Parse the exports at ``path`` (a file, glob or recursively read folder) in a single pass."""
    return extract_lines(
        select_file_lines(spark.read.text(path, recursiveFileLookup=True))
    )


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Rename ``value`` to ``line`` and set ``early_in`` to the file path in each first split."""
    first_split_path = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_path")
    )
    return text_df.withColumn("early_in", first_split_path).withColumnRenamed(
        "value", "line"
    )


def extract_lines(lines_df: DataFrame) -> ExtractResult:
    """Parse the output of :func:`select_file_lines`, keeping extra columns in both results.

    Lines get increasing IDs as they are read and staged. A file's header has its lowest ID.
    """
    is_malformed = ~col("blank") & isnotnull(RAW_LINE)
    count_exprs = {
        "sound": count_if(isnull(RAW_LINE)),
        "malformed": count_if(is_malformed),
    }
    helper_columns = {"number": monotonically_increasing_id(), "blank": _is_blank()}
    parsed_df, total_counts = stage_with_metrics(
        _parse_line_column(lines_df.withColumns(helper_columns)), **count_exprs
    )
    first_line = F.min(struct("number", "blank", RAW_LINE)).alias("first")
    headers_df, header_counts = stage_with_metrics(
        parsed_df.dropna(subset="early_in")
        .groupBy("early_in")
        .agg(first_line)
        .select("first.*"),
        **count_exprs,
    )

    def select_data_rows(category: str, condition: Column) -> DataFrame:
        df = parsed_df.filter(condition)
        df = df.join(headers_df, "number", "anti") if header_counts[category] else df
        return df.drop("early_in", *helper_columns)

    well_formed_count, malformed_count = (
        total_counts[category] - header_counts[category] for category in count_exprs
    )
    loaded_count = well_formed_count + malformed_count
    level = logging.WARNING if malformed_count else logging.INFO
    log.log(
        level, "Loaded %d lines, %d of them malformed", loaded_count, malformed_count
    )
    return ExtractResult(
        rows=select_data_rows("sound", isnull(RAW_LINE)).drop(RAW_LINE),
        malformed=select_data_rows("malformed", is_malformed).drop(*RAW_COLUMNS),
        loaded_count=loaded_count,
        malformed_count=malformed_count,
        staged=(parsed_df, headers_df),
    )


def write_export(
    raw_df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write raw events as CSV exports to the new folder ``path``, with a header in each file."""
    writer = raw_df.select(*RAW_COLUMNS).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, header=True, emptyValue="")


def read_trusted_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_export`, failing on any malformed record.

    These files are known to be quoted correctly, so fields may also contain line breaks.
    """
    reader = spark.read.schema(RAW_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(path, header=True, mode="FAILFAST", multiLine=True, lineSep="\n")


def is_data_line() -> Column:
    """Check that a row of the line archive is neither a file header nor blank."""
    return (col("line_no") != 1) & ~_is_blank()


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line in the line archive into typed columns and ``raw_line``."""
    return _parse_line_column(lines_df.filter(is_data_line()).select("line"))


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into nine fields, preserving their quotes.

    A field that opens with a quote must close with one. Any other line gives null or an array of
    a different length. Store the result in its own column before passing it to the functions
    below, which reference it many times.
    """
    field_pattern = rf'"(?:[^"]++|"")*+"|(?!")[^{separator}]*+'
    line_pattern = rf"\A(?:{field_pattern})(?:{separator}(?:{field_pattern})){{{len(RAW_COLUMNS) - 1}}}\z"
    quoted_fields = regexp_extract_all(
        concat(lit(separator), line), lit(f"{separator}({field_pattern})")
    )
    plain_fields = split(line, separator, len(RAW_COLUMNS) + 1)
    return when(~line.contains('"'), plain_fields).when(
        line.rlike(line_pattern), quoted_fields
    )


def has_expected_field_count(fields: Column) -> Column:
    """Check that the number of fields matches the raw schema, regardless of their values."""
    return array_size(fields).eqNullSafe(len(RAW_COLUMNS))


def is_well_formed(fields: Column) -> Column:
    """Check that there are nine fields and each numeric field is empty or valid for its type."""
    is_valid = has_expected_field_count(fields)
    for name in NUMERIC_PATTERNS:
        is_valid &= (
            _unquote_field(fields, name).isNull()
            | _cast_field(fields, name).isNotNull()
        )
    return is_valid


def cast_fields(fields: Column) -> list[Column]:
    """Cast fields to the nine raw columns. The values are meaningful only for well-formed lines."""
    return [_cast_field(fields, name).alias(name) for name in RAW_COLUMNS]


def _parse_line_column(lines_df: DataFrame) -> DataFrame:
    """Replace the ``line`` column with its typed fields and ``raw_line``."""
    fields = col("cells")
    other_columns = lines_df.drop("line").columns
    raw_line = when(~is_well_formed(fields), col("line")).alias(RAW_LINE)
    split_df = lines_df.withColumn("cells", split_fields(col("line")))
    return split_df.select(*other_columns, *cast_fields(fields), raw_line)


def _is_blank() -> Column:
    return trim("line") == ""


def _unquote_field(fields: Column, name: str) -> Column:
    field = get(fields, RAW_COLUMNS.index(name))
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(fields: Column, name: str) -> Column:
    text = _unquote_field(fields, name)
    if name not in NUMERIC_PATTERNS:
        return text
    return when(
        text.rlike(NUMERIC_PATTERNS[name]), text.try_cast(RAW_SCHEMA[name].dataType)
    )
