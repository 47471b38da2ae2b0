"""Semicolon-delimited CSV reports for use in spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from footfall.sinks.files import Location

_REPORT_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(
    df: DataFrame, sort_columns: Sequence[Column | str], folder: Location
) -> None:
    """Write ``df`` as a single sorted CSV file, overwriting any existing output.

    The write runs in a single task, so use this only for results whose size does not grow with
    the number of events.
    """
    sorted_df = df.coalesce(1).sortWithinPartitions(*sort_columns)
    sorted_df.write.mode("overwrite").options(**_REPORT_CSV_OPTIONS).csv(folder.path)


def read_report(folder: Location, schema: StructType | None = None) -> DataFrame:
    """Read a report. Without a ``schema``, all columns are strings named by the header."""
    # Reports contain no nulls. With the default nullValue, empty strings would be read as null.
    reader = folder.spark.read.options(
        multiLine="true", nullValue="\0null\0", **_REPORT_CSV_OPTIONS
    )
    return reader.csv(folder.path, schema=schema)
