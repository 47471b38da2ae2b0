"""Readers for the four Parquet tables in a data folder. Each is a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.schema import FEED_SCHEMA, LINES_SCHEMA, RAW_SCHEMA, REQUESTS_SCHEMA
from footfall.session import set_default_split_size


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``clickstream``: historical events, typed but not cleaned."""
    set_default_split_size(spark)
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/clickstream.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``clickstream_feed``: an incremental feed of new, late, duplicate and updated events."""
    set_default_split_size(spark)
    return spark.read.schema(FEED_SCHEMA).parquet(
        f"{data_dir}/clickstream_feed.parquet"
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``clickstream_lines``: an archive of CSV exports with one row per line of text."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/clickstream_lines.parquet"
    )


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``erasure_requests``: users' requests to erase their events, with IDs as entered."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(
        f"{data_dir}/erasure_requests.parquet"
    )
