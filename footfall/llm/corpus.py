"""Helpers for corpus DataFrames with arbitrary extra columns and duplicate ids."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(*extra_cols: str) -> Column:
    """Build ``document``, a key of id and text hash for joining results back to the corpus.

    Unlike the id alone, it matches null ids and distinguishes texts that share an id. The hash
    also covers ``extra_cols``, any other columns that a row's result depends on.
    """
    return struct("doc_id", xxhash64("text", *extra_cols).alias("text_hash")).alias(
        "document"
    )


def wrap_with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the ``document`` key and nest all columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in this block as soon as it completes.

    They would otherwise use disk space until the application's next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
