"""SparkSession setup for the CLI, and helpers that work with any session.

The library itself uses the caller's session and supports any time zone and ANSI mode.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 32 << 20


def get_session(app_name: str = "footfall", master: str | None = None) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName(app_name)
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_split_size(spark: SparkSession) -> None:
    """Set the input split size to :data:`SPLIT_BYTES` unless it is already configured.

    Events expand to about 15 times their Parquet size during a sort, so Spark's default 128 MB
    split needs 2 GB. The setting must remain in place because Spark only reads it at execution.
    """
    if spark.conf.get(SPLIT_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(SPLIT_SIZE_CONFIG_KEY, SPLIT_BYTES)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that small Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
