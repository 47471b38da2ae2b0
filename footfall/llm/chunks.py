"""Run NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

# Intermediate arrays use dozens of bytes per byte of text. An oversized text is never split.
CHUNK_SIZE = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about :data:`CHUNK_SIZE` bytes or list elements in ``size_col``."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[size_col].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[size_col]).fill_null(0).to_numpy().astype(np.int64)
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_SIZE)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow memory that an idle Python process would otherwise keep from the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_chunks(
    df: DataFrame, chunk_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``chunk_fn``, which returns a dict of columns, to chunks sized by ``text``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(chunk_fn(chunk)) for chunk in iter_chunks(batches))

    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def apply_chunked_udf(
    chunk_fn: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    /,
    **inputs: Column | str,
) -> Column:
    """Apply ``chunk_fn`` as an Arrow UDF to chunks sized by the first input column."""
    size_col = next(iter(inputs))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            chunk_fn,
            iter_chunks(map(pa.RecordBatch.from_struct_array, batches), size_col),
        )

    _set_default_arrow_batch_size(SparkSession.active())
    fields = (as_column(value).alias(name) for name, value in inputs.items())
    return arrow_udf(process_batches, return_type)(struct(*fields))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to the chunk size, unless the session already configures it.

    Spark's default 64 MB batches are held in several off-heap copies, in the JVM and in Python.
    The setting must stay in place, since it is only read at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_SIZE)
