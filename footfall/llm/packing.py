"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split according to the binary representation of its length, and the pieces are
bucketed by length. Each piece is its own sequence, so sequences need no padding and never cross
document boundaries. Each batch is drawn from a single bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from footfall.llm.chunks import map_chunks
from footfall.llm.token_ids import TokenEncoder
from footfall.operators.ranking import with_preceding_sums
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import stage

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Build batched sequences by running :func:`decompose_documents`, then :func:`assign_batches`."""
    return assign_batches(
        decompose_documents(documents, tokenizer_file, end_id, max_length)
    )


def decompose_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of 2**n tokens.

    Pieces of ``max_length`` come first, then the remainder in decreasing length. Each row has the
    ``doc_id``, the piece's ``start`` and ``length``, the document's token count ``doc_tokens``, and
    the ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers``
    library file and only needs to exist on the driver.

    A null or empty text yields one piece containing the end id. Duplicate rows and null ids are
    processed normally. An empty corpus yields no pieces, and extra columns are ignored.
    """
    if max_length.bit_count() != 1 or max_length < 1:
        raise ValueError("max_length must be a power of two")
    encoder = TokenEncoder(documents.sparkSession, tokenizer_file)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def decompose_chunk(chunk: pa.RecordBatch) -> dict:
        ids, counts = encoder.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        doc_lengths = counts + 1
        piece_counts = doc_lengths[:, None] // bucket_lengths
        piece_counts[:, 1:] %= 2
        piece_lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), piece_counts.ravel()
        )
        doc_idx = lengths_to_row_indices(piece_counts.sum(axis=1))
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": lengths_to_offsets(piece_lengths)[:-1]
            - lengths_to_offsets(doc_lengths)[doc_idx],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary_array(ids, piece_lengths),
        }

    return map_chunks(
        documents.select(col("doc_id").cast("long"), "text"),
        decompose_chunk,
        _PIECES_SCHEMA,
    )


def assign_batches(pieces: DataFrame, batch_tokens: int = 1 << 20) -> DataFrame:
    """Assign each piece a ``bucket`` (log2 of its length), ``sequence_id`` and ``batch``.

    Sequence ids are consecutive from 0, ordered by bucket and deterministically shuffled within
    each bucket. Batch numbers restart at 0 per bucket, and every batch but a bucket's last holds
    ``batch_tokens`` tokens. ``offset``, the piece's position in its sequence, is always 0. Other
    columns are passed through.

    Only lengths and hashes are sorted, in evenly sized range partitions, so neither a large bucket
    nor a heavily duplicated piece causes partition skew.
    """
    sort_keys = {
        "length": col("length"),
        "draw": xxhash64(struct("*")),
        "row_no": monotonically_increasing_id(),
    }
    sort_columns = (expr.alias(name) for name, expr in sort_keys.items())
    staged_df = stage(pieces.select(*sort_columns, struct("*").alias("piece")))
    # The unpartitioned window is safe: its input has only one row per power of two.
    bucket_offset = F.sum("count").over(Window.orderBy("length")) - col("count")
    buckets_df = stage(
        staged_df.groupBy("length")
        .count()
        .select("length", bucket_offset.alias("shorter"))
    )
    positions_df = with_preceding_sums(
        staged_df.select(*sort_keys), list(sort_keys), no=lit(1)
    )
    numbered_df = staged_df.select("row_no", "piece").join(
        join_lookup(positions_df, buckets_df, ["length"]), "row_no"
    )
    sequences_per_batch = greatest(floor(batch_tokens / col("length")), lit(1))
    piece = (
        col("piece")
        .withField("bucket", bit_count(col("length") - 1))
        .withField("sequence_id", col("no"))
        .withField("offset", lit(0).cast("long"))
        .withField("batch", floor((col("no") - col("shorter")) / sequences_per_batch))
    )
    return numbered_df.select(piece.alias("piece")).select("piece.*")
