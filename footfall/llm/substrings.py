"""Cross-document passage deduplication using Rabin-Karp hashes of word windows.

Every window gets two independent 64-bit hashes: one selects its bucket and the other identifies it
within the bucket. Bucket size stays constant as the corpus grows, so the collision probability per
window stays near 1e-13 at any scale. Windows are shuffled in packed blocks, at about ten bytes
per window.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct

from footfall.llm.arrays import (
    SECOND_BASE,
    to_binary_array,
    to_list_array,
    factorise,
    from_binary_array,
    lengths_to_row_indices,
    concat_ranges,
    rolling_hashes,
    mix_bits,
)
from footfall.llm.chunks import apply_chunked_udf, map_chunks
from footfall.llm.corpus import shuffles_freed
from footfall.llm.words import Words
from footfall.sinks.scratch import stage

# Input text per bucket: typically 1.3 million windows, 4 million at worst.
TEXT_BYTES_PER_BUCKET = 8 << 20

_BLOCKS_SCHEMA = "bucket int, settled boolean, texts binary, windows binary"
# Key that identifies the source text of each window in a block.
_TEXT_KEY_DTYPE = np.dtype([("doc_id", np.int64), ("text_hash", np.int32)])
_DEDUPED_TEXT_SCHEMA = (
    "struct<text string, n_words long, removed array<struct<start long, end long>>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 50,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove from each ``text`` the word windows that also occur in a document with a smaller id.

    All windows are matched against the original input. Adds ``n_words``, the word count before
    removal, and ``removed``, the maximal intervals of removed words (zero-based, end-exclusive).
    Whitespace between the remaining words is preserved.

    Every row is returned. Null texts and texts shorter than a window are unchanged. Repeats within
    one text, or between rows with the same id, are not removed. Rows with a null id are excluded
    from matching, so they are unchanged and do not affect other rows. Texts are never truncated,
    and extra columns are passed through unless their names collide with an output column.
    """
    with shuffles_freed(documents.sparkSession):
        repeats = stage(
            find_repeated_windows(documents, window_words, bucket_bytes)
            .groupBy(*_TEXT_KEY_DTYPE.names)
            .agg(collect_list("window").alias("repeats"))
        )
    keyed_docs = documents.select(*_text_key(), struct("*").alias("row"))
    keyed_docs = keyed_docs.join(repeats, list(_TEXT_KEY_DTYPE.names), "left")
    deduped = apply_chunked_udf(
        lambda chunk: _remove_repeated_spans(chunk, window_words),
        _DEDUPED_TEXT_SCHEMA,
        text="row.text",
        repeats="repeats",
    )
    row = col("row")
    for name in ("text", "n_words", "removed"):
        row = row.withField(name, col("cut")[name])
    return (
        keyed_docs.select("row", deduped.alias("cut"))
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_windows(
    documents: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``window`` for windows also seen under a smaller id."""
    texts = documents.select(*_text_key(), "text").dropna()
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * max(
        math.ceil(total_bytes / bucket_bytes / n_partitions), 1
    )
    blocks = map_chunks(
        texts,
        lambda chunk: _bucket_windows(chunk, window_words, n_buckets),
        _BLOCKS_SCHEMA,
    )
    by_bucket = blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        _find_bucket_repeats, "doc_id long, text_hash int, window long"
    ).distinct()


def _text_key() -> tuple[Column, Column]:
    """Return the join key. The text hash stops texts that share an id from pooling their repeats."""
    return col("doc_id").cast("long"), F.hash("text").alias("text_hash")


def _bucket_windows(chunk: pa.RecordBatch, width: int, n_buckets: int) -> dict:
    """Pack a chunk's window hashes into blocks by bucket.

    Only a window's earliest occurrence in the chunk is routed by its hash. Later occurrences are
    flagged as known repeats (``settled``) and distributed by document, so even a passage that
    occurs in a third of all texts does not cause task skew.
    """
    words = Words(chunk["text"])
    word_hashes = words.hashes()
    starts = words.windows(width)
    text_keys = np.rec.fromarrays(
        [chunk[name].to_numpy() for name in _TEXT_KEY_DTYPE.names], _TEXT_KEY_DTYPE
    )
    doc_ids = text_keys.doc_id[words.owners[starts]]
    window_hashes = rolling_hashes(word_hashes, width)[starts]
    routing_keys = rolling_hashes(word_hashes, width, SECOND_BASE)[starts]
    window_codes, min_doc_ids = _find_min_doc_ids(window_hashes, doc_ids)
    is_known_repeat = doc_ids > min_doc_ids
    routing_keys[is_known_repeat] = doc_ids[is_known_repeat] + routing_keys[:1].sum()
    block_ids = (
        2 * (mix_bits(routing_keys.view(np.uint64)) % n_buckets) + is_known_repeat
    )
    # Emit each window once per text, even if it recurs in the text or the row is duplicated.
    text_codes = np.unique(text_keys, return_inverse=True)[1][words.owners[starts]]
    emit_indices = np.sort(
        factorise(window_codes.astype(np.int64) * len(text_keys) + text_codes)[0]
    )
    block_ids = block_ids[emit_indices].astype(np.min_scalar_type(2 * n_buckets))
    emit_indices = emit_indices[np.argsort(block_ids, kind="stable")]
    unique_block_ids, block_sizes = np.unique(block_ids, return_counts=True)
    return {
        "bucket": (unique_block_ids // 2).astype(np.int32),
        "settled": unique_block_ids % 2 == 1,
        "texts": to_binary_array(
            text_keys.take(words.owners[starts[emit_indices]]), block_sizes
        ),
        "windows": to_binary_array(window_hashes[emit_indices], block_sizes),
    }


def _find_bucket_repeats(blocks: pa.Table) -> pa.Table:
    """Return the repeated windows in one bucket."""
    text_keys, block_sizes = from_binary_array(
        blocks["texts"].combine_chunks(), _TEXT_KEY_DTYPE
    )
    window_hashes, _ = from_binary_array(blocks["windows"].combine_chunks(), np.int64)
    is_known_repeat = np.repeat(blocks["settled"].to_numpy(), block_sizes)
    is_repeat = is_known_repeat | (
        text_keys["doc_id"]
        > _find_min_doc_ids(window_hashes, text_keys["doc_id"].copy())[1]
    )
    key_columns = {name: text_keys[name][is_repeat] for name in _TEXT_KEY_DTYPE.names}
    return pa.table({**key_columns, "window": window_hashes[is_repeat]})


def _find_min_doc_ids(
    window_hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's factorised code and the minimum id of the documents containing it."""
    unique_indices, codes = factorise(window_hashes)
    min_doc_ids = doc_ids[unique_indices]
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return codes, min_doc_ids[codes]


def _remove_repeated_spans(chunk: pa.RecordBatch, width: int) -> pa.StructArray:
    """Remove from each text the words covered by the windows in its ``repeats``."""
    words = Words(chunk["text"])
    repeat_counts = chunk["repeats"].value_lengths().fill_null(0).to_numpy()
    starts = words.windows(width)
    starts = starts[repeat_counts[words.owners[starts]] > 0]
    # Add the row index so that one text's repeats do not match in another.
    window_hashes = rolling_hashes(words.hashes(), width)[starts] + words.owners[starts]
    repeat_hashes = chunk["repeats"].flatten().to_numpy() + lengths_to_row_indices(
        repeat_counts
    )
    is_repeat = pc.is_in(pa.array(window_hashes), pa.array(repeat_hashes))
    span_starts, span_ends = words.covered(
        starts[is_repeat.to_numpy(zero_copy_only=False)], width
    )

    # Also remove the whitespace before each span, or after it if the span starts the text.
    row_indices = words.owners[span_starts]
    last_word = len(words.starts) - 1
    is_prefix = span_starts == words.bounds[row_indices]
    is_suffix = span_ends == words.bounds[row_indices + 1]
    byte_starts = np.where(
        is_prefix, words.text_bounds[row_indices], words.ends[span_starts - 1]
    )
    byte_ends = np.where(
        is_prefix,
        words.starts[np.minimum(span_ends, last_word)],
        words.ends[span_ends - 1],
    )
    byte_ends = np.where(is_suffix, words.text_bounds[row_indices + 1], byte_ends)
    sizes = np.diff(words.text_bounds)
    np.subtract.at(sizes, row_indices, byte_ends - byte_starts)
    deduped = to_binary_array(
        np.delete(words.content, concat_ranges(byte_starts, byte_ends - byte_starts)),
        sizes,
    )
    texts = pc.if_else(chunk["text"].is_null(), None, deduped.view(pa.string()))
    intervals = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[row_indices],
            span_ends - words.bounds[row_indices],
        ],
        ["start", "end"],
    )
    removed = to_list_array(intervals, np.bincount(row_indices, minlength=len(chunk)))
    return pa.StructArray.from_arrays(
        [texts, words.counts, removed], ["text", "n_words", "removed"]
    )
