"""An interpolated modified Kneser-Ney n-gram model for each language (Chen and Goodman, 1998).

Spark counts all n-grams in the corpus and estimates the model without pruning. The model is
stored in sorted arrays keyed by hash (:mod:`footfall.llm.hash_arrays`).

Each n-gram stores its log probability and a weight: its log gain over the backoff estimate. A
context's weight is its log backoff. The log probability of any n-gram, seen or unseen, is then
the sum of the weights of its stored suffixes and contexts, regardless of where they are stored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    log10,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.arrays import (
    FIRST_BASE,
    lengths_to_offsets,
    factorise,
    from_binary_array,
    hash_longs,
)
from footfall.llm.chunks import map_chunks
from footfall.llm.corpus import shuffles_freed
from footfall.llm.hash_arrays import MAX_BROADCAST_ENTRIES, HashArrays, WeightTable
from footfall.llm.words import Words
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import release, stage

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Sentinel tokens: start of text, end of text, and the wildcard that ends a context key.
_BEGIN, _END, _ANY = -1, -2, -3

Tokeniser = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def byte_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise into UTF-8 bytes, which avoids out-of-vocabulary words and word segmentation."""
    return from_binary_array(texts)


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise into hashed lowercase words."""
    words = Words(pc.utf8_lower(texts))
    return words.hashes(), words.counts


def language_key() -> Column:
    """Hash ``lang`` into a ``language`` column, treating null as a separate language."""
    return xxhash64("lang").alias("language")


@dataclass(frozen=True)
class Scorer:
    """The part of a model that is sent to executors for scoring."""

    order: int
    tokenise: Tokeniser
    arrays: HashArrays

    def totals(self, chunk: pa.RecordBatch) -> dict:
        """Return the log10 probability of each ``text`` in its ``language`` as weight table totals.

        The result is 0 for languages that are not in the model.
        """
        ngrams = _Ngrams(chunk, self.order, self.tokenise)
        found, log_probs = self.arrays.find(
            hash_longs(ngrams.languages, *ngrams.tokens), "log_chance"
        )
        languages = ngrams.languages[~found]
        *context, last_tokens = (column[~found] for column in ngrams.tokens)
        keys = [
            hash_longs(languages, *context[start:], key_suffix)
            for start in range(self.order)
            for key_suffix in (last_tokens, np.full_like(last_tokens, _ANY))
        ]
        miss_positions = np.flatnonzero(~found[ngrams.numbers])
        key_rows = (np.cumsum(~found) - 1)[ngrams.numbers[miss_positions]]
        doc_indices = np.searchsorted(ngrams.starts, miss_positions, side="right") - 1
        totals = self.arrays.totals(
            np.column_stack(keys), key_rows, doc_indices, len(chunk)
        )
        totals["total"] += np.add.reduceat(log_probs[ngrams.numbers], ngrams.starts)
        return totals


def estimate_model(
    documents: DataFrame,
    order: int = 5,
    tokenise: Tokeniser = byte_tokens,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> tuple[Scorer, WeightTable]:
    """Estimate a model per ``lang`` from the ``text`` column, treating null text as empty."""
    with shuffles_freed(documents.sparkSession):
        ngrams = stage(_adjust_counts(_count_ngrams(documents, order, tokenise), order))
        terms = stage(_apply_discounts(ngrams))
        release(ngrams)
        levels = _interpolate_orders(terms, order)
        release(terms)
        table = WeightTable.of(
            _build_weight_entries(reduce(DataFrame.union, levels)),
            max_broadcast_entries,
        )
        release(*levels)
    return Scorer(order, tokenise, table.arrays), table


class _Ngrams:
    """The distinct n-grams in a chunk, as ``languages`` and one ``tokens`` column per position.

    ``numbers`` maps each occurrence to its n-gram index, and ``starts`` holds the offset of each
    text's first occurrence.
    """

    def __init__(self, chunk: pa.RecordBatch, order: int, tokenise: Tokeniser):
        tokens, counts = tokenise(chunk["text"])
        offsets = lengths_to_offsets(counts + 1)
        languages = chunk["language"].to_numpy()
        self.starts = offsets[:-1]
        signed_tokens = tokens.astype(np.result_type(tokens, np.int8))
        columns = [np.insert(signed_tokens, np.cumsum(counts), _END)]
        for _ in range(order - 1):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.starts] = _BEGIN
        hashes = np.repeat(languages, counts + 1)
        for column in columns:
            hashes += column
            hashes.view(np.uint64)[:] *= FIRST_BASE
        unique_indices, self.numbers = factorise(hashes)
        self.languages = languages[
            np.searchsorted(offsets, unique_indices, side="right") - 1
        ]
        self.tokens = [column[unique_indices].astype(np.int64) for column in columns]


def _count_ngrams(documents: DataFrame, order: int, tokenise: Tokeniser) -> DataFrame:
    """Count the occurrences (``uses``) of each highest-order ``gram`` per ``language``."""
    token_cols = [f"token{position}" for position in range(order)]

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        ngrams = _Ngrams(chunk, order, tokenise)
        tokens = dict(zip(token_cols, ngrams.tokens))
        return {
            "language": ngrams.languages,
            **tokens,
            "uses": np.bincount(ngrams.numbers),
        }

    schema = ", ".join(f"{name} long" for name in ("language", *token_cols, "uses"))
    return (
        map_chunks(documents.select(language_key(), "text"), count_chunk, schema)
        .groupBy("language", *token_cols)
        .agg(F.sum("uses").alias("uses"))
        .select("language", array(*token_cols).alias("gram"), "uses")
    )


def _adjust_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of all orders with their raw ``uses`` and Kneser-Ney adjusted ``count``.

    The adjusted count is the continuation count (the number of distinct preceding tokens),
    except at the highest order and at the start of a text, where it is the raw count.
    """
    suffixes = array(*(F.slice("gram", -size, size) for size in range(1, order + 1)))
    size = F.size("suffix")
    preceding_token = get("gram", order - size - 1).alias("before")
    left_extensions = (
        counts.select("*", explode(suffixes).alias("suffix"))
        .groupBy("language", "suffix", preceding_token)
        .agg(F.sum("uses").alias("uses"))
    )
    use_raw_count = (size == order) | (col("suffix")[0] == _BEGIN)
    count = when(use_raw_count, F.sum("uses")).otherwise(F.count("*")).alias("count")
    ngrams = left_extensions.groupBy("language", "suffix").agg(
        F.sum("uses").alias("uses"), count
    )
    return ngrams.withColumnRenamed("suffix", "gram")


def _apply_discounts(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff``.

    Tokens are replaced by hashes of the n-gram, its context and its lower-order suffix (``lower``).
    """
    order = F.size("gram")
    context = F.slice("gram", 1, order - 1)
    suffix = F.slice("gram", 2, order - 1)
    ngrams = ngrams.select(
        "language",
        "uses",
        "count",
        order.alias("order"),
        xxhash64("language", "gram").alias("key"),
        xxhash64("language", context, lit(_ANY).cast("long")).alias("context"),
        xxhash64("language", suffix).alias("lower"),
    )
    count_of_counts = [None, *(count_if(col("count") == k) for k in range(1, 5))]
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        discount = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            when((discount > 0) & (discount < k), discount).otherwise(fallback)
        )
    order_discounts = ngrams.groupBy("language", "order").agg(
        array(*discounts).alias("discounts")
    )

    discount = col("discounts")[least("count", lit(3)).cast("int") - 1]
    ngrams = join_lookup(
        ngrams, stage(order_discounts), ["language", "order"]
    ).withColumn("discount", discount)
    context_totals = ngrams.groupBy("context").agg(
        F.sum("count").alias("all"), F.sum("discount").alias("freed")
    )
    return join_lookup(ngrams, context_totals, ["context"]).select(
        *("order", "key", "context", "lower", "uses"),
        ((col("count") - col("discount")) / col("all")).alias("own"),
        (col("freed") / col("all")).alias("backoff"),
    )


def _interpolate_orders(terms: DataFrame, order: int) -> list[DataFrame]:
    """Return one staged DataFrame per order, adding the lower-order probability as ``below``.

    Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.
    """
    unigrams = terms.filter(col("order") == 1)
    probs = unigrams.groupBy("lower").agg(1 / (F.count("*") + 1))
    levels = []
    for n in range(1, order + 1):
        order_terms = terms.filter(col("order") == n)
        levels.append(
            stage(join_lookup(order_terms, probs.toDF("lower", "below"), ["lower"]))
        )
        probs = levels[-1].select("key", col("own") + col("backoff") * col("below"))
    return levels


def _build_weight_entries(terms: DataFrame) -> DataFrame:
    """Build the weight table entries for n-grams and their contexts."""
    discounted = col("own")
    backoff_prob = col("backoff") * col("below")
    ngrams = terms.select(
        "key",
        "uses",
        log10(1 + discounted / backoff_prob),
        log10(discounted + backoff_prob),
    )
    # Every sum includes the uniform base probability, so store it in the empty context's weight.
    backoff = when(col("order") == 1, backoff_prob).otherwise(col("backoff"))
    contexts = terms.groupBy("context").agg(
        F.sum("uses"), log10(F.max(backoff)), lit(0.0)
    )
    return ngrams.union(contexts).toDF("key", "uses", "weight", "log_chance")
