"""A hashed word-level maximum-entropy language model, trained with distributed AdaGrad.

Tokens are mapped to 1,024 buckets, called cells: frequent tokens get a dedicated cell, and the
rest are hashed into shared cells by their last two bytes. Cells are grouped into 32 classes for a
hierarchical softmax:

    P(token | history) = P(class | history) * P(cell | class, history) * P(token | cell)

The first two factors are log-linear in n-gram and skip-gram features of the history, each hashed
to a row of a single weight table. The last is the token's smoothed relative frequency within its
cell, so the vocabulary size is unbounded. With all weights zero, this reduces to a unigram model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    log10,
    pmod,
    xxhash64,
    zeroifnull,
)

from footfall.llm.arrays import (
    to_binary_array,
    factorise,
    from_binary_array,
    lengths_to_row_indices,
    concat_ranges,
    mix_bits,
)
from footfall.llm.chunks import iter_chunks, map_chunks
from footfall.llm.corpus import shuffles_freed
from footfall.llm.hash_arrays import MAX_BROADCAST_ENTRIES, TOTALS_SCHEMA, WeightTable
from footfall.llm.words import Words
from footfall.sinks.scratch import release, stage, stage_with_metrics

# The number of classes, and the number of cells per class.
WIDTH = 32
CELLS, SHARED_CELLS = WIDTH * WIDTH, 256
# Lookback offsets for each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
SMOOTHING = 0.5
BATCH_TOKENS = 2048

_END_TOKEN = 0
_BLOCK_ROWS, _TASKS_PER_GROUP = 1024, 512
_UPDATES_SCHEMA = "block int, task_group int, uses binary, change binary"


@dataclass(frozen=True)
class Cells:
    """Token-to-cell mapping: sorted ``frequent`` tokens, cell ``numbers`` and smoothed ``counts``.

    Cells are numbered by descending frequency, so each class holds cells of similar frequency.
    """

    frequent: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def of(self, tokens: "_Tokens") -> np.ndarray:
        """Return the cell id of each token."""
        frequent_idx = pd.Index(self.frequent).get_indexer(tokens.keys)
        return self.numbers[
            np.where(frequent_idx >= 0, SHARED_CELLS + frequent_idx, tokens.endings)
        ]


@dataclass(frozen=True)
class MaxentModel:
    """A trained model. ``vocabulary`` maps each token to log10(1 + count / SMOOTHING)."""

    cells: Cells
    weights: np.ndarray
    vocabulary: WeightTable
    train_tokens: int
    distinct_tokens: int

    def next_cells(self, text: str) -> np.ndarray:
        """Return the probability distribution over cells for the token following ``text``."""
        tokens = _Tokens(pa.array([text]))
        context = _hash_contexts(self.cells.of(tokens), tokens.counts)[:, -1:]
        return 10 ** _HierarchicalSoftmax(self.cells, self.weights).log10_of(
            np.arange(CELLS), context
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a
        unigram model with add-0.5 smoothing over the vocabulary plus one unknown token. Known
        tokens are those seen in training. A null or empty text is scored as just the end token.
        Duplicate rows and null ids are scored normally. An empty corpus returns no rows, and extra
        columns are ignored.
        """
        cells = self.cells
        vocab_arrays = self.vocabulary.arrays
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            tokens = _Tokens(chunk["text"])
            softmax = _HierarchicalSoftmax(cells, broadcast_weights.value)
            targets = cells.of(tokens)
            contexts = _hash_contexts(targets, tokens.counts)
            log_probs = np.log10(SMOOTHING / cells.counts)[targets]
            for start in range(0, len(targets), BATCH_TOKENS):
                batch = slice(start, start + BATCH_TOKENS)
                log_probs[batch] += softmax.log10_of(targets[batch], contexts[:, batch])
            unique_idx, codes = factorise(tokens.keys)
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.counts,
                "as_unknown": np.bincount(tokens.owners, log_probs),
                **vocab_arrays.totals(
                    tokens.keys[unique_idx, None], codes, tokens.owners, len(chunk)
                ),
            }

        texts = documents.select(col("doc_id").cast("long"), "text")
        scores_df = map_chunks(
            texts,
            score_chunk,
            f"doc_id long, n_tokens long, as_unknown double, {TOTALS_SCHEMA}",
        )
        unknown_prob = SMOOTHING / (
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return self.vocabulary.complete(scores_df).select(
            "doc_id",
            "n_tokens",
            col("found").alias("n_known"),
            (col("total") + col("n_tokens") * math.log10(unknown_prob)).alias(
                "base_score"
            ),
            (col("total") + col("as_unknown")).alias("score"),
        )


def train(
    documents: DataFrame,
    syncs: int = 3,
    learning_rate: float = 0.1,
    table_bits: int = 17,
    most_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> MaxentModel:
    """Train a model on ``text``, tokenized as ASCII-lowercased words followed by an end token.

    Texts are hash-partitioned into ``syncs`` splits. For each split, every task runs AdaGrad from
    the same weights, and Spark averages the updates (iterative parameter mixing; McDonald et al.,
    2010). Each round broadcasts and collects the weight table: ``2**table_bits`` rows of 128 bytes.

    Null texts are treated as empty, and rows are not deduplicated. An empty corpus gives a uniform
    distribution over cells.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    with shuffles_freed(spark):
        counts_df, metrics = stage_with_metrics(
            map_chunks(texts, _count_tokens, "key long, ending int, uses long")
            .groupBy("key", "ending")
            .agg(F.sum("uses").alias("uses")),
            tokens=zeroifnull(F.sum("uses")),
            distinct=count("*"),
        )
    cells = _assign_cells(counts_df)
    weight = log10(1 + col("uses") / SMOOTHING).alias("weight")
    vocabulary = WeightTable.of(counts_df.select("key", "uses", weight), most_broadcast)
    release(counts_df)

    weights = np.zeros((max(1 << table_bits, _BLOCK_ROWS), WIDTH), np.float32)
    for sync in range(syncs):
        split_df = texts.filter(pmod(xxhash64("text"), lit(syncs)) == sync)
        weights = weights + _compute_mean_update(
            split_df, cells, weights, learning_rate / math.sqrt(sync + 1)
        )
    return MaxentModel(
        cells, weights, vocabulary, metrics["tokens"], metrics["distinct"]
    )


class _Tokens:
    """A tokenized chunk: token hashes in ``keys`` and suffix-based shared cells in ``endings``.

    ``owners`` holds each token's row index, and ``counts`` the number of tokens per text.
    """

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts))
        last = words.ends - 1
        second_last = np.maximum(words.ends - 2, words.starts)
        suffixes = (
            words.content[second_last].astype(np.uint64) << 8 | words.content[last]
        )
        suffixes = (mix_bits(suffixes) % SHARED_CELLS).astype(np.int32)
        self.keys = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        self.endings = np.insert(suffixes, words.bounds[1:], 0)
        self.counts = words.counts + 1
        self.owners = lengths_to_row_indices(self.counts)


def _count_tokens(chunk: pa.RecordBatch) -> dict:
    tokens = _Tokens(chunk["text"])
    unique_idx, codes = factorise(tokens.keys)
    counts = np.bincount(codes)
    return {
        "key": tokens.keys[unique_idx],
        "ending": tokens.endings[unique_idx],
        "uses": counts,
    }


def _assign_cells(counts_df: DataFrame) -> Cells:
    """Assign dedicated cells to the top tokens. Each shared cell also counts one unknown token."""
    top_tokens = (
        counts_df.orderBy(desc("uses"), "key").limit(CELLS - SHARED_CELLS).collect()
    )
    top_tokens.sort(key=lambda row: row.key)
    totals = np.full(CELLS, SMOOTHING)
    for shared_cell, total in (
        counts_df.groupBy("ending").agg(F.sum(col("uses") + SMOOTHING)).collect()
    ):
        totals[shared_cell] += total
    for cell, row in enumerate(top_tokens, SHARED_CELLS):
        totals[cell] = row.uses + SMOOTHING
        totals[row.ending] -= totals[cell]
    frequency_order = np.argsort(-totals, kind="stable")
    frequent_keys = np.array([row.key for row in top_tokens], np.int64)
    return Cells(frequent_keys, np.argsort(frequency_order), totals[frequency_order])


def _hash_contexts(cell_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token, left-padding each text with a reserved cell."""
    positions = concat_ranges(np.zeros_like(token_counts), token_counts)
    hashes = np.empty((len(FEATURES), len(cell_ids)), np.uint64)
    for feature_idx, lags in enumerate(FEATURES):
        context = np.zeros_like(cell_ids)
        for lag in lags:
            context = context * (CELLS + 1) + np.where(
                positions < lag, CELLS, np.roll(cell_ids, lag)
            )
        hashes[feature_idx] = mix_bits(
            (context * len(FEATURES) + feature_idx).view(np.uint64)
        )
    return (hashes >> 2).view(np.int64)


class _HierarchicalSoftmax:
    """A batched two-level softmax: first over classes, then over the cells within a class.

    A feature uses weight row ``hash`` at the first level and ``hash + 1 + class`` at the second.
    Array axes are (softmax, feature, token, outcome), or a subset of those.
    """

    def __init__(self, cells: Cells, weights: np.ndarray):
        self.weights = weights
        counts_by_class = cells.counts.reshape(WIDTH, WIDTH)
        counts = np.vstack([counts_by_class.sum(axis=1), counts_by_class])
        self._priors = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def log10_of(self, targets: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each target cell."""
        _, probs, target_idx = self._forward(targets, contexts)
        return np.log10(probs.ravel()[target_idx], dtype=np.float64).sum(axis=0)

    def gradient(
        self, targets: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's weight row indices and its log-likelihood gradient for those rows."""
        rows, probs, target_idx = self._forward(targets, contexts)
        probs.ravel()[target_idx] -= 1
        return rows, np.negative(probs, out=probs)

    def _forward(
        self, targets: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        classes, cell_offsets = np.divmod(targets, WIDTH)
        row_offsets = np.stack([np.zeros_like(classes), 1 + classes])
        rows = (contexts + row_offsets[:, None]) & (len(self.weights) - 1)
        logits = self._priors.take(row_offsets, axis=0)
        for feature_idx in range(len(FEATURES)):
            logits += self.weights.take(rows[:, feature_idx], axis=0)
        probs = np.exp(logits.clip(-40, 40, out=logits), out=logits)
        probs /= np.einsum("sto->st", probs)[:, :, None]
        target_idx = np.arange(row_offsets.size).reshape(row_offsets.shape) * WIDTH + [
            classes,
            cell_offsets,
        ]
        return rows, probs, target_idx


def _compute_mean_update(
    texts: DataFrame, cells: Cells, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train on each partition and average the deltas, weighted by each task's per-row usage count.

    The table is aggregated by block in two stages, so no reducer receives every task's updates.
    """
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)
    num_blocks = len(weights) // _BLOCK_ROWS

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        softmax = _HierarchicalSoftmax(cells, broadcast_weights.value.copy())
        usage_counts = _run_adagrad(softmax, cells, iter_chunks(batches), learning_rate)
        delta = (softmax.weights - broadcast_weights.value).astype(np.float16)
        if usage_counts.any():
            task_group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
            yield _build_update_batch(
                np.arange(num_blocks), task_group, usage_counts, delta
            )

    updates_df = texts.mapInArrow(train_partition, _UPDATES_SCHEMA)
    updates_df = updates_df.groupBy("block", "task_group").applyInArrow(
        _average_updates, _UPDATES_SCHEMA
    )
    with shuffles_freed(texts.sparkSession):
        averaged_df = stage(
            updates_df.groupBy("block").applyInArrow(_average_updates, _UPDATES_SCHEMA)
        )
    table = averaged_df.toArrow().sort_by("block")
    release(averaged_df)
    broadcast_weights.destroy()
    delta, _ = from_binary_array(table["change"].combine_chunks(), np.float16)
    return delta.reshape(weights.shape) if len(delta) else np.zeros_like(weights)


def _run_adagrad(
    softmax: _HierarchicalSoftmax,
    cells: Cells,
    chunks: Iterator[pa.RecordBatch],
    learning_rate: float,
) -> np.ndarray:
    """Apply one in-place AdaGrad step per mini-batch and return each weight row's usage count."""
    # View the weights as complex numbers so that each addition updates two of them.
    weight_pairs = softmax.weights.view(np.complex64).ravel()
    columns = np.arange(WIDTH // 2)
    usage_counts = np.zeros(len(softmax.weights))
    squared_grad_sums = np.ones(len(softmax.weights), np.float32)
    for chunk in chunks:
        tokens = _Tokens(chunk["text"])
        targets = cells.of(tokens)
        contexts = _hash_contexts(targets, tokens.counts)
        num_batches = math.ceil(len(targets) / BATCH_TOKENS)
        for start in range(num_batches):
            # Stride across the chunk so that a batch is not dominated by one or two texts.
            rows, gradient = softmax.gradient(
                targets[start::num_batches], contexts[:, start::num_batches]
            )
            squared_norms = np.einsum("sto,sto->st", gradient, gradient)
            np.add.at(
                squared_grad_sums,
                rows.ravel(),
                np.repeat(squared_norms, len(FEATURES), axis=0).ravel(),
            )
            np.add.at(usage_counts, rows.ravel(), 1.0)
            steps = (
                gradient[:, None]
                * (learning_rate / np.sqrt(squared_grad_sums[rows]))[..., None]
            )
            pair_idx = rows[..., None] * len(columns) + columns
            np.add.at(weight_pairs, pair_idx.ravel(), steps.view(np.complex64).ravel())
    return usage_counts


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a block's updates to their usage-weighted average."""
    total_counts = np.zeros(_BLOCK_ROWS)
    weighted_sum = np.zeros((_BLOCK_ROWS, WIDTH))
    for batch in batches:
        for usage_counts, delta in zip(batch["uses"], batch["change"]):
            usage_counts = np.frombuffer(usage_counts.as_buffer(), np.float32)
            delta = np.frombuffer(delta.as_buffer(), np.float16).reshape(
                weighted_sum.shape
            )
            total_counts += usage_counts
            weighted_sum += usage_counts[:, None] * delta
        block_ids = batch["block"][:1].to_numpy()
        task_group = batch["task_group"][0].as_py()
    yield _build_update_batch(
        block_ids,
        task_group,
        total_counts,
        (weighted_sum / np.maximum(total_counts, 1)[:, None]).astype(np.float16),
    )


def _build_update_batch(
    block_ids: np.ndarray, task_group: int, usage_counts: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    rows_per_block = np.full(len(block_ids), _BLOCK_ROWS)
    return pa.record_batch(
        {
            "block": block_ids.astype(np.int32),
            "task_group": np.full(len(block_ids), task_group, np.int32),
            "uses": to_binary_array(usage_counts.astype(np.float32), rows_per_block),
            "change": to_binary_array(delta.ravel(), rows_per_block * WIDTH),
        }
    )
